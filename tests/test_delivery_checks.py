"""Tests for delivery reject causes and column drift. The malformed lines are synthetic."""

from cupel.quality.deliveries import detect_column_drift, count_reject_causes
from cupel.schemas import ARCHIVED_LINES, DEMOGRAPHICS, LOCATIONS, SALES
from cupel.sources.extracts import validate_lines, get_rejected_lines
from tests.compare import to_multiset


def _make_archive(frame, table, deliveries):
    lines = [
        (delivery_no, table.file_name, line_no, text)
        for delivery_no, texts in deliveries.items()
        for line_no, text in enumerate(["header", *texts], start=1)
    ]
    return frame(lines, ARCHIVED_LINES)


def test_rejected_lines_are_classified_by_cause(frame):
    causes = {
        "\ufeffCID,BDATE,GEN\r": "repeated_header",
        "K1,2023-02-30,F": "bad_value",
        f"K1,,{'x' * 51}": "too_long",
        "K1,1990-01-01": "cut_short",
        '"K1, senior",1990-01-01,F': "quoted_comma",
        "K1,,F,K2,,M": "run_together",
        "K1,,FK2,,M": "run_together",
        "K1,,F\rK2,M": "run_together",
        "K1,,F,": "extra_fields",
        "K1,,F,,\r": "extra_fields",
        "K1,,F,,,": "extra_fields",
        "K1,,F,x": "extra_fields",
    }
    lines_df = _make_archive(
        frame, DEMOGRAPHICS, {n: [text, "K1,,F"] for n, text in enumerate(causes)}
    )
    counts_df = count_reject_causes(
        get_rejected_lines(validate_lines(lines_df, [DEMOGRAPHICS]))
    )
    assert to_multiset(
        counts_df.select("delivery_no", "cause", "line_count", "first_line_no")
    ) == to_multiset((n, cause, 1, 2) for n, cause in enumerate(causes.values()))


def test_detects_drift_for_swapped_columns_but_not_new_values_or_line_endings(frame):
    deliveries = {
        1: ["K-1,France", "K-2,Spain"],
        2: ["KN-3,United States\r", "K-4,Österreich\r", "K-5,US\r", "K-6,\r"],
        5: ["France,K-1"],
    }
    drift_df = detect_column_drift(_make_archive(frame, LOCATIONS, deliveries))
    actual_df = drift_df.select(
        "previous_delivery_no", "column_name", "distance", "drifted"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (1, "cid", 0, False),
            (1, "cntry", 0.25, False),
            (2, "cid", 1, True),
            (2, "cntry", 1, True),
        ]
    )


def test_detects_drift_for_swapped_numeric_columns_and_changed_date_formats(frame):
    deliveries = {
        1: ["W1,P-1,17,20240131,20240202,20240212,240,2,120"],
        2: ["W2,P-2,18,240,020224,12022024,20240131,120,2"],
    }
    drift_df = detect_column_drift(_make_archive(frame, SALES, deliveries)).filter(
        "drifted"
    )
    assert {row.column_name for row in drift_df.collect()} == set(
        SALES.bronze.names[3:]
    )
