"""Tests for reading CSV extracts from disk. The malformed lines are synthetic."""

import gzip
from datetime import date

import pytest

from cupel.conventions import CleansingMode
from cupel.schemas import ARCHIVED_LINES, CUSTOMERS, LOCATIONS, SALES
from cupel.sources.archive import restore_files, source_root
from cupel.sources.extracts import (
    MissingExtractError,
    get_accepted_rows,
    read_extract,
    read_lines,
    get_rejected_lines,
)
from tests.compare import to_multiset
from tests.deliveries import write_delivery


def _read_locations(spark, root, **options):
    return to_multiset(
        get_accepted_rows(
            read_extract(spark, str(root), LOCATIONS, **options), LOCATIONS
        )
    )


def test_only_exact_mode_preserves_cr_in_crlf_files(spark, tmp_path):
    (tmp_path / LOCATIONS.file_name).write_bytes(
        "\ufeffCID,CNTRY\r\na,US\r\nb,\r\nc,DE".encode()
    )
    assert _read_locations(spark, tmp_path) == to_multiset(
        [("a", "US\r"), ("b", "\r"), ("c", "DE")]
    )
    corrected_rows = _read_locations(spark, tmp_path, mode=CleansingMode.CORRECTED)
    assert corrected_rows == to_multiset([("a", "US"), ("b", None), ("c", "DE")])


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    (tmp_path / LOCATIONS.file_name).write_text('\ncid,cntry\n \n"a", b\\\n')
    assert _read_locations(spark, tmp_path) == to_multiset(
        [("cid", "cntry"), ('"a"', " b\\")]
    )


@pytest.mark.parametrize("tasks", ["1000", "3"])
def test_multi_split_read_skips_only_the_header(spark, tmp_path, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    session.conf.set("spark.sql.files.maxPartitionNum", tasks)
    write_delivery(tmp_path, {LOCATIONS: [f"{n},US" for n in range(500)]})
    assert _read_locations(session, tmp_path) == to_multiset(
        (str(n), "US") for n in range(500)
    )


def test_reads_compressed_part_files(spark, tmp_path):
    root = tmp_path / "new delivery"
    parts_dir = root / LOCATIONS.file_name
    parts_dir.mkdir(parents=True)
    for name, text in {"aa.gz": "cid,cntry\na,US\n", "ab.gz": "b,DE\nc,FR\n"}.items():
        (parts_dir / name).write_bytes(gzip.compress(text.encode()))
    assert _read_locations(spark, root) == to_multiset(
        [("a", "US"), ("b", "DE"), ("c", "FR")]
    )


def test_absent_or_empty_file_raises_missing_extract_error(spark, tmp_path):
    (tmp_path / LOCATIONS.file_name).touch()
    for table in (LOCATIONS, SALES):
        with pytest.raises(MissingExtractError, match=table.file_name):
            read_extract(spark, str(tmp_path), table)


def test_rejected_line_reports_first_validation_error(spark, tmp_path):
    max_len_text = "é" * 50
    errors_by_line = {
        "\t": ("field_count", None),
        '1,"Lee, Ann",a,b,M,F,': ("field_count", None),
        f"1.0,{max_len_text}x,,,,,2020-02-30": ("bad_value", "cst_id"),
        f"1,{max_len_text}x,,,,,20200101": ("bad_value", "cst_create_date"),
        f"1,,{max_len_text} ,{max_len_text}x,,,": ("too_long", "cst_firstname"),
    }
    valid_lines = [f" -{'9' * 18} ,{max_len_text},,,, , 2020-02-29 \r", ",,,,,,\r"]
    root = write_delivery(tmp_path, {CUSTOMERS: [*errors_by_line, *valid_lines]})
    validated_df = read_extract(spark, root, CUSTOMERS)
    rejects = get_rejected_lines(validated_df).collect()
    assert {
        row.line_text: (row.reason, row.column_name) for row in rejects
    } == errors_by_line
    assert to_multiset(get_accepted_rows(validated_df, CUSTOMERS)) == to_multiset(
        [
            (1 - 10**18, max_len_text, None, None, None, " ", date(2020, 2, 29)),
            (None,) * 7,
        ]
    )


def test_restored_files_match_archived_lines(spark, frame, tmp_path):
    texts = ["\ufeffa,b", "a,b\r", "a,b\r", '"\x00\\', " ", "🌲"]
    lines = [
        (1, "f.csv", 1, "header"),
        *((1, "f.csv", n, t) for n, t in enumerate(texts, start=5)),
    ]
    restore_files(frame(lines, ARCHIVED_LINES), str(tmp_path / "out"))
    restored_df = read_lines(spark, source_root(str(tmp_path / "out"), 1), "f.csv")
    assert to_multiset(
        restored_df.filter("line_text != ''").select("line_text")
    ) == to_multiset((text,) for text in texts)
