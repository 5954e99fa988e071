"""Tests that merges write only changes and are order-independent, idempotent and crash-safe."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import PySparkException
from cupel.plans.replay import OUTCOMES_TABLE, replay_corrections, build_replay_report
from cupel.plans.routing import append_lines
from cupel.plans.silver import refresh_table
from cupel.reports.restatements import (
    MONTHLY_TOTALS,
    RESTATEMENTS,
    apply_sales_extracts,
    initialize_monthly_totals,
)
from cupel.schemas import (
    ARCHIVED_LINES,
    CORRECTED_LINES,
    DATE,
    DEMOGRAPHICS,
    SALES,
    extend_schema,
)
from cupel.sources.warehouse import Layer
from tests.compare import to_multiset

SALES_EXTRACT_SCHEMA = extend_schema(SALES.bronze, extract_dt=DATE)
FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (1, 2, 3))


def _make_sales_line(
    order_number: str | None, order_date: str, amount: int = 5, customer_id: int = 1
) -> tuple:
    return (
        order_number,
        "P",
        customer_id,
        order_date,
        "0",
        "0",
        str(amount),
        "1",
        str(amount),
    )


def _get_table_files(layer: Layer, table: str) -> set[str]:
    return set(layer.spark.table(f"{layer.database}.{table}").inputFiles())


@contextmanager
def _crash_before_commit(table: str):
    """Expect a made-up crash just after a change to the table has been written."""
    original_append = Layer.append

    def append_then_crash(layer, name, df):
        original_append(layer, name, df)
        if name == f"{table}__changes":
            raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Layer, "append", append_then_crash)
        with pytest.raises(RuntimeError, match="made-up crash") as exc_info:
            yield exc_info


def test_restatements_are_written_exactly_once_after_crash(frame, warehouse):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    history = [
        _make_sales_line("W1", "20240105", 10),
        _make_sales_line("W2", "20240106", 20),
    ]
    refresh_table(warehouse.silver, SALES, frame(history, SALES.bronze))
    initialize_monthly_totals(warehouse)
    updates = [
        (*_make_sales_line("W1", "20240205", 11), FIRST),
        (*_make_sales_line("W1", "0", 12), THIRD),
    ]
    with _crash_before_commit(SALES.name):
        apply_sales_extracts(warehouse, frame(updates[:1], SALES_EXTRACT_SCHEMA))
    for extracts in (updates[:1], updates, updates):
        apply_sales_extracts(warehouse, frame(extracts, SALES_EXTRACT_SCHEMA))

    assert to_multiset(warehouse.gold.scan(RESTATEMENTS)) == to_multiset(
        [
            (FIRST, january, 0, 1, -10, 1, 20),
            (FIRST, february, 1, 0, 11, 1, 11),
            (THIRD, february, 0, 1, -11, 0, 0),
            (THIRD, None, 1, 0, 12, 1, 12),
        ]
    )
    totals_df = warehouse.gold.scan(MONTHLY_TOTALS)
    assert to_multiset(totals_df) == to_multiset(
        [(january, 1, 20), (february, 0, 0), (None, 1, 12)]
    )
    with pytest.raises(ValueError, match="moved past"):
        apply_sales_extracts(
            warehouse,
            frame([(*_make_sales_line("W2", "0"), SECOND)], SALES_EXTRACT_SCHEMA),
        )


def test_replay_is_idempotent_after_crash_or_rerun(frame, warehouse):
    bronze = warehouse.bronze
    file_key = (1, DEMOGRAPHICS.file_name)
    texts = ["header", "K1,,F", "bad", "bad", "bad", "bad"]
    append_lines(
        bronze,
        frame(
            [(*file_key, *line) for line in enumerate(texts, start=1)], ARCHIVED_LINES
        ),
        0,
    )
    first_batch = [(2, "K9,,M", 1), (3, "K1,,F", 1), (4, " \r", 1), (5, "still bad", 1)]
    second_batch = [(3, "K3,,M", 2), (5, "K5,2023-02-30,M", 2)]
    batch_dfs = [
        frame([(*file_key, *row) for row in rows], CORRECTED_LINES)
        for rows in (first_batch, second_batch)
    ]
    with _crash_before_commit(OUTCOMES_TABLE):
        replay_corrections(bronze, batch_dfs[0])
    for batch_df in (*batch_dfs, batch_dfs[0]):
        replay_corrections(bronze, batch_df)
    assert to_multiset(
        build_replay_report(bronze).drop("delivery_no", "file_name")
    ) == to_multiset(
        [
            (3, "replayed", 1, None, "K1,,F", 2),
            (4, "withdrawn", 1, None, None, 2),
            (5, "quarantined", None, "bad_value", None, 2),
            (6, "quarantined", None, "field_count", None, 2),
        ]
    )


def test_failed_partition_overwrite_leaves_table_unchanged(spark, warehouse):
    df = spark.range(6).selectExpr("id", "int(id % 2) AS part")
    warehouse.silver.full_refresh("t", df, ["part"])
    failing_df = df.selectExpr(
        "if(id = 5, raise_error('lost executor'), id + 1) AS id", "part"
    )
    with pytest.raises(PySparkException, match="lost executor"):
        warehouse.silver.overwrite_partitions("t", failing_df)
    assert to_multiset(warehouse.silver.scan("t")) == to_multiset(df)
