"""End-to-end CSV load tests: success, failure, auditing and restart. Malformed lines are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from cupel.plans.audit import LoadFailed, LoadStep, run_audited_load
from cupel.plans.bronze import QUARANTINE_TABLE, load_bronze, load_deliveries
from cupel.plans.queries import silver_load_restart
from cupel.plans.refresh import refresh_warehouse
from cupel.plans.silver import load_silver
from cupel.plans.star import sales_lines
from cupel.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES, SOURCE_TABLES
from cupel.sources.warehouse import Warehouse
from tests.compare import to_multiset
from tests.deliveries import LINES, write_delivery


def _get_statuses(audit_df):
    return [row.status for row in audit_df.orderBy("step").collect()]


def _get_failed_load_steps(load_fn, *args, **kwargs):
    with pytest.raises(LoadFailed) as exc_info:
        load_fn(*args, **kwargs)
    return exc_info.value.steps


def _reopen_in_new_session(warehouse):
    """Reopen the warehouse in a new Spark session to simulate an independent job."""
    session = warehouse.bronze.spark.newSession()
    return Warehouse(*(replace(layer, spark=session) for layer in warehouse.layers))


def test_failed_bronze_step_truncates_table_and_resume_skips_completed_steps(
    warehouse, tmp_path
):
    bronze = warehouse.bronze
    load_bronze(warehouse, write_delivery(tmp_path / "first"))
    root = write_delivery(
        tmp_path / "second", {SALES: [*LINES[SALES], "bad", "bad", "bad"]}
    )

    steps_df = _get_failed_load_steps(
        load_bronze, warehouse, root, max_errors=2, resume=True
    )
    assert _get_statuses(steps_df) == ["loaded"] * 2 + ["failed"] + ["skipped"] * 3
    failed_step = steps_df.filter("status = 'failed'").first()
    assert (failed_step.error, failed_step.rejected_count) == ("too_many_rejects", 3)
    assert [bronze.row_count(table.name) for table in SOURCE_TABLES] == [
        3,
        1,
        0,
        1,
        1,
        1,
    ]

    files = bronze.scan(CUSTOMERS.name).inputFiles()
    resumed_steps_df = load_bronze(
        _reopen_in_new_session(warehouse), root, max_errors=3, resume=True
    )
    assert _get_statuses(resumed_steps_df) == ["kept"] * 2 + ["loaded"] * 4
    assert bronze.scan(CUSTOMERS.name).inputFiles() == files
    assert (bronze.row_count(SALES.name), bronze.row_count(QUARANTINE_TABLE)) == (2, 3)
    assert (
        bronze.scan(QUARANTINE_TABLE).first().path.endswith(f"second/{SALES.file_name}")
    )
    assert _get_statuses(load_bronze(warehouse, root, resume=True)) == ["kept"] * 6


@pytest.mark.parametrize(
    "bad_lines",
    [
        ["twice", "twice", '"\\\x00\r🌲'],
        [f"bad {n}" for n in range(1000)],
        ["short", "long" * 10_000],
    ],
    ids=["few", "many", "long"],
)
def test_every_rejected_line_is_quarantined_unchanged(warehouse, tmp_path, bad_lines):
    root = write_delivery(tmp_path, {LOCATIONS: [*bad_lines, "KN-01,US"]})
    (stored_df,) = load_deliveries(warehouse.bronze, [LOCATIONS], {4: root})
    assert to_multiset(stored_df) == to_multiset([(4, "KN-01", "US")])
    quarantine_columns = ["delivery_no", "reason", "line_no", "line_text"]
    quarantined_df = warehouse.bronze.scan(QUARANTINE_TABLE, quarantine_columns)
    assert to_multiset(quarantined_df) == to_multiset(
        (4, "field_count", *line) for line in enumerate(bad_lines, start=2)
    )


@pytest.mark.parametrize("tasks", ["1000", "3"])
def test_rejected_line_numbers_are_correct_across_file_splits(spark, tmp_path, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.maxPartitionNum", tasks)
    lines = {n: f"bad {n}" if n % 7 == 2 else f"{n},US" for n in range(2, 500)}
    lines |= dict.fromkeys(range(11, 500, 11), "")
    bronze = Warehouse.scratch(session).bronze
    load_deliveries(
        bronze, [LOCATIONS], {1: write_delivery(tmp_path, {LOCATIONS: lines.values()})}
    )
    assert to_multiset(
        bronze.scan(QUARANTINE_TABLE, ["line_no", "line_text"])
    ) == to_multiset((n, text) for n, text in lines.items() if text.startswith("bad"))


def test_resume_reloads_tables_when_input_changes(warehouse, tmp_path):
    unparseable_line = "W1,P-1,1,20240101,0,0,12.50,1,10"
    load_bronze(
        warehouse, write_delivery(tmp_path / "first", {SALES: [unparseable_line]})
    )
    _get_failed_load_steps(load_silver, warehouse, strict=True)
    assert (
        _get_statuses(
            _get_failed_load_steps(load_silver, warehouse, strict=True, resume=True)
        )[:2]
        == ["kept"] * 2
    )

    load_bronze(
        warehouse, write_delivery(tmp_path / "second", {CUSTOMERS: ["77,K,A,B,,,"]})
    )
    assert _get_statuses(load_silver(warehouse, resume=True)) == ["loaded"] * 6
    assert to_multiset(
        warehouse.silver.scan(CUSTOMERS.name, ["cst_id"])
    ) == to_multiset([(77,)])


def test_missing_file_stops_downstream_steps(warehouse, tmp_path):
    steps_df = _get_failed_load_steps(
        refresh_warehouse, warehouse, write_delivery(tmp_path, {PRODUCTS: None})
    )
    errors_df = steps_df.filter("error IS NOT NULL").select("step", "error")
    assert to_multiset(errors_df) == to_multiset([(2, "missing_file")])
    assert warehouse.silver.tables() == warehouse.gold.tables() == []


def test_silver_load_fails_on_bronze_schema_mismatch(frame, warehouse):
    steps_df = _get_failed_load_steps(
        load_silver,
        warehouse,
        bronze=lambda table: frame([], table.bronze).drop("prd_nm"),
    )
    failed_step = steps_df.filter("status = 'failed'").first()
    assert (failed_step.table_name, failed_step.error) == (
        PRODUCTS.name,
        "schema_mismatch",
    )
    assert "prd_nm should be string but is missing" in failed_step.error_message


def test_spark_error_is_audited_with_condition_and_sql_state(warehouse):
    failed_step = (
        _get_failed_load_steps(load_silver, warehouse)
        .filter("status = 'failed'")
        .first()
    )
    assert (failed_step.step, failed_step.error, failed_step.sql_state) == (
        1,
        "TABLE_OR_VIEW_NOT_FOUND",
        "42P01",
    )


def test_restart_query_raises_errors_unrelated_to_data_quality(spark, tmp_path):
    with pytest.raises(LoadFailed, match="PATH_NOT_FOUND"):
        silver_load_restart(spark, str(tmp_path))


def test_resume_after_interrupt_ignores_earlier_successful_run(warehouse):
    def raise_interrupt():
        raise KeyboardInterrupt

    successful_steps = [LoadStep("a", dict), LoadStep("b", dict)]
    run_audited_load(warehouse.gold, successful_steps, "source")
    with pytest.raises(KeyboardInterrupt):
        run_audited_load(warehouse.gold, [LoadStep("a", raise_interrupt)], "source")
    assert (
        _get_statuses(
            run_audited_load(warehouse.gold, successful_steps, "source", resume=True)
        )
        == ["loaded"] * 2
    )
