"""Tests for table writes, overwrites, migrations and resets, and for the scratch data location."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cupel.plans.bronze import migrate_table
from cupel.plans.refresh import build_column_inventory
from cupel.schemas import BIGINT, LOCATIONS, SOURCE_TABLES, TEXT, columns
from cupel.sources.scratch import CHECKPOINT_SETTING, get_shared_scratch_dir
from cupel.sources.warehouse import Warehouse
from tests.compare import to_multiset


def test_reset_leaves_only_empty_bronze_tables_and_preserves_other_warehouses(
    spark, warehouse
):
    other_warehouse = Warehouse.scratch(spark)
    for layer in (*warehouse.layers, other_warehouse.gold):
        layer.full_refresh("leftover", spark.range(3))
    warehouse.reset_layers()
    warehouse.bronze.append(
        LOCATIONS.name, spark.sql("SELECT 'a' AS cid, 'US' AS cntry")
    )
    warehouse.reset_layers()
    assert to_multiset(build_column_inventory(warehouse)) == to_multiset(
        ("bronze", table.name, position, column.name, column.dataType.simpleString(), 0)
        for table in SOURCE_TABLES
        for position, column in enumerate(table.bronze, start=1)
    )
    assert other_warehouse.gold.row_count("leftover") == 3


def test_appended_columns_are_matched_by_name(frame, warehouse):
    warehouse.gold.full_refresh("t", frame([("a", "b")], "x string, y string"))
    warehouse.gold.append("t", frame([("d", "c")], "y string, x string"))
    assert to_multiset(warehouse.gold.scan("t")) == to_multiset(
        [("a", "b"), ("c", "d")]
    )
    assert to_multiset(warehouse.gold.scan("t", ["y"])) == to_multiset([("b",), ("d",)])


def test_rows_that_fail_validation_are_not_published(spark, warehouse):
    def fail_validation(_):
        raise ValueError("unfit")

    gold = warehouse.gold
    gold.publish("t", spark.range(2))
    with pytest.raises(ValueError, match="unfit"):
        gold.publish("t", spark.range(5), fail_validation)
    assert (gold.tables(), gold.row_count("t")) == (["t"], 2)


def test_migration_preserves_rows_and_is_idempotent(frame, warehouse):
    bronze = warehouse.bronze
    target_schema = columns(id=BIGINT, note=TEXT, name=TEXT)
    legacy_df = frame(
        [(" a", "1"), (" a", "1"), (None, None)], "name string, id string"
    )
    bronze.full_refresh("t", legacy_df)
    migrate_table(bronze, "t", target_schema)
    files = bronze.scan("t").inputFiles()
    migrate_table(bronze, "t", target_schema)
    assert (bronze.scan("t").schema, bronze.scan("t").inputFiles()) == (
        target_schema,
        files,
    )
    assert to_multiset(bronze.scan("t")) == to_multiset(
        [(1, None, " a"), (1, None, " a"), (None, None, None)]
    )


def test_lossy_migration_fails_and_leaves_table_unchanged(frame, warehouse):
    warehouse.bronze.full_refresh("t", frame([("1",), ("one",)], "id string"))
    with pytest.raises(PySparkException, match="id holds a value that is no bigint"):
        migrate_table(warehouse.bronze, "t", columns(id=BIGINT))
    assert to_multiset(warehouse.bronze.scan("t")) == to_multiset([("1",), ("one",)])


def test_migration_recovers_from_interrupted_table_swap(spark, warehouse):
    warehouse.bronze.full_refresh("t__staged", spark.range(3))
    migrate_table(warehouse.bronze, "t", columns(id=BIGINT))
    assert (warehouse.bronze.tables(), warehouse.bronze.row_count("t")) == (["t"], 3)


def test_scratch_warehouse_uses_shared_scratch_dir(spark, warehouse):
    warehouse.gold.full_refresh("t", spark.range(1))
    scratch_dir = get_shared_scratch_dir(spark).removeprefix("file:")
    assert all(scratch_dir in file for file in warehouse.gold.scan("t").inputFiles())


class _FakeSparkContext:
    """Fake SparkContext with a configurable master URL."""

    def __init__(self, master: str) -> None:
        self.master = master
        self.folder = None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = f"{checkpoint_dir}/app"


def _make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    return SimpleNamespace(sparkContext=_FakeSparkContext(master), conf=settings)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = _make_fake_session(
        "yarn", **{CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert get_shared_scratch_dir(configured_session) == "hdfs:///shared/app"
    assert get_shared_scratch_dir(_make_fake_session("local[2]")).endswith("/app")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_scratch_dir(_make_fake_session("yarn"))
