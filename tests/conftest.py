"""Shared fixtures for Spark sessions, data directories and test helpers."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.session import session_builder
from cupel.sources.warehouse import Warehouse
from tests.odd_tables import to_arrow_table, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Tests run each plan once on a few rows, so full JIT optimisation would be wasted.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    builder = session_builder("cupel-tests").master("local[*, 2]")
    session = builder.config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unassisted(spark) -> SparkSession:
    """Return a session without auto-broadcast or partition coalescing, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds DataFrames from tuples without starting Python workers."""

    def create_df(
        rows, schema: StructType | str, session: SparkSession = spark
    ) -> DataFrame:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return session.createDataFrame(to_arrow_table(rows, struct_type), struct_type)

    return create_df
