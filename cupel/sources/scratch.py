"""Shared scratch storage under ``spark.checkpoint.dir`` that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """Return the URI of this application's subdirectory in the shared checkpoint directory.

    Local sessions fall back to a temporary directory if none is configured. Clusters must configure
    one, since executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlsplit(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI under the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory, truncating its lineage."""
    get_shared_scratch_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use this instead of :func:`checkpoint` for iterative joins.

    A checkpoint retains Spark's size estimate, which each join multiplies. After a dozen iterations
    the estimate has millions of digits and planning takes minutes. Reading back from Parquet resets
    the statistics to the actual size.
    """
    return _written(df, new_folder(df.sparkSession, "table"))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` as a :func:`scratch_table` and delete its directory on exit."""
    sc = df.sparkSession.sparkContext
    table_dir = new_folder(df.sparkSession, "table")
    table = _written(df, table_dir)
    try:
        yield table
    finally:
        path = sc._jvm.org.apache.hadoop.fs.Path(table_dir)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each :func:`scratch_table` write.

    Otherwise shuffle files from every step accumulate until JVM garbage collection runs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_count(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame, count_expr: Column
) -> tuple[DataFrame, int]:
    """Return ``materialize(df)`` and the aggregate ``count_expr``, computed in a single pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, count_expr.alias("count"))),
        observation.get["count"],
    )


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
