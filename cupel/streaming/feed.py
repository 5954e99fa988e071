"""Run streaming jobs from a landing directory, or backfill them from a stored table."""

import re
from collections.abc import Callable
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cupel.sources.scratch import new_folder
from cupel.sources.tables import get_first_file_and_count

Job = Callable[[DataFrame], DataStreamWriter]

# A micro-batch reads whole files up to this total size, or a single file that exceeds it.
DEFAULT_BATCH_BYTES = 16 << 30

# Number of chunks that a single-file table is split into for a backfill.
_PIECES = 3

# By default, Spark ignores files more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    file_glob: str = "*",
) -> DataFrame:
    """Stream the Parquet files that land in ``path`` and match ``file_glob``."""
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": _MAX_FILE_AGE}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path, pathGlobFilter=file_glob)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def backfill(
    spark: SparkSession,
    path: str,
    schema: StructType,
    job: Job,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> None:
    """Run a streaming job over the entire Parquet table at ``path``, in bounded micro-batches.

    The job first runs on one file so that a broken job fails fast, then resumes from its
    checkpoint to process the rest. Files are read in place. A file cannot span micro-batches, so
    a single-file table is first copied into chunks, one per micro-batch.
    """
    scratch_dir = new_folder(spark, "backfill")
    source_df = spark.read.schema(schema).parquet(path)
    first_file, n_files = get_first_file_and_count(source_df)
    if n_files < 2:
        path, batch_bytes = f"{scratch_dir}/pieces", 1
        source_df.write.option(
            "maxRecordsPerFile", ceil(source_df.count() / _PIECES)
        ).parquet(path)
        first_file, _ = get_first_file_and_count(
            spark.read.schema(schema).parquet(path)
        )

    first_file_glob = re.sub(
        r"[\\*?\[\]{}]", r"\\\g<0>", unquote(first_file.rpartition("/")[2])
    )
    for file_glob in (first_file_glob, "*"):
        run_available_now(
            job(read_landing_stream(spark, path, schema, batch_bytes, file_glob)),
            f"{scratch_dir}/progress",
        )
