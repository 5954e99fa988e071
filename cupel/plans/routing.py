"""Validate CSV lines and write them partitioned by target in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from cupel.schemas import (
    BIGINT,
    INT,
    SOURCE_TABLES,
    TEXT,
    SourceTable,
    columns,
    extend_schema,
)
from cupel.sources.extracts import (
    REJECTED,
    SKIPPED,
    assign_line_targets,
    with_line_numbers,
)
from cupel.sources.warehouse import BATCH_COLUMN, Layer

STREAM_QUARANTINE = "stream_quarantine"
SKIPPED_LINES = "skipped_lines"

_LINE_COLUMNS = columns(file_name=TEXT, line_text=TEXT)


class RoutedLines:
    """Lines staged in a new directory of the layer, partitioned by target for promotion to tables.

    A target is a table name, ``REJECTED`` or ``SKIPPED``. Only ``counts`` is collected to the
    driver.
    """

    def __init__(
        self,
        bronze: Layer,
        lines: DataFrame,
        tables: Sequence[SourceTable],
        *partition_by: str,
    ) -> None:
        self._spark = bronze.spark
        self._folder = bronze.new_folder("lines")
        routed_df = assign_line_targets(lines, tables)
        observation = Observation()
        target = col("target")
        observed_df = routed_df.observe(
            observation,
            count_if(target != SKIPPED).alias("rows_read"),
            count_if(~target.isin(REJECTED, SKIPPED)).alias("row_count"),
            count_if(target == REJECTED).alias("rejected_count"),
        )
        observed_df.write.partitionBy("target", *partition_by).parquet(self._folder)
        self._schema = routed_df.schema
        self.counts = observation.get

    def folder_of(self, target: str, **partition_values: int) -> str:
        """Return the staging path for ``target`` and any additional partition values."""
        partition = {"target": target} | partition_values
        return "/".join(
            [self._folder, *(f"{name}={value}" for name, value in partition.items())]
        )

    def numbered_rejects(self) -> list[DataFrame]:
        """Return the rejected lines with their source file line numbers, or an empty list."""
        if not self.counts["rejected_count"]:
            return []
        lines_df = self._spark.read.schema(self._schema).parquet(self._folder)
        return [with_line_numbers(lines_df.filter(col("target") == REJECTED), lines_df)]

    def discard(self, *targets: str) -> None:
        """Delete the staging directories of ``targets``, which must not be in use by a table."""
        for target in targets:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self.folder_of(target))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def append_lines(bronze: Layer, lines: DataFrame, batch_id: int) -> None:
    """Append each archived line of a known file to its bronze, quarantine or skipped-lines table.

    The tables retain all deliveries, and each row has its ``delivery_no`` and ``line_no``. A batch
    is written as one partition per table, so a retry overwrites any earlier attempt.
    """
    routed = RoutedLines(bronze, lines, SOURCE_TABLES)
    targets = [
        *((table.name, table.name, table.bronze) for table in SOURCE_TABLES),
        (
            REJECTED,
            STREAM_QUARANTINE,
            extend_schema(_LINE_COLUMNS, reason=TEXT, column_name=TEXT),
        ),
        (SKIPPED, SKIPPED_LINES, _LINE_COLUMNS),
    ]
    for target, table_name, base_schema in targets:
        schema = extend_schema(
            base_schema, delivery_no=INT, line_no=BIGINT, **{BATCH_COLUMN: BIGINT}
        )
        bronze.ensure_table(table_name, schema, [BATCH_COLUMN])
        bronze.take_over(table_name, routed.folder_of(target), {BATCH_COLUMN: batch_id})
