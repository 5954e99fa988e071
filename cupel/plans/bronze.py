"""Bronze layer: ingest delivered CSV files as typed but otherwise unmodified rows."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.conventions import CleansingMode
from cupel.operators.shaping import conform_schema, with_labels, union_all
from cupel.plans.audit import Counts, LoadStep, StepFailed, run_audited_load
from cupel.plans.routing import RoutedLines
from cupel.schemas import (
    BIGINT,
    INT,
    SOURCE_TABLES,
    TEXT,
    SourceTable,
    columns,
    extend_schema,
)
from cupel.sources.extracts import REJECTED, SKIPPED, MissingExtractError, read_lines
from cupel.sources.parallel import run_in_parallel
from cupel.sources.warehouse import Layer, Warehouse

DEFAULT_MAX_ERRORS = 10

QUARANTINE_TABLE = "quarantine"

# For lines read from files, line_no is relative to path. Archived lines have a null path.
QUARANTINE_COLUMNS = columns(
    delivery_no=INT,
    file_name=TEXT,
    line_no=BIGINT,
    reason=TEXT,
    column_name=TEXT,
    line_text=TEXT,
    path=TEXT,
)


def load_bronze(
    warehouse: Warehouse,
    source_root: str,
    max_errors: int | None = DEFAULT_MAX_ERRORS,
    *,
    delivery_no: int = 1,
    mode: CleansingMode = CleansingMode.EXACT,
    resume: bool = False,
) -> DataFrame:
    """Overwrite the six bronze tables from the files in ``source_root`` and return the audit rows.

    A step fails if its file is missing or has more than ``max_errors`` rejected lines (None means
    no limit). Its table is then left empty, later tables are unchanged, and
    :class:`~cupel.plans.audit.LoadFailed` is raised. Rejected lines are quarantined under
    ``delivery_no`` either way. ``resume`` continues where the last load of this root stopped.
    """
    bronze = warehouse.bronze

    def load_table(table: SourceTable) -> Counts:
        bronze.define_table(table.name, table.bronze)
        try:
            lines_df = read_lines(bronze.spark, source_root, table.file_name, mode=mode)
        except MissingExtractError as exc:
            raise StepFailed("missing_file", str(exc)) from exc
        routed = RoutedLines(
            bronze, with_labels(lines_df, delivery_no=delivery_no), [table]
        )
        write_quarantine(bronze, routed.numbered_rejects(), [delivery_no], [table])
        routed.discard(REJECTED, SKIPPED)
        rejected_count = routed.counts["rejected_count"]
        if max_errors is not None and rejected_count > max_errors:
            routed.discard(table.name)
            message = f"{table.file_name} has {rejected_count} bad lines; {max_errors} are allowed"
            raise StepFailed("too_many_rejects", message, rejected_count)
        if routed.counts["row_count"]:
            bronze.take_over(table.name, routed.folder_of(table.name))
        return routed.counts

    for table in SOURCE_TABLES:
        bronze.ensure_table(table.name, table.bronze)
    steps = [
        LoadStep(table.name, partial(load_table, table)) for table in SOURCE_TABLES
    ]
    return run_audited_load(bronze, steps, f"{source_root} ({mode})", resume)


def load_deliveries(
    bronze: Layer, tables: Sequence[SourceTable], source_roots: Mapping[int, str]
) -> list[DataFrame]:
    """Load deliveries into tables partitioned by delivery and return each table's full contents.

    ``source_roots`` maps delivery numbers to their directories. Each delivery overwrites its own
    partition of ``<table>_by_delivery`` and of the quarantine table. There is no limit on rejected
    lines, and a missing file yields no rows for that delivery.
    """
    names = {table: f"{table.name}_by_delivery" for table in tables}
    partitions = [{"delivery_no": delivery_no} for delivery_no in source_roots]

    def load_table(table: SourceTable) -> RoutedLines | None:
        bronze.ensure_table(
            names[table], extend_schema(table.bronze, delivery_no=INT), ["delivery_no"]
        )
        delivery_dfs = []
        for delivery_no, root in source_roots.items():
            with suppress(MissingExtractError):
                lines_df = read_lines(bronze.spark, root, table.file_name)
                delivery_dfs.append(with_labels(lines_df, delivery_no=delivery_no))
        if not delivery_dfs:
            bronze.drop_partitions(names[table], partitions)
            return None
        routed = RoutedLines(bronze, union_all(delivery_dfs), [table], "delivery_no")
        for partition in partitions:
            bronze.take_over(
                names[table], routed.folder_of(table.name, **partition), partition
            )
        return routed

    results = list(
        filter(
            None,
            run_in_parallel(bronze.spark, [partial(load_table, t) for t in tables]),
        )
    )
    rejected_dfs = [df for routed in results for df in routed.numbered_rejects()]
    write_quarantine(bronze, rejected_dfs, source_roots, tables)
    for routed in results:
        routed.discard(REJECTED, SKIPPED)
    return [
        bronze.scan(names[table], ["delivery_no", *table.bronze.names])
        for table in tables
    ]


def write_quarantine(
    bronze: Layer,
    rejected_dfs: Sequence[DataFrame],
    delivery_numbers: Iterable[int],
    tables: Iterable[SourceTable],
) -> None:
    """Overwrite the quarantine partitions for the given deliveries and tables."""
    bronze.ensure_table(
        QUARANTINE_TABLE, QUARANTINE_COLUMNS, ["delivery_no", "file_name"]
    )
    partitions = [
        {"delivery_no": delivery_no, "file_name": table.file_name}
        for delivery_no, table in product(delivery_numbers, tables)
    ]
    bronze.drop_partitions(QUARANTINE_TABLE, partitions)
    if rejected_dfs:
        bronze.append(
            QUARANTINE_TABLE,
            conform_schema(union_all(rejected_dfs), QUARANTINE_COLUMNS),
        )


def migrate_table(layer: Layer, table: str, schema: StructType) -> None:
    """Migrate a table to the columns, column order and types of ``schema``, preserving its rows.

    The table is left unchanged if its schema already matches or if a value cannot be cast.
    """
    layer.finish_publishing(table)
    existing_df = layer.scan(table)
    if existing_df.dtypes != [
        (field.name, field.dataType.simpleString()) for field in schema
    ]:
        layer.publish(table, conform_schema(existing_df, schema))
