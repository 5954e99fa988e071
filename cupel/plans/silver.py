"""Silver layer: cleanse each bronze table and store it under the same name."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from cupel.conventions import MeasureType, CleansingMode
from cupel.functions.parsing import decimal_number, whole_number
from cupel.operators.shaping import find_schema_differences
from cupel.plans.audit import (
    Counts,
    LoadStep,
    StepFailed,
    run_audited_load,
    write_with_counts,
)
from cupel.plans.rules import clean_table
from cupel.schemas import (
    BIGINT,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCE_TABLES,
    TEXT,
    SourceTable,
)
from cupel.sources.warehouse import Layer, Warehouse

TableReader = Callable[[SourceTable], DataFrame]

# Metadata stored alongside the cleansed columns so that merges and gold need not read bronze:
# the row's extract date, the date of a customer's first extract, and the raw source row.
METADATA_COLUMNS = {
    CUSTOMERS: ("extract_dt", "first_extract_dt"),
    PRODUCTS: ("extract_dt", "raw"),
    SALES: ("extract_dt",),
    DEMOGRAPHICS: (),
    LOCATIONS: ("raw",),
    CATEGORIES: ("raw",),
}


def load_silver(
    warehouse: Warehouse,
    as_of: date | None = None,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
    measures: MeasureType = MeasureType.WHOLE,
    strict: bool = False,
    resume: bool = False,
    bronze: TableReader | None = None,
) -> DataFrame:
    """Fully refresh the six silver tables from cleansed bronze rows and return the audit rows.

    Birth dates after ``as_of`` (default: today) are invalid. A ``strict`` load fails on
    unparsable numbers instead of treating them as null. A failed step leaves its table empty and
    raises :class:`~cupel.plans.audit.LoadFailed`; ``resume`` restarts from that step, or from the
    first step whose bronze table has since been reloaded. Pass ``bronze`` to read the raw tables
    from a source other than the warehouse.
    """
    silver = warehouse.silver
    options = {"mode": mode, "measures": measures}

    def load_table(table: SourceTable) -> Counts:
        try:
            raw = bronze(table) if bronze else warehouse.bronze.scan(table.name)
            counts = refresh_table(silver, table, raw, as_of, strict=strict, **options)
        except Exception:
            silver.define_table(table.name, table.silver)
            raise
        # Cleansing only drops customer rows, so the other tables can reuse the output row count.
        return counts | {
            "rows_read": raw.count() if table is CUSTOMERS else counts["row_count"]
        }

    steps = [
        LoadStep(
            table.name,
            partial(load_table, table),
            warehouse.bronze.versions(table.name),
        )
        for table in SOURCE_TABLES
    ]
    source = f"bronze as of {as_of or 'today'} ({mode}, {measures})"
    return run_audited_load(silver, steps, source, resume)


def refresh_table(
    silver: Layer,
    table: SourceTable,
    raw: DataFrame,
    as_of: date | None = None,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
    measures: MeasureType = MeasureType.WHOLE,
    strict: bool = False,
) -> Counts:
    """Overwrite a silver table with cleansed ``raw`` rows and record the cleansing options."""
    if differences := find_schema_differences(raw, table.bronze):
        raise StepFailed("schema_mismatch", f"{table.name}: {'; '.join(differences)}")
    if strict:
        _require_parsable_numbers(table, raw, measures)
    options = {"mode": mode, "measures": measures}
    cleansed = build_silver_rows(
        table, raw.select(*table.bronze.names), as_of, **options
    )
    write = partial(silver.full_refresh, table.name, **options)
    return write_with_counts(cleansed, write, table.silver.names)


def require_loaded(silver: Layer, *tables: SourceTable) -> None:
    """Raise ``StepFailed`` if a table was never loaded or was left empty by a failed load."""
    for table in tables:
        if not (
            silver.has_table(table.name) and "mode" in silver.properties(table.name)
        ):
            raise StepFailed(
                "not_loaded", f"the silver load has not finished {table.name}"
            )


def build_silver_rows(
    table: SourceTable,
    raw: DataFrame,
    as_of: date | None = None,
    *,
    mode: CleansingMode = CleansingMode.EXACT,
    measures: MeasureType = MeasureType.WHOLE,
) -> DataFrame:
    """Return the cleansed rows to store, including the table's :data:`METADATA_COLUMNS`."""
    raw_struct = struct(*table.bronze.names)
    null_date = lit(None).cast("date")
    defaults = {
        "raw": raw_struct,
        "extract_dt": null_date,
        "first_extract_dt": null_date,
    }
    metadata = {
        name: defaults[name]
        for name in METADATA_COLUMNS[table]
        if name not in raw.columns
    }
    return clean_table(
        table, raw.withColumns(metadata), as_of, mode=mode, measures=measures
    )


def _require_parsable_numbers(
    table: SourceTable, raw: DataFrame, measures: MeasureType
) -> None:
    has_decimals = table is SALES and MeasureType(measures) is MeasureType.DECIMAL
    parse = decimal_number if has_decimals else whole_number
    failure_conditions = [
        f"{column.name} IS NOT NULL AND {parse(column.name)} IS NULL"
        for column in table.bronze
        if column.dataType == TEXT and table.silver[column.name].dataType == BIGINT
    ]
    if failure_conditions and (
        invalid_count := raw.filter(" OR ".join(failure_conditions)).count()
    ):
        message = (
            f"{invalid_count} rows of {table.name} hold numbers that cannot be read"
        )
        raise StepFailed("unreadable_number", message, invalid_count)
