"""Full warehouse refresh from one delivery, plus table and column summaries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from cupel.conventions import CleansingMode
from cupel.functions.measures import null_cells, total
from cupel.functions.sql import string_literal, record, explode_records
from cupel.operators.shaping import with_labels, union_all
from cupel.plans.bronze import DEFAULT_MAX_ERRORS, load_bronze
from cupel.plans.gold import FACT_SALES, GOLD_TABLES, load_gold
from cupel.plans.keys import KEY_MAP
from cupel.plans.silver import METADATA_COLUMNS, load_silver
from cupel.schemas import SALES, SOURCE_TABLES
from cupel.sources.warehouse import Layer, Warehouse

_AMOUNT_COLUMNS = {("silver", SALES.name): "sls_sales", ("gold", FACT_SALES): "amount"}

# Warehouse-generated columns do not reflect the source data, so null counts exclude them.
_INTERNAL_COLUMNS = {"customer_key"}.union(*METADATA_COLUMNS.values())


def refresh_warehouse(
    warehouse: Warehouse,
    source_root: str,
    as_of: date | None = None,
    *,
    max_errors: int | None = DEFAULT_MAX_ERRORS,
    delivery_no: int = 1,
    mode: CleansingMode = CleansingMode.EXACT,
) -> DataFrame:
    """Reset the warehouse, load bronze, silver and gold, and return the combined audit rows.

    The reset preserves only the customer surrogate keys. The first failing step raises
    :class:`~cupel.plans.audit.LoadFailed` and aborts the refresh.
    """
    warehouse.reset_layers(sparing=[KEY_MAP])
    return union_all(
        [
            load_bronze(
                warehouse, source_root, max_errors, delivery_no=delivery_no, mode=mode
            ),
            load_silver(warehouse, as_of, mode=mode),
            load_gold(warehouse),
        ]
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for every data table, plus total sales in silver and gold."""
    source_names = [table.name for table in SOURCE_TABLES]
    layer_tables = zip(
        warehouse.layers, (source_names, source_names, GOLD_TABLES), strict=True
    )
    return union_all(
        _summarize_table(layer, table)
        for layer, tables in layer_tables
        for table in tables
    )


def build_column_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table in the warehouse, with the table's row count."""
    return union_all(
        _columns(layer, table) for layer in warehouse.layers for table in layer.tables()
    )


def _summarize_table(layer: Layer, table: str) -> DataFrame:
    amount_column = _AMOUNT_COLUMNS.get((layer.name, table))
    empty_df = layer.spark.range(0).toDF(amount_column or "id")
    df = layer.scan(table) if layer.has_table(table) else empty_df
    stats_df = df.agg(
        count("*").alias("row_count"),
        null_cells(name for name in df.columns if name not in _INTERNAL_COLUMNS).alias(
            "null_cells"
        ),
        (total(amount_column) if amount_column else lit(None).cast("bigint")).alias(
            "amount"
        ),
    )
    return with_labels(stats_df, layer=layer.name, table_name=table)


def _columns(layer: Layer, table: str) -> DataFrame:
    df = layer.scan(table)
    column_records = (
        record(
            position=str(position),
            column_name=string_literal(name),
            data_type=string_literal(data_type),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    inventory_df = df.agg(
        explode_records(column_records), count("*").alias("row_count")
    )
    return with_labels(inventory_df, layer=layer.name, table_name=table)
