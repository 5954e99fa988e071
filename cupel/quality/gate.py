"""Data quality gate for the bronze and silver layers, using a single scan of each table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cupel.functions.measures import date_or_today, total
from cupel.functions.text import has_leading_space, unpadded_length
from cupel.operators.checks import find_key_violations
from cupel.operators.joins import join_lookup
from cupel.operators.shaping import with_labels, concat_columns, union_all
from cupel.plans.rules import EARLIEST_BIRTH_DATE, parse_sales
from cupel.plans.silver import TableReader
from cupel.quality.text import TRIMMED_COLUMNS
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SourceTable,
)
from cupel.sources.warehouse import Layer

REPORT_TABLE = "check_report"
FINDINGS_TABLE = "check_findings"

RULES = (
    "null_key",
    "repeated_key",
    "untrimmed",
    "date_range",
    "key_length",
    "date_order",
    "amount",
)

# Bronze location ids contain a hyphen that cleansing removes.
LOCATION_ID_LENGTH = {"bronze": 11, "silver": 10}

# Maps (rule, column name) to an expression that identifies the failing rows.
FailureConditions = Mapping[tuple[str, str], Column]


def run_quality_gate(
    layer: Layer, as_of: date | None = None, reader: TableReader | None = None
) -> DataFrame:
    """Validate the bronze or silver layer, then store and return its check report.

    Pass ``reader`` to validate rows from a source other than the layer's own tables.
    """
    read_table = reader or (lambda table: layer.scan(table.name))
    layer.full_refresh(
        REPORT_TABLE, check_layer(layer.name, read_table, as_of).hint("rebalance")
    )
    return layer.scan(REPORT_TABLE)


def store_failed_rows(
    layer: Layer, rule: str | None = None, as_of: date | None = None
) -> DataFrame:
    """Store and return the layer's failing rows, once for each rule and column they fail.

    Previous findings are overwritten. If ``rule`` is given, only that rule is checked and only
    its partition is overwritten.
    """
    if rule not in (None, *RULES):
        raise ValueError(f"The rule must be one of {', '.join(RULES)}, not {rule}")
    rules = [rule] if rule else RULES
    findings = get_failed_rows(
        layer.name, lambda table: layer.scan(table.name), rules, as_of
    )
    layer.ensure_table(FINDINGS_TABLE, findings.schema, ["rule"])
    layer.drop_partitions(FINDINGS_TABLE, [{"rule": name} for name in rules])
    layer.append(FINDINGS_TABLE, findings)
    return layer.scan(FINDINGS_TABLE, findings.columns).filter(col("rule").isin(*rules))


def check_layer(
    layer: str, reader: TableReader, as_of: date | None = None
) -> DataFrame:
    """Return checked and failed row counts and a ``passed`` flag for each rule and column."""
    results = union_all(
        (
            _check_customers(reader(table))
            if table is CUSTOMERS
            else _evaluate_rules(
                _parse_if_bronze_sales(layer, table, reader(table)), conditions
            )
        )
        for table, conditions in _build_row_rules(layer, as_of).items()
    )
    return with_labels(results, layer=layer).withColumn(
        "passed", col("rows_failed") == 0
    )


def get_failed_rows(
    layer: str,
    reader: TableReader,
    rules: Collection[str] = RULES,
    as_of: date | None = None,
) -> DataFrame:
    """Return the ``row_text`` of each failure that :func:`check_layer` counts for ``rules``."""
    findings = []
    for table, conditions in _build_row_rules(layer, as_of).items():
        columns = (table.bronze if layer == "bronze" else table.silver).names
        df = reader(table).withColumn(
            "row_text", concat_columns(columns, "|", null="NULL")
        )
        if table is CUSTOMERS and "repeated_key" in rules:
            key_violations = find_key_violations(df, ["cst_id"])
            df = join_lookup(df, key_violations, "cst_id", counted_by="row_count")
            conditions = {
                **conditions,
                ("repeated_key", "cst_id"): isnotnull("row_count"),
            }
        checks = [
            when(
                condition,
                struct(lit(rule).alias("rule"), lit(name).alias("column_name")),
            )
            for (rule, name), condition in conditions.items()
            if rule in rules
        ]
        if checks:
            failed_checks = inline(array_compact(array(*checks)))
            failed_rows = _parse_if_bronze_sales(layer, table, df).select(
                failed_checks, "row_text"
            )
            findings.append(
                with_labels(failed_rows, layer=layer, table_name=table.name)
            )
    return union_all(findings).select(
        "layer", "rule", "table_name", "column_name", "row_text"
    )


def _build_row_rules(
    layer: str, as_of: date | None
) -> dict[SourceTable, FailureConditions]:
    """Build the failure conditions for each table's row-level rules."""
    if layer not in LOCATION_ID_LENGTH:
        raise ValueError(f"Only bronze and silver can be checked, not {layer}")
    invalid_birth_date = ~col("bdate").between(
        EARLIEST_BIRTH_DATE, date_or_today(as_of)
    )
    invalid_order_date = expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")
    return {
        CUSTOMERS: {
            ("null_key", "cst_id"): isnull("cst_id"),
            **_build_untrimmed_rules(CUSTOMERS),
        },
        PRODUCTS: {
            ("date_order", "prd_end_dt"): col("prd_end_dt") < col("prd_start_dt")
        },
        SALES: {
            ("date_order", "sls_order_dt"): invalid_order_date,
            ("amount", "sls_sales"): expr(
                "sls_sales != round(sls_quantity * sls_price, 2)"
            ),
        },
        DEMOGRAPHICS: {("date_range", "bdate"): invalid_birth_date},
        LOCATIONS: {
            ("key_length", "cid"): unpadded_length("cid") != LOCATION_ID_LENGTH[layer]
        },
        CATEGORIES: _build_untrimmed_rules(CATEGORIES),
    }


def _parse_if_bronze_sales(layer: str, table: SourceTable, df: DataFrame) -> DataFrame:
    return parse_sales(df) if layer == "bronze" and table is SALES else df


def _build_untrimmed_rules(table: SourceTable) -> FailureConditions:
    return {
        ("untrimmed", name): has_leading_space(name) for name in TRIMMED_COLUMNS[table]
    }


def _check_customers(customers: DataFrame) -> DataFrame:
    """Evaluate all customer rules in the per-id aggregation that the duplicate key check needs."""
    untrimmed = _build_untrimmed_rules(CUSTOMERS)
    counts = [
        count_if(condition).alias(name) for (_, name), condition in untrimmed.items()
    ]
    counts_by_id = customers.groupBy("cst_id").agg(count("*").alias("rows"), *counts)
    row_count = col("rows")
    has_id = col("cst_id").isNotNull()
    failure_counts = {
        ("null_key", "cst_id"): when(~has_id, row_count),
        ("repeated_key", "cst_id"): when(has_id & (row_count > 1), row_count),
    } | {(rule, name): col(name) for rule, name in untrimmed}
    return _evaluate_rules(counts_by_id, failure_counts, weight=row_count)


def _evaluate_rules(
    df: DataFrame, failures: FailureConditions, weight: Column | int = 1
) -> DataFrame:
    results = [
        struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            total(lit(weight)).alias("rows_checked"),
            total(failure_expr.cast("bigint")).alias("rows_failed"),
        )
        for (rule, name), failure_expr in failures.items()
    ]
    return df.agg(inline(array(*results)))
