"""Incremental monthly sales totals, with a ledger of the restatements made by each extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lit,
    trunc,
    unix_date,
)

from cupel.functions.measures import total
from cupel.operators.checks import drop_null_keys
from cupel.operators.joins import join_lookup
from cupel.operators.shaping import union_all
from cupel.operators.versions import get_latest_per_key
from cupel.plans.incremental import cleansed_like_stored, merge_sales
from cupel.schemas import BIGINT, DATE, SALES, columns
from cupel.sources.warehouse import Layer, Warehouse

MONTHLY_TOTALS = "monthly_sales"
RESTATEMENTS = "monthly_restatements"
RESTATEMENT_COLUMNS = columns(
    extract_dt=DATE,
    order_month=DATE,
    posted_lines=BIGINT,
    withdrawn_lines=BIGINT,
    amount_change=BIGINT,
    month_lines=BIGINT,
    month_amount=BIGINT,
)


def initialize_monthly_totals(warehouse: Warehouse) -> None:
    """Aggregate silver sales by order month and create an empty restatement ledger."""
    monthly_sales = _aggregate_by_month(warehouse.silver.scan(SALES.name))
    totals = monthly_sales.toDF("order_month", "month_lines", "month_amount")
    warehouse.gold.define_table(RESTATEMENTS, RESTATEMENT_COLUMNS)
    warehouse.gold.publish(MONTHLY_TOTALS, totals)


def apply_sales_extracts(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Record each sales extract's monthly deltas, merge it into silver and update the totals.

    An extract reverses the existing lines of its orders and posts their replacements. Extracts
    already in the ledger are not posted again, so an interrupted run is safe to retry. New extracts
    must be later than any merged into silver, or the lines they reverse would already be gone.
    """
    silver, gold = warehouse.silver, warehouse.gold
    ledger = gold.scan(RESTATEMENTS)
    silver_sales = silver.scan(SALES.name)
    keyed_lines = drop_null_keys(extracts, ["sls_ord_num"])
    new_lines = join_lookup(
        keyed_lines, ledger.select("extract_dt").distinct(), "extract_dt", "anti"
    )
    if min_extract_date := new_lines.agg(F.min("extract_dt")).first()[0]:
        if not silver_sales.filter(col("extract_dt") >= min_extract_date).isEmpty():
            raise ValueError(
                f"Silver has already moved past the extract of {min_extract_date}"
            )
        existing_lines = join_lookup(
            silver_sales,
            new_lines.select("sls_ord_num").distinct(),
            "sls_ord_num",
            "semi",
        )
        deltas = _compute_monthly_deltas(
            existing_lines, cleansed_like_stored(silver, new_lines)
        )
        gold.publish(
            RESTATEMENTS,
            ledger.unionByName(
                _with_running_balances(deltas, _read_current_totals(gold))
            ),
        )
    merge_sales(silver, extracts)
    gold.publish(MONTHLY_TOTALS, _read_current_totals(gold))


def _aggregate_by_month(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(
        *keys, trunc("sls_order_dt", "month").alias("order_month")
    ).agg(count("*").alias("lines"), total("sls_sales").alias("amount"))


def _compute_monthly_deltas(
    existing_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    """Compute deltas per extract and month, with each order version reversing the previous one.

    Lines are pre-aggregated, so an order's window partition is bounded by its dates and months.
    """
    versions = union_all([existing_lines, new_lines.withColumn("is_posted", lit(True))])
    # The full load has no extract date, so use a sentinel that is earlier than any extract.
    extract_day = coalesce(unix_date("extract_dt").cast("bigint"), lit(-(1 << 32)))
    order_window = Window.partitionBy("sls_ord_num").orderBy(extract_day.desc())
    later_versions_window = order_window.rangeBetween(Window.unboundedPreceding, -1)
    deltas = (
        _aggregate_by_month(versions, "sls_ord_num", "extract_dt", "is_posted")
        .withColumn("withdrawn_dt", F.min("extract_dt").over(later_versions_window))
        .selectExpr(
            "order_month",
            """stack(2, if(is_posted, extract_dt, NULL), lines, 0L, amount,
                        withdrawn_dt, 0L, lines, -amount)
               AS (extract_dt, posted_lines, withdrawn_lines, amount_change)""",
        )
    )
    agg_exprs = (F.sum(name).alias(name) for name in deltas.columns[2:])
    return (
        deltas.dropna(subset="extract_dt")
        .groupBy("extract_dt", "order_month")
        .agg(*agg_exprs)
    )


def _with_running_balances(deltas: DataFrame, totals: DataFrame) -> DataFrame:
    window = Window.partitionBy("order_month").orderBy(asc_nulls_first("extract_dt"))
    line_count = F.sum(
        coalesce("month_lines", col("posted_lines") - col("withdrawn_lines"))
    )
    amount = F.sum(coalesce("month_amount", "amount_change"))
    balances = {
        "month_lines": line_count.over(window),
        "month_amount": amount.over(window),
    }
    return union_all([deltas, totals]).withColumns(balances).dropna(subset="extract_dt")


def _read_current_totals(gold: Layer) -> DataFrame:
    """Read the monthly totals, preferring the ledger in case an interrupted run left them stale."""
    totals = gold.scan(MONTHLY_TOTALS)
    entries = union_all(
        [totals, gold.scan(RESTATEMENTS, ["extract_dt", *totals.columns])]
    )
    return get_latest_per_key(entries, ["order_month"], ["extract_dt"]).drop(
        "extract_dt"
    )
