"""Customer behaviour reports. ``lines`` is the sales fact table and ``customers`` its dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    isnull,
    lag,
    lead,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from cupel.functions.measures import date_or_today, month_index, total
from cupel.operators.checks import drop_null_keys
from cupel.operators.ranking import with_quantile_scores
from cupel.operators.skew import aggregate_by
from cupel.plans.star import filter_dated_lines
from cupel.sources.scratch import checkpoint


def customer_totals(
    lines: DataFrame, customers: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute orders, spend and recency per customer, including customers with no purchases."""
    purchase_totals = aggregate_by(
        drop_null_keys(lines, ["customer_id"]), ["customer_id"], _purchase_totals
    )
    return (
        customers.select("customer_id", "country")
        .join(purchase_totals, "customer_id", "left")
        .fillna(0, ["orders", "products", "quantity", "amount"])
        .withColumn("recency_days", datediff(date_or_today(as_of), "last_order_date"))
        .withColumn("avg_order_value", try_divide("amount", "orders"))
    )


def _purchase_totals(lines: DataFrame) -> DataFrame:
    """Aggregate per buyer, exploding each line into an order row with measures and a product row.

    Unlike two distinct counts, this needs no extra shuffle if lines are partitioned by customer.
    """
    is_order = col("is_order")
    exploded_df = lines.withColumn("is_order", explode(lit([True, False]))).select(
        "customer_id",
        "is_order",
        when(is_order, col("order_number"))
        .otherwise(col("product_number"))
        .alias("number"),
        *(
            when(is_order, col(c)).alias(c)
            for c in ("quantity", "amount", "order_date")
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("quantity", "amount")]
    has_number = col("number").isNotNull()
    return (
        exploded_df.groupBy("customer_id", "is_order", "number")
        .agg(
            *sum_exprs,
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
        .groupBy("customer_id")
        .agg(
            count_if(has_number & is_order).alias("orders"),
            count_if(has_number & ~is_order).alias("products"),
            *sum_exprs,
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
        )
    )


def buyer_rfm_metrics(lines: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend."""
    return (
        filter_dated_lines(lines, "customer_id")
        .groupBy("customer_id")
        .agg(
            datediff(date_or_today(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_number").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )


def rfm_scores(
    lines: DataFrame, as_of: date | None = None, num_quantiles: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``num_quantiles`` (best) on recency, frequency and spend."""
    score_metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quantile_scores(
        checkpoint(buyer_rfm_metrics(lines, as_of)), score_metrics, num_quantiles
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first purchase month."""
    customer_months = (
        filter_dated_lines(lines, "customer_id")
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(total("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("customers"), F.sum("amount").alias("amount")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (col("customers") / cohort_size).alias("retention"),
        "amount",
    )


def rolling_active_buyers(
    lines: DataFrame, window_days: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Count new buyers and exact distinct buyers over the trailing ``window_days`` per sales day.

    Purchases at most one window apart form a session. Active buyers are the sessions started so
    far minus those that ended at least one window ago, which avoids exploding purchases by day.
    The unpartitioned windows run over one row per day, so the date range bounds their size.
    """
    day = col("day")
    purchase_days = filter_dated_lines(lines, "customer_id").selectExpr(
        "customer_id", "unix_date(order_date) AS day"
    )
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    gaps_df = purchase_days.distinct().select(
        day,
        (day - lag(day).over(customer_window)).alias("since"),
        (lead(day).over(customer_window) - day).alias("until"),
    )

    event_counts, active_counts = [], []
    day_window = Window.orderBy(day)
    for num_days in window_days:
        for event, gap in (("begun", col("since")), ("ended", col("until"))):
            event_counts.append(
                count_if(gap.isNull() | (gap > num_days)).alias(f"{event}_{num_days}")
            )
        started_count = F.sum(f"begun_{num_days}").over(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        ended_count = F.sum(f"ended_{num_days}").over(
            day_window.rangeBetween(Window.unboundedPreceding, -num_days)
        )
        active_counts.append(
            (started_count - zeroifnull(ended_count)).alias(f"active_{num_days}d")
        )

    daily_df = gaps_df.groupBy(day).agg(
        count_if(isnull("since")).alias("new_customers"), *event_counts
    )
    return daily_df.select(
        date_from_unix_date(day).alias("order_date"), "new_customers", *active_counts
    )
