"""Predict repurchase probability using logistic regression trained on earlier periods."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    sqrt,
    when,
)

from cupel.plans.star import filter_dated_lines
from cupel.sources.scratch import checkpoint

_LOOKBACK_DAYS = (90, 182, 365)


def predict_repurchase(
    lines: DataFrame, cutoff: date, horizon_months: int = 6, training_periods: int = 2
) -> DataFrame:
    """Predict each existing buyer's probability of ordering in the horizon starting at ``cutoff``.

    The ``score`` is trained and computed only on lines before ``cutoff``. ``ordered_again`` holds
    the actual outcome for evaluation. ``training_periods`` bounds the training set: one labelled
    row per buyer for each of that many periods before ``cutoff``. Features always cover the
    buyer's full history up to the start of the period.
    """
    snapshots = checkpoint(
        _build_snapshots(lines, cutoff, horizon_months, training_periods)
    )
    is_held_out = col("periods_back") == 0
    score = _fit_score_expression(snapshots.filter(~is_held_out))
    return snapshots.filter(is_held_out).select(
        "customer_id", "ordered_again", score.alias("score")
    )


def _build_snapshots(
    lines: DataFrame, cutoff: date, horizon_months: int, n_periods: int
) -> DataFrame:
    """Aggregate each buyer's history as of each period's start, labelled by repurchase in it."""
    visits = (
        filter_dated_lines(lines, "customer_id")
        .select("customer_id", "order_date")
        .distinct()
    )
    period_visits = visits.withColumn(
        "periods_back", explode(lit([*range(n_periods + 1)]))
    )
    start, end = (
        add_months(lit(cutoff), (offset - col("periods_back")) * horizon_months)
        for offset in (0, 1)
    )
    order_date = col("order_date")
    age = col("age")
    snapshots = (
        period_visits.withColumn(
            "age", when(order_date < start, datediff(start, order_date))
        )
        .groupBy("customer_id", "periods_back")
        .agg(
            F.min(age).alias("recency"),
            F.max(age).alias("tenure"),
            count(age).alias("visits"),
            *(count_if(age <= days).alias(f"visits_{days}") for days in _LOOKBACK_DAYS),
            bool_or(age.isNull() & (order_date < end)).alias("ordered_again"),
        )
    )
    return snapshots.filter(col("visits") > 0)


def _build_features() -> list[Column]:
    count_cols = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{days}" for days in _LOOKBACK_DAYS),
    ]
    inactivity_ratio = col("recency") / col("tenure")
    missed_visits = log1p(inactivity_ratio * col("visits"))
    return [*map(log1p, count_cols), sqrt("recency"), inactivity_ratio, missed_visits]


def _fit_score_expression(snapshots: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression evaluated in the JVM."""
    n_examples, n_positives = snapshots.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if n_positives in (0, n_examples):
        return lit((n_positives + 1) / (n_examples + 2))
    features = _build_features()
    training = snapshots.select(
        array_to_vector(array(*features)).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, maxIter=40, tol=1e-4).fit(training)
    terms = (
        float(weight) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    # Round off floating-point noise, which depends on the order in which task results are summed.
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
