"""Tests that the models beat simple baselines on holdout data without data leakage."""

import random
from collections import defaultdict
from datetime import date
from itertools import islice, permutations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from cupel.models import queries
from cupel.models.anomalies import find_anomalous_lines
from cupel.models.demand import forecast_demand
from cupel.models.product_lines import impute_product_lines
from cupel.models.queries import HOLDOUT_START_DATE
from cupel.models.repurchase import predict_repurchase
from cupel.plans.star import with_dimension_attributes
from cupel.plans.views import Views
from cupel.schemas import SALES
from cupel.sources.scratch import checkpoint
from cupel.sources.tables import RawTables
from tests.compare import to_multiset


@pytest.fixture(scope="module")
def views(spark, medium_dir):
    return Views.of_folder(spark, medium_dir)


@pytest.fixture(scope="module")
def lines(views):
    return checkpoint(views.sales_lines())


@pytest.fixture(scope="module")
def products(views):
    return checkpoint(views.dim_products())


def test_segments_are_compact_and_non_empty(spark, medium_dir):
    rows = np.array(queries.customer_segments(spark, medium_dir).collect(), dtype=float)
    log_features = np.log1p(rows[:, 1:4].clip(0))
    labels = rows[:, 4].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(labels) == set(range(5))
    centroids = np.array([scaled_features[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.4 * (scaled_features**2).sum()
    )


def test_repurchase_scores_meet_auc_and_calibration_targets_without_leakage(
    spark, medium_dir, lines
):
    rows = queries.customer_repurchase_scores(spark, medium_dir).collect()
    scores = np.array([r.score for r in rows])
    repurchased = np.array([r.ordered_again for r in rows])
    assert (
        np.sign(scores[repurchased, None] - scores[~repurchased]).mean() + 1
    ) / 2 >= 0.75
    assert scores.mean() == pytest.approx(repurchased.mean(), abs=0.1)

    train_only_scores_df = predict_repurchase(
        lines.filter(col("order_date") < HOLDOUT_START_DATE), HOLDOUT_START_DATE
    )
    assert to_multiset(train_only_scores_df) == to_multiset(
        (row.customer_id, False, row.score) for row in rows
    )


def test_forecast_beats_prior_year_mean_without_leakage(lines, products):
    forecast = forecast_demand(lines, products, 2025).collect()
    enriched_df = with_dimension_attributes(
        lines, products, "product_number", "category"
    )
    prior_year_df = (
        enriched_df.filter("year(order_date) = 2024")
        .groupBy("category")
        .sum("quantity")
    )
    prior_year_units = defaultdict(int, prior_year_df.collect())
    total_abs_error = sum(
        abs(row.forecast_units - row.actual_units) for row in forecast
    )
    assert total_abs_error <= 0.8 * sum(
        abs(prior_year_units[row.category] / 12 - row.actual_units) for row in forecast
    )
    units_sold = (
        enriched_df.filter("year(order_date) = 2025").agg(F.sum("quantity")).first()[0]
    )
    assert sum(row.actual_units for row in forecast) == units_sold

    train_only_forecast_df = forecast_demand(
        lines.filter("year(order_date) < 2025"), products, 2025
    )
    assert to_multiset(train_only_forecast_df) == to_multiset(
        (r.category, r.order_month, 0, r.forecast_units) for r in forecast
    )


def test_forecast_captures_trend_and_seasonality_and_is_non_negative(frame):
    yearly_levels = {
        "growing": [1, 2, 3, 4],
        "dying": [9, 6, 3, 0],
        "late": [0, 0, 0, 2],
    }
    rows = [
        (name, date(2021 + year_offset, month, 9), level * (300 if month == 7 else 100))
        for name, levels in yearly_levels.items()
        for year_offset, level in enumerate(levels)
        for month in range(1, 13)
        if level
    ] + [("ancient", date(1900, 1, 1), 5), ("new", date(2025, 1, 1), 5)]
    products_df = frame(
        {(row[0], row[0]) for row in rows}, "product_number string, category string"
    )
    sales_df = frame(rows, "product_number string, order_date date, quantity bigint")
    july_df = forecast_demand(sales_df, products_df, 2025).filter(
        "month(order_month) = 7"
    )
    expected = {"growing": 1500, "dying": 0, "late": 600, "ancient": 0}
    actual = dict(july_df.select("category", "forecast_units").collect())
    assert actual == pytest.approx(expected, rel=0.01)


def test_forecast_uses_fifth_year_of_history(frame):
    rows = [
        (name, date(year, month, 9), 100 if year > 2020 else 20)
        for name, first_year in (("four", 2021), ("five", 2020))
        for year in range(first_year, 2025)
        for month in range(1, 13)
    ]
    products_df = frame(
        {(row[0], row[0]) for row in rows}, "product_number string, category string"
    )
    sales_df = frame(rows, "product_number string, order_date date, quantity bigint")
    forecasts = {
        row.category: row[-1]
        for row in forecast_demand(sales_df, products_df, 2025).collect()
    }
    assert forecasts["four"] == pytest.approx(100, rel=0.01) and forecasts["five"] > 115


def _split_purchases(sales_df):
    train = defaultdict(set)
    holdout = defaultdict(set)
    purchases_df = sales_df.select(
        "customer_id", "product_number", "order_date"
    ).dropna()
    for customer, product, order_date in purchases_df.collect():
        (train if order_date < HOLDOUT_START_DATE else holdout)[customer].add(product)
    return train, holdout


def _validate_recommendations(recommendations_df, purchases_by_customer):
    recommendations = defaultdict(list)
    all_products = set().union(*purchases_by_customer.values())
    for customer, rank, product in sorted(recommendations_df.collect()):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    assert set(recommendations) <= set(purchases_by_customer)
    for customer, purchased in purchases_by_customer.items():
        assert len(set(recommendations[customer]) & all_products - purchased) == len(
            recommendations[customer]
        )
        assert len(recommendations[customer]) == min(10, len(all_products - purchased))
    return recommendations


def test_imputation_uses_rare_predictive_token_in_large_vocabulary(frame):
    filler = " ".join(map("".join, islice(permutations(ascii_lowercase, 4), 70_000)))
    labelled_names = [("Road", "racer"), ("Touring", "rambler")]
    examples = [
        *((line, filler) for line, _ in labelled_names * 2),
        *labelled_names,
        *(("n/a", name) for _, name in labelled_names),
    ]
    products_df = frame(
        [
            (f"P{n}", 1, name, line, "c", "s", 1)
            for n, (line, name) in enumerate(examples)
        ],
        "product_number string, product_id long, product_name string, product_line string,"
        " category string, subcategory string, cost long",
    )
    predictions_df = impute_product_lines(products_df, features=1 << 18).filter(
        "product_line = 'n/a'"
    )
    actual = dict(predictions_df.select("product_number", "predicted_line").collect())
    assert actual == {"P6": "Road", "P7": "Touring"}


def test_imputation_meets_holdout_accuracy_without_label_leakage(products):
    rows = impute_product_lines(products).collect()
    holdout_rows = [row for row in rows if row.held_out]
    correct_count = sum(row.predicted_line == row.product_line for row in holdout_rows)
    assert correct_count >= 0.7 * len(holdout_rows) > 60

    masked_label = when(expr("product_id % 5 = 0 AND product_line != 'n/a'"), "Secret")
    masked_df = products.withColumn(
        "product_line", coalesce(masked_label, "product_line")
    )
    masked_predictions_df = impute_product_lines(masked_df)
    assert to_multiset(masked_predictions_df.drop("product_line")) == to_multiset(
        (row[0], *row[2:]) for row in rows
    )


@pytest.mark.parametrize("known", [["Road"], ["Road", "Touring"]])
def test_imputation_predicts_only_training_labels(products, known):
    predictions_df = impute_product_lines(
        products.filter(col("product_line").isin(*known, "n/a"))
    )
    assert {row.predicted_line for row in predictions_df.collect()} == set(known)


def test_injected_anomalies_rank_first_with_correct_reason(frame):
    rng = random.Random(8)

    def make_sales_row(order, product, quantity, price, ship_date="20240105"):
        measures = map(str, (quantity * price, quantity, price))
        return order, product, 1, "20240101", ship_date, "20240113", *measures

    normal_rows = [
        make_sales_row(
            f"W{n}",
            product,
            rng.randint(1, 3),
            price + rng.randint(0, 4),
            f"2024010{rng.randint(3, 7)}",
        )
        for n in range(150)
        for product, price in (("cheap", 20), ("dear", 2000))
    ]
    anomalous_rows = [
        make_sales_row("price", "cheap", 1, 2000),
        make_sales_row("quantity", "dear", 90, 2000),
        make_sales_row("shipping_time", "dear", 1, 2000, "20241224"),
    ]
    invalid_row = make_sales_row("breaks a rule", "cheap", -1, 9000)
    sales_df = frame([*normal_rows, *anomalous_rows, invalid_row], SALES.bronze)
    anomalies = find_anomalous_lines(sales_df).orderBy("rank").collect()
    assert [row.rank for row in anomalies] == [1, 2, 3]
    assert all(row.order_number == row.reason for row in anomalies)
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )


@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (queries.customer_segments, "segment BETWEEN 0 AND 4"),
        (queries.customer_repurchase_scores, "score BETWEEN 0 AND 1"),
        (queries.category_demand_forecast, "forecast_units BETWEEN 0 AND 1e18"),
        (queries.product_line_imputation, "predicted_line != 'n/a'"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, query, valid
):
    assert set(query(spark, odd_dir).selectExpr(valid).collect()) == {(True,)}
    assert query(spark, empty_dir).isEmpty()


def test_anomaly_detection_handles_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir
):
    scored_df = find_anomalous_lines(
        RawTables(spark, odd_dir).bronze(SALES), min_score=0
    )
    assert set(scored_df.selectExpr("score BETWEEN 0 AND 1e9").collect()) == {(True,)}
    assert queries.sales_anomaly_scores(spark, empty_dir).isEmpty()
