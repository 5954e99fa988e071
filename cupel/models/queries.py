"""Run preconfigured models on a directory of raw Parquet tables, with holdouts for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.conventions import REPORTING_DATE
from cupel.models.anomalies import find_anomalous_lines
from cupel.models.demand import forecast_demand
from cupel.models.product_lines import impute_product_lines
from cupel.models.repurchase import predict_repurchase
from cupel.models.segments import segment_customers
from cupel.plans.star import filter_dated_lines
from cupel.plans.views import Views
from cupel.reports.customers import buyer_rfm_metrics
from cupel.schemas import SALES
from cupel.sources.tables import RawTables

# Holdout periods: the six months and the year before the reporting date.
HOLDOUT_START_DATE = date(2025, 7, 1)
HOLDOUT_YEAR = 2025


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        buyer_rfm_metrics(Views.of_folder(spark, data_dir).sales_lines(), as_of)
    )


def customer_repurchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START_DATE,
    training_periods: int = 2,
) -> DataFrame:
    """Return each buyer's repurchase probability and outcome for the six months from ``cutoff``."""
    lines = Views.of_folder(spark, data_dir).sales_lines()
    return predict_repurchase(lines, cutoff, training_periods=training_periods)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return forecast and actual units per category for each month of ``year``."""
    views = Views.of_folder(spark, data_dir)
    return forecast_demand(views.sales_lines(), views.dim_products(), year)


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product line for every product, as a suggested value where it is missing."""
    return impute_product_lines(Views.of_folder(spark, data_dir).dim_products())


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous sales lines that pass all data quality rules, ranked by descending score."""
    return find_anomalous_lines(RawTables(spark, data_dir).bronze(SALES))
