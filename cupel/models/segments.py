"""Segment customers using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from cupel.sources.scratch import checkpoint

RFM_COLUMNS = ("recency_days", "frequency", "monetary")

# K-means has converged once the centroids move by less than this many standard deviations.
_TOLERANCE = 0.02
_MIN_STDDEV = 1e-9


def segment_customers(
    buyers: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` to :func:`~cupel.reports.customers.buyer_rfm_metrics` output.

    The metrics are log-transformed and standardised so that a few very large accounts do not
    dominate the clustering.
    """
    buyers = checkpoint(buyers)
    log_rfm = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stats = buyers.agg(
        *(struct(avg(x), zeroifnull(stddev_pop(x))) for x in log_rfm)
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(log_rfm, stats, strict=True)
        if stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return buyers.withColumn("segment", lit(0))
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, tol=_TOLERANCE, maxIter=50, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
