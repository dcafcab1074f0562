"""Customer segmentation by purchase behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starload.model.retail import SALES
from starload.operators.frames import cached
from starload.plans.learning.features import feature_vector
from starload.plans.parallel import run_concurrently
from starload.plans.reports.buyers import compute_rfm_metrics
from starload.sources.inputs import InputReader

RFM_COLUMNS = ("recency_days", "order_count", "sales_value")

# K-means only finds a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2, 3)


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardised recency, order count and spend.

    Segments are numbered from 1 in ascending order of spend.
    """
    buyers = compute_rfm_metrics(InputReader(spark, data_dir).feed(SALES))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    moments = buyers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    if not scaled_features:
        return buyers.withColumn("segment", lit(1))

    buyer_features = buyers.select("*", feature_vector(scaled_features))
    with cached(buyer_features.select("features")) as training:
        fit_steps = (
            partial(KMeans(k=segments, seed=seed, maxIter=20, tol=0.02).fit, training)
            for seed in SEEDS
        )
        model = min(
            run_concurrently(spark, *fit_steps),
            key=lambda candidate: candidate.summary.trainingCost,
        )

    clustered = model.transform(buyer_features)
    cluster_spend = (
        clustered.groupBy("prediction")
        .agg(avg(log_features[-1]).alias("spend"))
        .select("spend", "prediction")
    )
    clusters_by_spend = [cluster for _, cluster in sorted(cluster_spend.collect())]
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))
