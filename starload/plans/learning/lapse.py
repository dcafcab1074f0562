"""Customer lapse (churn) prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, log1p, when

from starload.functions.columns import none_null
from starload.functions.dates import truncate_to_day, timestamp_literal
from starload.model.retail import CUSTOMERS, SALES
from starload.operators.dedup import max_per_key
from starload.plans.learning.features import (
    PROFILE_INPUTS,
    feature_vector,
    train_test_label,
    profile_features,
)
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize

CUTOFF_DATE = date(2023, 10, 1)
LOOKBACK_DAYS = (30, 90, 180)
REG_PARAM = 0.02


def customer_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that each customer who bought before `cutoff` makes no purchase on or after it.

    Fits a logistic regression on the 'train' customers. Features use only sales and records from before the cutoff.
    """
    inputs = InputReader(spark, data_dir)
    pre_cutoff_records = inputs.feed(CUSTOMERS).filter(
        col("created_time") < timestamp_literal(cutoff)
    )
    profiles = max_per_key(
        pre_cutoff_records, CUSTOMERS.key, ["created_time", *PROFILE_INPUTS]
    )
    features = feature_vector([*_purchase_features(), *profile_features()])
    buyers = materialize(
        _aggregate_purchase_history(inputs.feed(SALES), cutoff)
        .join(profiles, "customer_id", "left")
        .select("customer_id", train_test_label().alias("role"), "lapsed", features)
    )

    training = buyers.filter("role = 'train'").withColumn(
        "label", col("lapsed").cast("double")
    )
    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        # A classifier needs both classes in the training set, so fall back to a constant probability.
        scored = buyers.withColumn(
            "lapse_probability", lit(0.5 if base_rate is None else base_rate)
        )
    else:
        model = LogisticRegression(regParam=REG_PARAM, maxIter=30, tol=1e-4).fit(
            training
        )
        scored = model.transform(buyers).withColumn(
            "lapse_probability", vector_to_array("probability")[1]
        )
    return scored.select("customer_id", "role", "lapsed", "lapse_probability")


def _aggregate_purchase_history(sales: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate each pre-cutoff buyer's visits. Visits are distinct days, so duplicate rows have no effect."""
    days_before = datediff(lit(cutoff), truncate_to_day("sales_timestamp")).alias(
        "days_before"
    )
    visits = (
        sales.filter(none_null(["customer_id", "sales_timestamp"]))
        .select("customer_id", days_before)
        .distinct()
    )
    pre_cutoff_days = when(col("days_before") > 0, col("days_before"))
    purchase_history = visits.groupBy("customer_id").agg(
        (F.min("days_before") > 0).alias("lapsed"),
        F.min(pre_cutoff_days).alias("recency"),
        F.max(pre_cutoff_days).alias("tenure"),
        count(pre_cutoff_days).alias("visits"),
        *(
            count_if(pre_cutoff_days <= days).alias(f"visits_{days}")
            for days in LOOKBACK_DAYS
        ),
    )
    return purchase_history.filter("visits > 0")


def _purchase_features() -> list[Column]:
    inactivity_ratio = col("recency") / col("tenure")
    missed_visits = inactivity_ratio * col("visits")
    counts = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{days}" for days in LOOKBACK_DAYS),
        missed_visits,
    ]
    return [col("recency"), inactivity_ratio, *map(log1p, counts)]
