"""Imputation of missing or out-of-range credit scores."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from starload.model.constraints import CREDIT_SCORES
from starload.model.retail import CUSTOMERS
from starload.operators.dedup import max_per_key
from starload.plans.learning.features import (
    PROFILE_INPUTS,
    feature_vector,
    train_test_label,
    profile_features,
)
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize

# Ridge penalty in score points. It keeps the fit solvable, as each column's one-hot features are nearly collinear.
REG_PARAM = 5.0


def credit_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's credit score from the rest of their latest profile using ridge regression.

    `role` is 'impute' if the customer has no valid score. Otherwise it is 'train', or 'test' for the holdout set.
    """
    low = float(CREDIT_SCORES.low)
    high = float(CREDIT_SCORES.high)
    records = (
        InputReader(spark, data_dir)
        .feed(CUSTOMERS)
        .filter(col("customer_id").isNotNull())
    )
    latest_records = max_per_key(
        records, CUSTOMERS.key, ["created_time", "credit_score", *PROFILE_INPUTS]
    )
    is_valid = col("credit_score").between(low, high)
    customers = materialize(
        latest_records.select(
            "customer_id",
            when(is_valid, train_test_label()).otherwise("impute").alias("role"),
            when(is_valid, col("credit_score")).alias("known_score"),
            feature_vector(profile_features()),
        )
    )

    training = customers.filter("role = 'train'")
    min_score, max_score = training.agg(
        F.min("known_score"), F.max("known_score")
    ).first()
    if min_score == max_score:
        # The label is constant or the training set is empty: predict that score, or the midpoint of the range.
        scored = customers.withColumn(
            "prediction",
            lit((low + high) / 2 if min_score is None else float(min_score)),
        )
    else:
        model = LinearRegression(
            labelCol="known_score", regParam=REG_PARAM, solver="normal"
        ).fit(training)
        scored = model.transform(customers)
    clamped_score = least(greatest("prediction", lit(low)), lit(high))
    return scored.select(
        "customer_id", "role", "known_score", clamped_score.alias("predicted_score")
    )
