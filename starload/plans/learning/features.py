"""Train/test split and numeric profile features shared by the customer models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    md5,
    substring,
    transform,
    when,
)

from starload.model.constraints import (
    BANDS,
    CUSTOMER_TYPES,
    FLAG,
    LEVELS,
    OCCUPATIONS,
    sql_literal,
)
from starload.model.retail import PROFILE_ATTRIBUTES

PROFILE_INPUTS = (*PROFILE_ATTRIBUTES, "customer_type", "dob")
LEVEL_VALUES = tuple(range(LEVELS.low, LEVELS.high + 1))
BIRTH_DECADES = tuple(range(193, 202))

# Maps each SQL expression over a customer record to the values to one-hot encode.
PROFILE_INDICATORS = {
    "account_status": FLAG.values,
    "customer_type": CUSTOMER_TYPES.values,
    "customer_class": LEVEL_VALUES,
    "upper(customer_band)": BANDS.values,
    "income_level": LEVEL_VALUES,
    "initcap(trim(customer_occupation_category))": OCCUPATIONS.values,
    "year(dob) div 10": BIRTH_DECADES,
}


def train_test_label() -> Column:
    """Label 3/16 of customers 'test' and the rest 'train'. The split hashes only the id, so it is deterministic."""
    return when(
        substring(md5("customer_id"), 1, 1).isin("0", "1", "2"), "test"
    ).otherwise("train")


def profile_features() -> list[Column]:
    """One-hot encode the allowed values. A null or invalid value sets no indicator, so dirty data adds no columns."""
    return [
        expr(f"{expression} = {sql_literal(value)}")
        for expression, values in PROFILE_INDICATORS.items()
        for value in values
    ]


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into an ML vector, replacing nulls with 0."""
    values = array(*(feature.cast("double") for feature in features))
    return array_to_vector(
        transform(values, lambda value: coalesce(value, lit(0.0)))
    ).alias("features")
