"""Market basket analysis. A basket is the set of distinct products purchased under one order id, excluding returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starload.functions.columns import none_null
from starload.model.retail import SALES
from starload.operators.itemsets import Baskets
from starload.sources.inputs import InputReader


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their `lift` (observed / expected)."""
    baskets = _load_baskets(spark, data_dir)
    lift = (
        col("baskets")
        * float(baskets.count())
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return baskets.frequent_pairs(min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Return all frequent itemsets of two or more products that occur in at least `min_baskets` baskets."""
    itemsets = _load_baskets(spark, data_dir).frequent_sets(min_baskets)
    return itemsets.select(
        col("items").alias("products"), size("items").alias("set_size"), "baskets"
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    sales = InputReader(spark, data_dir).feed(SALES)
    purchases = sales.filter(
        none_null(["order_id", "product_id"]) & (col("quantity") > 0)
    )
    return Baskets(purchases, "order_id", "product_id")
