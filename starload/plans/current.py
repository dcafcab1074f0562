"""The latest product and customer attributes, one row per key, for joining to sales without fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.functions.columns import none_null
from starload.model.retail import CUSTOMERS, DIM_PRODUCT, DIM_PROFILE, PRODUCTS
from starload.model.schema import Feed, Table
from starload.operators.dedup import max_per_key
from starload.operators.frames import union_all
from starload.sources.inputs import InputReader


def get_current_products(inputs: InputReader, *attributes: str) -> DataFrame:
    """Return each product's latest attributes from the dimension or feed, keyed by the sales join key `product_sku`."""
    return _get_latest_records(
        inputs, DIM_PRODUCT, PRODUCTS, attributes
    ).withColumnRenamed("sku", "product_sku")


def get_current_profiles(inputs: InputReader, *attributes: str) -> DataFrame:
    """Return each customer's latest attributes. Stored profiles have no timestamp and rank as undated records."""
    return _get_latest_records(inputs, DIM_PROFILE, CUSTOMERS, attributes)


def get_product_categories(inputs: InputReader) -> DataFrame:
    return get_current_products(inputs, "product_category").withColumnRenamed(
        "product_category", "category"
    )


def _get_latest_records(
    inputs: InputReader, dimension: Table, feed: Feed, attributes: tuple[str, ...]
) -> DataFrame:
    combined_df = union_all([inputs.table(dimension), inputs.feed(feed)]).filter(
        none_null(feed.key)
    )
    return max_per_key(combined_df, feed.key, ["created_time", *attributes]).drop(
        "created_time"
    )
