"""Load the SCD Type 3 product dimension and build the full price history, which the dimension does not retain."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.model.retail import DIM_PRODUCT, PRODUCTS, YEAR_CLOSE_TIME
from starload.operators.scd3 import Scd3
from starload.operators.timeline import Timeline, build_validity_periods
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.feeds import price_points
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Snapshot, Warehouse

PRODUCT_PRICE_SCD3 = Scd3(PRODUCTS.key, tracked="price", remembered="last_price")


def product_scd3_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = YEAR_CLOSE_TIME,
) -> DataFrame:
    """Upsert each product's latest revision, keeping its previous price and ignoring stale revisions."""
    inputs = InputReader(spark, data_dir)
    with Warehouse(spark, warehouse_dir).start_from(
        inputs, DIM_PRODUCT
    ).commit() as commit:
        return stage_and_publish(
            commit,
            DIM_PRODUCT,
            merge_products(commit, inputs.feed(PRODUCTS), load_time),
        )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and list price period, including the previous period's price."""
    return build_price_periods(InputReader(spark, data_dir).feed(PRODUCTS))


def merge_products(
    snapshot: Snapshot, revisions_df: DataFrame, load_time: date | datetime
) -> DataFrame:
    """Return the snapshot's product dimension with `revisions_df` merged in as one batch."""
    return PRODUCT_PRICE_SCD3.merge(snapshot.read(DIM_PRODUCT), revisions_df, load_time)


def build_price_periods(revisions_df: DataFrame) -> DataFrame:
    """Build each product's price periods, from `valid_from` (inclusive) to `valid_to` (exclusive, null if current)."""
    timeline = Timeline.of(revisions_df, PRODUCTS.key, "created_time")
    return build_validity_periods(
        price_points(revisions_df), timeline, ["price"], end="valid_to"
    ).select(
        *PRODUCTS.key,
        col("created_time").alias("valid_from"),
        "valid_to",
        "price",
        col("before.price").alias("previous_price"),
    )
