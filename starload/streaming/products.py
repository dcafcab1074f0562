"""Streaming pipeline that maintains current prices from product revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.model.retail import LIVE_LAYER, PRODUCTS
from starload.model.schema import Table, timestamp
from starload.plans.dimensions.products import build_price_periods
from starload.plans.feeds import price_points
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse
from starload.streaming.flow import MicroBatchPipeline
from starload.streaming.keyed import MergeOnReadTable, KeyedView

PRICE_POINTS = Table(
    LIVE_LAYER,
    "price_points",
    PRODUCTS.delivered.pick(*PRODUCTS.key, "created_time", "price"),
)
PRICE_FIELDS = (
    *PRODUCTS.delivered.pick(*PRODUCTS.key, "price", "last_price"),
    timestamp("price_since"),
)
LIVE_PRICES = MergeOnReadTable(
    Table(LIVE_LAYER, "product_prices", PRICE_FIELDS), PRODUCTS.key
)


def stream_product_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream product revisions and return each product's current price, previous price and price change time."""
    revisions_df = InputReader(spark, data_dir).stream(PRODUCTS)
    return LIVE_PRICES.read(
        build_price_pipeline(Warehouse(spark, warehouse_dir), revisions_df).drain()
    )


def build_price_pipeline(
    warehouse: Warehouse, revisions_df: DataFrame
) -> MicroBatchPipeline:
    """Build the price upsert pipeline. Late revisions are ordered by `created_time` and may change `last_price`."""
    view = KeyedView(PRICE_POINTS, LIVE_PRICES, _get_current_prices)
    prices_df = revisions_df.select(*PRICE_POINTS.columns)
    return MicroBatchPipeline(
        "product_prices",
        warehouse,
        prices_df,
        lambda commit, batch: view.add(commit, price_points(batch)),
    )


def _get_current_prices(points: DataFrame) -> DataFrame:
    current_df = build_price_periods(points).filter(col("valid_to").isNull())
    return current_df.withColumnsRenamed(
        {"previous_price": "last_price", "valid_from": "price_since"}
    )
