"""Ingestion of CSV files into typed landing tables."""

from starload.plans.landing.jobs import (
    feed_schema_misfits,
    land_customer_feed,
    land_product_feed,
    land_sales_feed,
)

__all__ = [
    "feed_schema_misfits",
    "land_customer_feed",
    "land_product_feed",
    "land_sales_feed",
]
