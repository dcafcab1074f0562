"""Warehouse loads implemented as Structured Streaming jobs.

Each module builds a `MicroBatchPipeline` from streaming DataFrames. The jobs here process all available data in an
input table and return the result; start a pipeline with another trigger to keep it running. No pipeline uses a
watermark, so late rows are never dropped. Results do not depend on arrival order, micro-batch boundaries or restarts.
"""

from starload.streaming.customers import (
    stream_customer_audit,
    stream_customer_scd2,
    stream_email_conflicts,
    stream_profile_upsert,
)
from starload.streaming.products import stream_product_prices
from starload.streaming.sales import stream_hourly_sales, stream_sales_fact_load
from starload.streaming.waiting_sales import stream_sales_awaiting_customer

__all__ = [
    "stream_customer_audit",
    "stream_customer_scd2",
    "stream_email_conflicts",
    "stream_hourly_sales",
    "stream_product_prices",
    "stream_profile_upsert",
    "stream_sales_awaiting_customer",
    "stream_sales_fact_load",
]
