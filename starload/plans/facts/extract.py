"""A denormalized reporting table for tools that do not support joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starload.functions.dates import month_partition_value
from starload.functions.measures import line_measures
from starload.model.retail import (
    CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PROFILE,
    FACT_SALES,
    MART_LAYER,
    SALES,
    SALES_PRODUCT_KEY,
    YEAR_END,
    YEAR_START,
)
from starload.model.schema import Table
from starload.operators.calendar import build_calendar
from starload.operators.skew import HotKeys, compute_task_count
from starload.plans.current import get_current_products, get_current_profiles
from starload.plans.feeds import deduplicate_and_partition_sales
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse

FACT_COLUMNS = (
    "sales_date_key",
    "order_id",
    "customer_id",
    *SALES_PRODUCT_KEY,
    "quantity",
    "sales_value",
    "margin",
)
CALENDAR_COLUMNS = ("quarter", "month", "is_weekend")
PRODUCT_DIM_COLUMNS = ("product_category", "brand_name")
PROFILE_DIM_COLUMNS = ("customer_band", "income_level")

STAR_EXTRACT = Table(
    MART_LAYER,
    "sales_star_extract",
    (
        *FACT_SALES.pick(*FACT_COLUMNS),
        *DIM_DATE.pick(*CALENDAR_COLUMNS),
        *DIM_PRODUCT.pick(*PRODUCT_DIM_COLUMNS),
        *DIM_PROFILE.pick(*PROFILE_DIM_COLUMNS),
    ),
)


def sales_star_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Sequence[str] | None = None,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Write every sale line with its calendar, current product and current profile attributes.

    The table is partitioned by month (yyyymm, or 'undated' for sales outside `start_date` to `end_date`). If
    `months` is given, only those partitions are recomputed and overwritten.
    """
    inputs = InputReader(spark, data_dir)
    sales = inputs.feed(SALES)
    # The calendar has one row per day in the range, so it is safe to broadcast regardless of sales volume.
    calendar_df = build_calendar(spark, start_date, end_date).withColumnRenamed(
        "date_key", "sales_date_key"
    )
    product_hot_keys = HotKeys.of(sales, SALES_PRODUCT_KEY)
    customer_hot_keys = HotKeys.of(sales, CUSTOMERS.key)
    num_tasks = compute_task_count(sales)
    selected_columns = dict.fromkeys(
        [*FACT_COLUMNS, *CALENDAR_COLUMNS, *product_hot_keys.placement]
    )
    lines = (
        deduplicate_and_partition_sales(sales, product_hot_keys)
        .withColumns(line_measures())
        .join(broadcast(calendar_df), "sales_date_key", "left")
        .select(
            *selected_columns, month_partition_value(col("date")).alias("booked_in")
        )
    )
    if months is not None:
        lines = lines.filter(col("booked_in").isin(*months))
    with_product_df = product_hot_keys.join(
        lines, get_current_products(inputs, *PRODUCT_DIM_COLUMNS), tasks=num_tasks
    )
    denormalized_df = customer_hot_keys.join(
        with_product_df,
        get_current_profiles(inputs, *PROFILE_DIM_COLUMNS),
        tasks=num_tasks,
    )

    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        commit.replace(
            STAR_EXTRACT,
            denormalized_df,
            partition_by=col("booked_in"),
            partitions=months,
        )
    return warehouse.read(STAR_EXTRACT)
