"""Exact column profiles and late-arrival statistics for the feeds. All rows are counted, including duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    length,
    lit,
    struct,
    timestamp_diff,
    trim,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType

from starload.functions.dates import truncate_to_day, timestamp_literal
from starload.functions.measures import total
from starload.model.retail import FEEDS, YEAR_START
from starload.model.schema import Feed, Field
from starload.operators.frames import create_literal_df, union_all
from starload.plans.feeds import union_feed_results
from starload.sources.inputs import InputReader


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, distinct and top-value counts per feed column, plus blank count and maximum length for strings."""
    inputs = InputReader(spark, data_dir)
    cells = union_feed_results(
        {feed: _unpivot_cells(inputs.feed(feed), feed) for feed in FEEDS}
    )
    frequencies = cells.groupBy("feed", "column_name", "text", "number").agg(
        count("*").alias("rows")
    )
    schema_columns = create_literal_df(
        spark,
        [
            (feed.name, field.name, field.dtype == StringType())
            for feed in FEEDS
            for field in feed.fields
        ],
        "feed string, column_name string, is_text boolean",
    )
    row_count = col("rows")
    is_text = bool_or("is_text")
    is_null = col("text").isNull() & col("number").isNull()
    return (
        union_all([frequencies, schema_columns])
        .groupBy("feed", "column_name")
        .agg(
            total(row_count).alias("row_count"),
            total(when(is_null, row_count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, row_count).otherwise(0)).alias("top_count"),
            when(is_text, total(when(trim("text") == "", row_count))).alias(
                "blank_count"
            ),
            F.max(length("text")).alias("max_length"),
        )
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per feed and batch, how many rows missed the previous batch and exact quantiles of the delay in days.

    Rows are pre-aggregated by creation date, so the window functions run over days rather than individual rows.
    """
    inputs = InputReader(spark, data_dir)
    delay = datediff("load_date", truncate_to_day("created_time")).alias("delay")
    delays = union_feed_results(
        {feed: inputs.feed(feed).select("load_date", delay) for feed in FEEDS}
    )

    dated_row_count = F.sum(when(col("delay").isNotNull(), col("count")))
    batch_window = Window.partitionBy("feed", "load_date")
    prior_batches_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("load_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    histogram = (
        delays.groupBy("feed", "load_date", "delay")
        .count()
        .withColumns(
            {
                "interval": datediff(
                    "load_date", F.max("load_date").over(prior_batches_window)
                ),
                "within": dated_row_count.over(batch_window.orderBy("delay")),
                "dated": dated_row_count.over(batch_window),
            }
        )
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(when(col("within") * 100 >= col("dated") * percent, col("delay")))

    return histogram.groupBy("feed", "load_date").agg(
        total("count").alias("row_count"),
        total(when(col("delay").isNull(), col("count"))).alias("undated_rows"),
        total(when(col("delay") > col("interval"), col("count"))).alias("late_rows"),
        delay_percentile(50).alias("median_delay"),
        delay_percentile(99).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def _unpivot_cells(df: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot to one row per cell: strings as `text`, other types as `number` (much cheaper to build and group by)."""

    def build_cell(field: Field) -> Column:
        text = (
            col(field.name) if field.dtype == StringType() else lit(None).cast("string")
        )
        return struct(
            lit(field.name).alias("column_name"),
            text.alias("text"),
            _encode_as_integer(field).alias("number"),
        )

    return df.select(inline(array(*map(build_cell, feed.fields))))


def _encode_as_integer(field: Field) -> Column:
    """Encode each distinct value as a distinct integer. Return null for string columns."""
    match field.dtype:
        case StringType():
            encoded = lit(None)
        case DecimalType(scale=scale):
            encoded = col(field.name) * 10**scale
        case DateType():
            encoded = unix_date(field.name)
        case TimestampNTZType():
            encoded = timestamp_diff(
                "MICROSECOND", timestamp_literal(YEAR_START), field.name
            )
        case _:
            encoded = col(field.name)
    return encoded.cast("bigint")
