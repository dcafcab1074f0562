"""Forecasting the daily number of sale lines per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from starload.functions.dates import truncate_to_day
from starload.functions.measures import total
from starload.model.retail import SALES, SALES_PRODUCT_KEY, YEAR_START
from starload.plans.current import get_product_categories
from starload.plans.feeds import deduplicate_sales
from starload.sources.inputs import InputReader

FORECAST_START_DATE = date(2023, 12, 4)

# Pseudocount added to each weekday, so that sparse history does not produce strong weekly seasonality.
WEEKDAY_PRIOR_LINES = 5

# Trend shrinkage: a category with this many lines keeps half of its fitted slope, and larger ones nearly all of it.
HALF_TREND_LINES = 200


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    learn_from: date = YEAR_START,
    forecast_from: date = FORECAST_START_DATE,
    days: int = 28,
) -> DataFrame:
    """Return each category's forecast and actual sale line counts for `days` days starting at `forecast_from`.

    The model is a linear trend times a weekday factor. Both have closed-form solutions in a few sums, so one
    aggregation fits all categories at once, using only the days before `forecast_from`.
    """
    history_days = (forecast_from - learn_from).days
    if history_days < 7:
        raise ValueError("a forecast needs at least a week of history")
    day, line_count = col("day"), col("count")
    training_count = when(day < history_days, line_count)
    centred_day = day - (history_days - 1) / 2

    category_stats = (
        _count_daily_lines(
            InputReader(spark, data_dir), learn_from, history_days + days
        )
        .groupBy("category")
        .agg(
            F.sum(training_count).alias("lines"),
            F.sum(training_count * centred_day).alias("moment"),
            array(
                *(
                    total(when(day % 7 == weekday, training_count))
                    for weekday in range(7)
                )
            ).alias("by_weekday"),
            map_from_entries(
                collect_list(when(day >= history_days, struct(day, line_count)))
            ).alias("actual"),
        )
    )
    horizon = category_stats.filter("lines > 0").withColumn(
        "day", explode(sequence(lit(history_days), lit(history_days + days - 1)))
    )
    return horizon.select(
        "category",
        date_add(lit(learn_from), day).alias("sales_date"),
        coalesce(try_element_at("actual", day), lit(0)).alias("actual_lines"),
        (
            _trend(centred_day, history_days) * _weekday_factor(day % 7, history_days)
        ).alias("forecast_lines"),
    )


def _count_daily_lines(inputs: InputReader, start_date: date, days: int) -> DataFrame:
    """Return sale line counts as (category, day, count), where day is the zero-based offset from `start_date`."""
    day = datediff(truncate_to_day("sales_timestamp"), lit(start_date))
    return (
        deduplicate_sales(inputs.feed(SALES).filter(day.between(0, days - 1)))
        .groupBy(*SALES_PRODUCT_KEY, day.alias("day"))
        .count()
        .join(
            get_product_categories(inputs).filter(col("category").isNotNull()),
            list(SALES_PRODUCT_KEY),
        )
        .groupBy("category", "day")
        .agg(F.sum("count").alias("count"))
    )


def _trend(centred_day: Column, history_days: int) -> Column:
    """Evaluate the shrunk least-squares trend of the daily counts (including days without sales), floored at 0."""
    slope = col("moment") / (history_days * (history_days**2 - 1) / 12)
    slope_weight = col("lines") / (col("lines") + HALF_TREND_LINES)
    return greatest(
        col("lines") / history_days + slope_weight * slope * centred_day, lit(0.0)
    )


def _weekday_factor(weekday: Column, history_days: int) -> Column:
    """Return the smoothed ratio of the weekday's line count to the count expected under uniform daily demand."""
    occurrences = history_days // 7 + (weekday < history_days % 7).cast("int")
    expected = col("lines") * occurrences / history_days
    return (get("by_weekday", weekday) + WEEKDAY_PRIOR_LINES) / (
        expected + WEEKDAY_PRIOR_LINES
    )
