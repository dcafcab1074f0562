"""Generate the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from starload.functions.dates import calendar_attributes

DAYS_PER_TASK = 100_000


def date_series(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one `date` row per day from `start` to `end` inclusive, or no rows if `start` is after `end`."""
    num_days = max(0, (end - start).days + 1)
    offsets = spark.range(0, num_days, numPartitions=1 + num_days // DAYS_PER_TASK)
    return offsets.select(
        date_add(lit(start.isoformat()).cast("date"), col("id").cast("int")).alias(
            "date"
        )
    )


def build_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the calendar dimension from `start` to `end` inclusive."""
    attributes = calendar_attributes(col("date"))
    return date_series(spark, start, end).select(
        *(expr.alias(name) for name, expr in attributes.items())
    )
