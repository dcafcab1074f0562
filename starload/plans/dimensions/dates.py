"""Load the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, year

from starload.functions.dates import date_key, truncate_to_day
from starload.model.retail import DIM_DATE, SALES, YEAR_END, YEAR_START
from starload.operators.calendar import build_calendar
from starload.operators.frames import conform_to_schema_strict
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Commit, Warehouse

# A sale date more than this many days before its delivery is treated as a sentinel value, such as 1900-01-01.
MAX_DAYS_LATE = 3 * 365


def calendar_dimension_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write the calendar from `first` to `last`, defaulting to full years that cover the business year and the sales."""
    date_range = resolve_calendar_range(
        InputReader(spark, data_dir).feed(SALES), first, last
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        return write_calendar(commit, *date_range)


def resolve_calendar_range(
    sales_df: DataFrame, first: date | None, last: date | None
) -> tuple[date, date]:
    """Return the date range, deriving any missing bound from the years spanned by the business year and `sales_df`.

    To keep sentinel dates from widening the range, a sale counts only if its date key matches its timestamp and that
    date is between 0 and `MAX_DAYS_LATE` days before its delivery.
    """
    if first and last:
        return first, last
    sale_date = truncate_to_day("sales_timestamp")
    is_timely = datediff("load_date", sale_date).between(0, MAX_DAYS_LATE)
    valid_df = sales_df.filter(
        is_timely & (col("sales_date_key") == date_key(sale_date))
    )
    years = [YEAR_START.year, YEAR_END.year]
    years += filter(
        None, valid_df.agg(F.min(year(sale_date)), F.max(year(sale_date))).first()
    )
    return first or date(min(years), 1, 1), last or date(max(years), 12, 31)


def write_calendar(commit: Commit, first: date, last: date) -> DataFrame:
    """Overwrite the calendar with the dates from `first` to `last` inclusive, and return the written rows."""
    return commit.replace(
        DIM_DATE,
        conform_to_schema_strict(build_calendar(commit.spark, first, last), DIM_DATE),
    )
