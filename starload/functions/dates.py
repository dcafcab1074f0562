"""Date and time expressions. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    dayofyear,
    floor,
    hour,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    timestamp_add,
    trunc,
    weekday,
    when,
    year,
)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(time_column: str) -> Column:
    return col(time_column).cast("date")


def truncate_to_hour(time_column: str) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which is affected by the session time zone and its DST gaps."""
    return timestamp_add(
        "HOUR", hour(time_column), truncate_to_day(time_column).cast("timestamp_ntz")
    )


def date_key(day: Column) -> Column:
    """Encode a date as a yyyymmdd integer."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def parse_date_key(key_column: str) -> Column:
    """Parse a yyyymmdd integer into a date, returning null if it is invalid."""
    key = col(key_column)
    parts = (floor(key / 10000), floor(key / 100) % 100, key % 100)
    date_string = concat_ws("-", *(part.cast("string") for part in parts))
    return when(key.between(1000_01_01, 9999_12_31), date_string.try_cast("date"))


def month_partition_value(day: Column) -> Column:
    """Return the month partition value as yyyymm, or 'undated' for a null date."""
    return coalesce((year(day) * 100 + month(day)).cast("string"), lit("undated"))


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the column expressions for the calendar dimension.

    Weeks run from Monday (1) to Sunday (7). Week numbers are not ISO: they count seven-day blocks from the first
    day of the month or year.
    """
    week_start = trunc(day, "week")
    quarter_start = trunc(day, "quarter")
    return {
        "date_key": date_key(day),
        "date": day,
        "day_name": date_format(day, "EEEE"),
        "day_name_short": date_format(day, "EEE"),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "month_name_short": date_format(day, "MMM"),
        "quarter": quarter(day),
        "year": year(day),
        "day_of_week": weekday(day) + 1,
        "day_of_month": dayofmonth(day),
        "day_of_quarter": datediff(day, quarter_start) + 1,
        "day_of_year": dayofyear(day),
        "week_of_month": ceil(dayofmonth(day) / 7).cast("int"),
        "week_of_year": ceil(dayofyear(day) / 7).cast("int"),
        "first_day_of_week": week_start,
        "last_day_of_week": date_add(week_start, 6),
        "first_day_of_month": trunc(day, "month"),
        "last_day_of_month": last_day(day),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": last_day(add_months(quarter_start, 2)),
        "first_day_of_year": trunc(day, "year"),
        "last_day_of_year": make_date(year(day), lit(12), lit(31)),
        "is_weekend": weekday(day) >= 5,
    }
