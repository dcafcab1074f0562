"""Monetary measures for sales lines and their totals, using exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

LINE_AMOUNT_TYPE = "decimal(20,2)"
TOTAL_AMOUNT_TYPE = "decimal(38,2)"


def sales_value() -> Column:
    return (col("quantity") * col("unit_price")).cast(LINE_AMOUNT_TYPE)


def sales_cost() -> Column:
    return (col("quantity") * col("unit_cost")).cast(LINE_AMOUNT_TYPE)


def margin() -> Column:
    return (col("quantity") * (col("unit_price") - col("unit_cost"))).cast(
        LINE_AMOUNT_TYPE
    )


def line_measures() -> dict[str, Column]:
    """Return the fact table's measures. Each is null if any of its operands is null."""
    return {
        "sales_value": sales_value(),
        "sales_cost": sales_cost(),
        "margin": margin(),
    }


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_total(value: Column | str) -> Column:
    return total(value).cast(TOTAL_AMOUNT_TYPE)
