"""Tests for hashing, address parsing, measures and the date dimension."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5
from uuid import UUID

import pytest
from pyspark.sql.functions import col

from starload.functions.address import parse_address
from starload.functions.columns import format_key
from starload.functions.dates import parse_date_key, truncate_to_hour
from starload.functions.hashing import change_hash, key_hash
from starload.functions.measures import line_measures
from starload.model.constraints import MART_CONSTRAINTS
from starload.model.retail import DIM_DATE, SALES
from starload.operators.calendar import build_calendar, date_series
from starload.operators.checks import count_constraint_violations
from starload.operators.frames import create_literal_df
from tests.support import assert_rows, make_dataframe, make_sale


def evaluate_expression(spark, rows, schema, expression):
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(expression).collect()
    ]


def test_key_hash_is_md5_of_undelimited_concatenation(spark):
    hashes = evaluate_expression(
        spark,
        [("a", "bc"), ("ab", "c"), ("a", None)],
        "x string, y string",
        key_hash("x", "y"),
    )
    assert hashes == ["90015098-3cd2-4fb0-d696-3f7d28e17f72"] * 2 + [None]


def test_change_hash_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("é😀", None),
        ("a", "bc"),
        ("ab", "c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "N"),
        (None, None),
    ]
    hashes = evaluate_expression(
        spark, pairs, "x string, y string", change_hash("x", "y")
    )
    assert len(set(hashes) - {None}) == len(pairs)
    assert hashes[0] == str(UUID(md5("2:é😀N".encode()).hexdigest()))


def test_parse_address_extracts_components(spark):
    addresses_df = create_literal_df(
        spark, [("s| c |st|co|z|more",), ("s|c",), ("",), (None,)], "address string"
    )
    expected = [
        (" c ", "st", "co", "z"),
        ("c", "", "", ""),
        ("", "", "", ""),
        (None, None, None, None),
    ]
    assert_rows(addresses_df.select(*parse_address().values()).toDF(*"abcd"), expected)


def test_format_key_skips_nulls(spark):
    keys = [("a", -1), (None, 2), (None, None)]
    assert evaluate_expression(
        spark, keys, "x string, y int", format_key(["x", "y"])
    ) == ["a, -1", "2", ""]


def test_measures_are_exact_at_numeric_limits(spark):
    max_price = Decimal("9999999.99")
    sales = [
        make_sale(quantity=3, unit_price=Decimal("19.99"), unit_cost=Decimal("12.50")),
        make_sale(quantity=-(2**31), unit_price=max_price, unit_cost=-max_price),
        make_sale(unit_cost=None),
    ]
    assert_rows(
        make_dataframe(spark, SALES.delivered, sales)
        .withColumns(line_measures())
        .select(*line_measures()),
        [
            (Decimal("59.97"), Decimal("37.50"), Decimal("22.47")),
            (-(2**31) * max_price, 2**31 * max_price, -(2**32) * max_price),
            (Decimal("10.00"), None, None),
        ],
    )


def test_parse_date_key_returns_null_for_invalid_dates(spark):
    keys = [
        (20240229,),
        (20230229,),
        (20231301,),
        (230615,),
        (0,),
        (-20230101,),
        (2**31 - 1,),
        (None,),
    ]
    assert (
        evaluate_expression(spark, keys, "key int", parse_date_key("key"))
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 59, 59)
    hours = evaluate_expression(
        spark,
        [(dst_gap_time,)],
        "time timestamp_ntz",
        truncate_to_hour("time").cast("string"),
    )
    assert hours == ["2023-03-12 02:00:00"]


def test_date_series_is_inclusive_and_empty_for_reversed_bounds(spark):
    start_date = date(2024, 2, 28)
    end_date = date(2024, 3, 1)
    assert_rows(
        date_series(spark, start_date, end_date),
        [(start_date + timedelta(days),) for days in range(3)],
    )
    assert date_series(spark, end_date, start_date).isEmpty()


@pytest.mark.parametrize(
    "day, expected",
    [
        ("2023-01-01", (7, 1, 1, 1, "2022-12-26", "2023-01-01", "2023-03-31", True)),
        ("2023-05-08", (1, 38, 2, 19, "2023-05-08", "2023-05-14", "2023-06-30", False)),
        ("2023-12-31", (7, 92, 5, 53, "2023-12-25", "2023-12-31", "2023-12-31", True)),
        ("2024-02-29", (4, 60, 5, 9, "2024-02-26", "2024-03-03", "2024-03-31", False)),
    ],
)
def test_calendar_attributes_on_boundary_dates(spark, day, expected):
    ordinal_columns = ("day_of_week", "day_of_quarter", "week_of_month", "week_of_year")
    boundary_columns = (
        col(name).cast("string")
        for name in ("first_day_of_week", "last_day_of_week", "last_day_of_quarter")
    )
    calendar_df = build_calendar(
        spark, date.fromisoformat(day), date.fromisoformat(day)
    )
    assert_rows(
        calendar_df.select(*ordinal_columns, *boundary_columns, "is_weekend"),
        [expected],
    )


def test_calendar_satisfies_declared_schema_and_constraints(spark):
    calendar_df = build_calendar(spark, date(1995, 1, 1), date(2025, 12, 31))
    assert calendar_df.schema.simpleString() == DIM_DATE.schema.simpleString()
    assert_rows(
        count_constraint_violations(calendar_df, MART_CONSTRAINTS[DIM_DATE]),
        [(11323, 0, 0, 0, True)],
    )
