"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from starload.plans import profiling
from starload.plans.profiling.sql import (
    EXACT_BUYERS_BY_PERIOD_SQL,
    FEED_COLUMN_PROFILE_SQL,
)
from starload.plans.sql import VALUE_EXPR
from tests.support import collect_multiset, connect_duckdb


@pytest.fixture(params=["large", "odd"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "large" else odd_dir


def assert_close_counts(estimates_df, exact_rows):
    """Assert that rows match, allowing nonzero counts in the last column an error of 5% or 2, whichever is larger."""
    estimated_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows}
        for rows in (collect_multiset(estimates_df), exact_rows)
    )
    assert estimated_counts.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimated_counts[key] - count) <= (
            max(2, 0.05 * count) if count else 0
        ), key


def test_approx_column_cardinalities_are_within_tolerance(spark, data_dir):
    sql = f"SELECT feed, column_name, row_count - null_count, distinct_count FROM ({FEED_COLUMN_PROFILE_SQL})"
    assert_close_counts(
        profiling.approx_feed_cardinality(spark, data_dir),
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )


def test_approx_distinct_buyers_are_within_tolerance(spark, data_dir):
    exact_rows = connect_duckdb(data_dir).sql(EXACT_BUYERS_BY_PERIOD_SQL).fetchall()
    assert_close_counts(profiling.approx_distinct_buyers(spark, data_dir), exact_rows)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT load_date, list_sort(list({VALUE_EXPR})) FROM sales_load WHERE {VALUE_EXPR} IS NOT NULL GROUP BY ALL"
    values_by_load_date = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    estimates = collect_multiset(profiling.approx_line_value_quantiles(spark, data_dir))
    assert estimates.total() == 5 * len(values_by_load_date)
    for load_date, percentile, count, estimate in estimates:
        values = values_by_load_date[load_date]
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count - 1
