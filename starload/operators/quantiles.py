"""Compute exact quantiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starload.functions.columns import any_of
from starload.operators.timeline import Timeline, total_before


def compute_ntile_boundaries(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> dict[str, list[int | Decimal]]:
    """Return the `num_buckets` - 1 boundaries that split the rows into equal-sized buckets, for each measure.

    Measures must be non-null. A value exceeds the k-th boundary if and only if at least k / `num_buckets` of all rows
    have a strictly smaller value.
    """
    row_count = df.count()
    ranks = [-(-bucket * row_count // num_buckets) for bucket in range(1, num_buckets)]
    measures_df = df.select(*(expr.alias(name) for name, expr in measures.items()))
    histogram = (
        measures_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_df = Timeline.of(histogram, ["measure"], "value").annotate(
        histogram, below=total_before(col("count"))
    )

    first_rank = col("below") + 1
    last_rank = col("below") + col("count")
    boundaries_df = cumulative_df.filter(
        any_of(lit(rank).between(first_rank, last_rank) for rank in ranks)
    )
    boundaries = boundaries_df.select(
        "measure", "value", first_rank.alias("first"), last_rank.alias("last")
    ).collect()
    return {
        name: [
            row.value
            for rank in ranks
            for row in boundaries
            if row.measure == name and row.first <= rank <= row.last
        ]
        for name in measures
    }
