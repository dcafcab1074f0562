"""Global prefix sums and exact quantiles, computed in parallel using range partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from starload.operators.frames import create_literal_df
from starload.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `weight_column` over all rows sorted by `order_by`.

    The range partitions are materialized before summing so that retried tasks see the same rows. Only one total per
    shuffle partition is collected to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(weight_column)).collect())
    )
    partition_offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    joined_df = partitioned_df.join(
        broadcast(
            create_literal_df(
                df.sparkSession, partition_offsets, "_range int, _start bigint"
            )
        ),
        "_range",
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        col("_start")
        + F.sum(weight_column).over(cumulative_window)
        - col(weight_column)
    )
    return joined_df.withColumn("before", prefix_sum).drop("_range", "_start")


def compute_quantile_boundaries(
    df: DataFrame, value: Column, row_count: int, num_buckets: int
) -> pa.Table:
    """Return the distinct lower bounds of `num_buckets` equal-frequency buckets as sorted (value, before) rows.

    `before` is the number of rows with a smaller value. Nulls sort first.
    """
    histogram = materialize(
        df.groupBy(value.alias("value")).agg(count("*").alias("copies"))
    )
    starts_bucket = f"(before - 1) * {num_buckets} DIV {row_count} < (before + copies - 1) * {num_buckets} DIV {row_count}"
    boundaries = with_prefix_sum(histogram, ["value"], "copies").filter(
        f"before = 0 OR {starts_bucket}"
    )
    return boundaries.select("value", "before").toArrow().sort_by("before")
