"""Distinct counts, quantiles and frequent values using fixed-size sketches, without shuffling raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starload.functions.measures import total
from starload.operators.frames import unpivot_columns, union_all

# HyperLogLog with 2**14 registers: at most 16 KB, and a standard error of 0.8%.
REGISTER_BITS = 14

# A KLL sketch of this size has a rank error below 0.03% with 99% confidence.
KLL_SIZE = 10_000

# A large scan produces too many sketches to merge in one task, so they are first merged in this many groups.
MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that one sketch type supports any data type, as well as empty strings, which it would ignore.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), REGISTER_BITS
    )


def merged_distinct_estimate(sketch_col: str) -> Column:
    """Aggregate the group's `distinct_sketch` results into an estimated distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_column_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, filled_rows, distinct_estimate) for each of `columns` in a single scan."""
    partial_sketches = df.groupBy(_merge_group()).agg(
        *(count(name).alias(f"filled_{name}") for name in columns),
        *(distinct_sketch(name).alias(f"sketch_{name}") for name in columns),
    )
    profiles = (
        struct(
            lit(name),
            total(f"filled_{name}"),
            merged_distinct_estimate(f"sketch_{name}"),
        )
        for name in columns
    )
    merged_df = partial_sketches.agg(array(*profiles).alias("profiles"))
    return merged_df.select(inline("profiles")).toDF(
        "column_name", "filled_rows", "distinct_estimate"
    )


def estimate_integer_quantiles(
    df: DataFrame, key: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return (`key`, pct, value_count, estimate) over the non-null values of an integer column.

    Each estimate is a value that occurs in the column.
    """
    partial_sketches = (
        df.filter(col(column).isNotNull())
        .groupBy(*key, _merge_group())
        .agg(
            count("*").alias("values"),
            kll_sketch_agg_bigint(column, KLL_SIZE).alias("sketch"),
        )
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged_df = partial_sketches.groupBy(*key).agg(
        F.sum("values").alias("value_count"),
        lit(list(percentiles)).alias("pct"),
        kll_sketch_get_quantile_bigint(
            kll_merge_agg_bigint("sketch", KLL_SIZE), probabilities
        ).alias("estimate"),
    )
    estimates = merged_df.select(
        *key, "value_count", inline(arrays_zip("pct", "estimate"))
    )
    return estimates.select(*key, "pct", "value_count", "estimate")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return (column_name, value, rows, filled_rows) for the frequent values of each string column.

    A value is frequent if it occurs in at least 1 / `inverse_support` of the column's non-null rows. A frequent-items
    sketch with 2 * `inverse_support` counters has no false negatives, and a second scan counts the candidates exactly
    to remove false positives.
    """
    candidates = union_all(
        df.filter(col(name).isNotNull())
        .freqItems([name], support=0.5 / inverse_support)
        .select(
            lit(name).alias("column_name"), explode(f"{name}_freqItems").alias("value")
        )
        for name in columns
    ).withColumn("candidate", col("value"))
    # Non-candidate values are grouped under null, so each column's collected list is bounded by the sketch size.
    column_counts = (
        unpivot_columns(df, columns)
        .dropna()
        .join(broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", col("candidate").alias("value"))
        .agg(count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            collect_list(struct("value", "rows")).alias("counted"),
            F.sum("rows").alias("filled_rows"),
        )
    )
    value_counts = column_counts.select("column_name", inline("counted"), "filled_rows")
    return value_counts.filter(
        col("value").isNotNull() & (col("rows") * inverse_support >= col("filled_rows"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
