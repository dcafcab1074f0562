"""Detection of drift in a source's value distributions, which row-level rules cannot catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from starload.functions.columns import as_text
from starload.model.constraints import FEED_CONSTRAINTS, Between, OneOf
from starload.operators.checks import Domains
from starload.plans.feeds import union_feed_results
from starload.sources.inputs import InputReader

RANGE_BINS = 10


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's value distribution with the previous batch's, for every feed column with a declared domain.

    `drift` is the total variation distance: the fraction of rows that would have to change value for the distributions
    to match. `moved_most` is the value whose share changed most, and `share_change` is that change. Ranges are split
    into ten bins labelled by their lower bound; nulls and out-of-domain values go to '(null)' and '(invalid)'.
    """
    inputs = InputReader(spark, data_dir)
    domains = {
        feed: constraints.domains
        for feed, constraints in FEED_CONSTRAINTS.items()
        if constraints.domains
    }
    cells = union_feed_results(
        {
            feed: _bin_and_unpivot(inputs.feed(feed), feed_domains)
            for feed, feed_domains in domains.items()
        }
    )
    column_window = Window.partitionBy("feed", "column_name").orderBy("load_date")
    # Each map has one entry per bin, so its size is bounded regardless of the source's cardinality.
    distributions = (
        cells.groupBy("feed", "column_name", "load_date", "bin")
        .count()
        .groupBy("feed", "column_name", "load_date")
        .agg(
            F.sum("count").alias("rows"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("mix"),
        )
        .withColumn("before", lag(struct("rows", "mix")).over(column_window))
        .filter(col("before").isNotNull())
    )

    # Compare shares over a common denominator, so that ties are exact.
    def scale_bin_count(distribution_col: str, other_total_col: str) -> Column:
        return coalesce(try_element_at(distribution_col, "bin"), lit(0)).cast(
            "decimal(18,0)"
        ) * col(other_total_col)

    shift = col("shift")
    denominator = col("row_count").cast("double") * col("rows_before")
    return (
        distributions.withColumn(
            "bin", explode(array_union(map_keys("mix"), map_keys("before.mix")))
        )
        .withColumn(
            "shift",
            scale_bin_count("mix", "before.rows")
            - scale_bin_count("before.mix", "rows"),
        )
        .withColumns({"row_count": col("rows"), "rows_before": col("before.rows")})
        .groupBy("feed", "column_name", "load_date", "row_count", "rows_before")
        .agg(
            F.sum(F.abs(shift)).alias("moved"),
            F.min(struct(-F.abs(shift), "bin", shift)).alias("most"),
        )
        .select(
            "feed",
            "column_name",
            "load_date",
            "row_count",
            (col("moved") / (2 * denominator)).alias("drift"),
            col("most.bin").alias("moved_most"),
            (col("most.shift") / denominator).alias("share_change"),
        )
    )


def _bin_and_unpivot(df: DataFrame, domains: Domains) -> DataFrame:
    bins = {name: _bin(name, domain) for name, domain in domains.items()}
    return df.withColumns(bins).unpivot("load_date", list(bins), "column_name", "bin")


def _bin(name: str, domain: OneOf | Between) -> Column:
    value = col(name)
    if isinstance(domain, Between):
        value -= (value - domain.low) % ((domain.high - domain.low) // RANGE_BINS + 1)
    is_invalid = expr(domain.broken_by(name))
    return (
        when(col(name).isNull(), "(null)")
        .when(is_invalid, "(invalid)")
        .otherwise(as_text(value))
    )
