"""Anomaly scoring for sale lines that pass validation but are outliers for their product or customer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    ln,
    rint,
    sqrt,
    struct,
    when,
)

from starload.functions.columns import none_null
from starload.model.retail import CUSTOMERS, SALES, SALES_PRODUCT_KEY
from starload.operators.rules import violates_any
from starload.operators.skew import HotKeys, lookup_join, compute_task_count
from starload.operators.timeline import Timeline
from starload.plans.feeds import deduplicate_and_partition_sales
from starload.plans.reports.prices import price_timeline, with_list_price
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize

SIGNALS = ("price", "cost", "quantity")

# Prior weight, in lines, that shrinks a group's baseline towards the global one, so a few lines cannot dominate it.
PRIOR_LINES = 2

# Tail quantile used to estimate the spread. Quartiles would miss routine discounts, as most lines sell at list price.
TAIL_FRACTION = 0.01

# Lower bound on the spread, in log points, for signals with near-zero variance.
MIN_SPREAD = 15.0

ANOMALY_THRESHOLD = 4.0

# A non-positive amount has no logarithm. It is excluded from the baselines and gets this fixed score instead.
AMOUNT_COLUMNS = {"price": "unit_price", "cost": "unit_cost"}
NON_POSITIVE_SCORE = 100.0


class Baseline(NamedTuple):
    centre: Column | float
    spread: Column | float


def sales_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each sale line that passes the audit rules by its most anomalous signal, reported in `reason`.

    The 'price' (relative to the effective list price) and 'cost' (relative to the price) signals are compared with the
    product's other lines. 'quantity' is compared with a combined product and customer baseline, so a wholesaler's
    routine orders are not flagged. Scores are absolute z-scores on a log scale, and `is_anomaly` flags those at or
    above `threshold`. Null signals are skipped; a line with no signals scores 0 and has a null reason.
    """
    inputs = InputReader(spark, data_dir)
    sales = inputs.feed(SALES)
    valid_sales = sales.filter(~violates_any(inputs.rules().checked(SALES, sales)))
    hot_customers = HotKeys.of(valid_sales, CUSTOMERS.key)
    timeline = price_timeline(inputs, valid_sales)

    # Group statistics reuse the existing partitioning: by customer for deduplication, then by product for pricing.
    deduped = deduplicate_and_partition_sales(valid_sales, hot_customers).withColumn(
        "signals", struct(_quantity_signal())
    )
    deduped = _with_group_stats(
        deduped, hot_customers, ["quantity"], "customer"
    ).select(*SALES.columns, "customer_quantity")
    priced = _with_signals(
        with_list_price(inputs, deduped, timeline, compute_task_count(sales))
    )
    lines = materialize(_with_group_stats(priced, timeline, SIGNALS, "product"))
    global_baselines = _compute_global_baselines(lines)

    with_stats = _with_hot_key_stats(lines, lines, timeline.hot, SIGNALS, "product")
    with_stats = _with_hot_key_stats(
        with_stats, lines, hot_customers, ["quantity"], "customer"
    )
    baselines = {
        signal: _leave_one_out_baseline("product", signal, global_baselines[signal])
        for signal in SIGNALS
    }
    by_product = baselines["quantity"]
    by_customer = _leave_one_out_baseline(
        "customer", "quantity", global_baselines["quantity"]
    )
    expected = (
        by_product.centre + by_customer.centre - global_baselines["quantity"].centre
    )
    baselines["quantity"] = Baseline(
        expected, greatest(by_product.spread, by_customer.spread)
    )

    def score_signal(signal: str) -> Column:
        score = (
            F.abs(col("signals")[signal] - baselines[signal].centre)
            / baselines[signal].spread
        )
        if signal in AMOUNT_COLUMNS:
            score = when(
                col(AMOUNT_COLUMNS[signal]) <= 0, NON_POSITIVE_SCORE
            ).otherwise(score)
        return struct(score.alias("anomaly_score"), lit(signal).alias("reason"))

    default_score = struct(
        lit(0.0).alias("anomaly_score"), lit(None).cast("string").alias("reason")
    )
    scored = with_stats.withColumn(
        "worst", greatest(default_score, *map(score_signal, SIGNALS))
    )
    is_anomaly = (col("worst.anomaly_score") >= threshold).alias("is_anomaly")
    return scored.select(*SALES.columns, "list_price", "worst.*", is_anomaly)


def _with_signals(lines: DataFrame) -> DataFrame:
    """Add the `signals` struct in integer log points (hundredths of a natural logarithm), so that sums are exact."""
    log_price = ln(F.abs("unit_price"))
    amount_signals = (
        _to_log_points(log_price - ln("list_price")).alias("price"),
        _to_log_points(ln("unit_cost") - log_price).alias("cost"),
    )
    return lines.withColumn("signals", struct(*amount_signals, _quantity_signal()))


def _quantity_signal() -> Column:
    return _to_log_points(ln(F.abs(col("quantity").cast("double")))).alias("quantity")


def _to_log_points(log: Column) -> Column:
    return rint(100 * log).cast("bigint")


def _compute_global_baselines(lines: DataFrame) -> dict[str, Baseline]:
    """Compute each signal's median and tail-based spread from a histogram of at most a few thousand bins."""
    histogram = (
        lines.select("signals.*")
        .unpivot([], SIGNALS, "signal", "value")
        .dropna()
        .groupBy("signal", "value")
    )
    signal_window = Window.partitionBy("signal")
    cumulative_share = F.sum("count").over(signal_window.orderBy("value")) / F.sum(
        "count"
    ).over(signal_window)
    quantiles = (
        F.min(when(col("share") >= q, col("value")))
        for q in (TAIL_FRACTION, 0.5, 1 - TAIL_FRACTION)
    )
    signal_quantiles = (
        histogram.count()
        .withColumn("share", cumulative_share)
        .groupBy("signal")
        .agg(*quantiles)
    )

    baselines = dict.fromkeys(SIGNALS, Baseline(0.0, MIN_SPREAD))
    for signal, low, median, high in signal_quantiles.collect():
        spread = max(median - low, high - median) / NormalDist().inv_cdf(
            1 - TAIL_FRACTION
        )
        baselines[signal] = Baseline(float(median), max(spread, MIN_SPREAD))
    return baselines


def _with_group_stats(
    lines: DataFrame,
    partitioning: HotKeys | Timeline,
    signals: Sequence[str],
    group: str,
) -> DataFrame:
    """Add each signal's `_sufficient_stats` per key as `<group>_<signal>`. Hot keys only get partial aggregates."""
    window = Window.partitionBy(*partitioning.placement)
    stats = {
        name: _sufficient_stats(name, lambda aggregate: aggregate.over(window))
        for name in signals
    }
    return lines.withColumns(
        {
            f"{group}_{name}": when(none_null(partitioning.key), stats[name])
            for name in signals
        }
    )


def _with_hot_key_stats(
    df: DataFrame,
    lines: DataFrame,
    hot_keys: HotKeys,
    signals: Sequence[str],
    group: str,
) -> DataFrame:
    """Replace each hot key's partial statistics with statistics over all of its `lines`."""
    if not hot_keys:
        return df
    hot_stats = (
        lines.filter(hot_keys.is_hot())
        .groupBy(*hot_keys.key)
        .agg(*(_sufficient_stats(name).alias(f"_{name}") for name in signals))
    )
    merged_stats = {
        f"{group}_{name}": coalesce(f"_{name}", f"{group}_{name}") for name in signals
    }
    return (
        lookup_join(df, materialize(hot_stats), hot_keys.key)
        .withColumns(merged_stats)
        .select(*df.columns)
    )


def _sufficient_stats(
    signal: str, apply_window: Callable[[Column], Column] = lambda aggregate: aggregate
) -> Column:
    """Return a struct of the signal's count, sum and sum of squares."""
    value = col("signals")[signal]
    aggregates = {"n": count(value), "sum": F.sum(value), "squares": F.sum(value**2)}
    return struct(
        *(apply_window(aggregate).alias(name) for name, aggregate in aggregates.items())
    )


def _leave_one_out_baseline(group: str, signal: str, prior: Baseline) -> Baseline:
    """Compute the group's baseline without the current line, so that an outlier cannot mask itself.

    A line with a null in the group key falls back to `prior`, the global baseline.
    """
    stats = col(f"{group}_{signal}")
    value = col("signals")[signal]
    weight = stats["n"] - 1 + PRIOR_LINES
    centre = (stats["sum"] - value + PRIOR_LINES * prior.centre) / weight
    variance = (
        stats["squares"] - value**2 + PRIOR_LINES * prior.centre**2
    ) / weight - centre**2
    # Use the global spread as a lower bound, so that a low-variance group does not flag every small deviation.
    return Baseline(
        coalesce(centre, lit(prior.centre)),
        sqrt(greatest(variance, lit(prior.spread**2))),
    )
