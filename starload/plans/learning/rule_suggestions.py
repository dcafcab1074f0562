"""Audit rule suggestions, inferred from constraints that nearly all rows of a feed already satisfy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log10,
    struct,
    when,
)
from pyspark.sql.types import DateType, IntegerType, StringType, TimestampNTZType

from starload.functions.columns import as_text
from starload.model.constraints import Between, OneOf
from starload.model.retail import FEEDS
from starload.model.schema import Feed, Field
from starload.operators.frames import create_literal_df, unpivot_columns
from starload.operators.rules import Rule, violates_any
from starload.operators.sketches import find_frequent_values
from starload.plans.parallel import run_concurrently
from starload.sources.inputs import InputReader

# Maximum fraction of rows that may violate a suggested rule.
TOLERANCE = 0.03

# Maximum size of a value set. Each member must account for at least 1 / denominator of the column's values.
MAX_SET_SIZE = 16
MIN_FREQUENCY_DENOMINATOR = 100
CATEGORICAL_TYPES = {StringType(): str, IntegerType(): int}

# Fraction of values trimmed from each tail of a range, before its bounds are rounded outwards.
RANGE_TAIL = 0.005

SUGGESTION_SCHEMA = (
    "audit_rule_id string, audit_rule_name string, description string, sql_constraint string, feed string, "
    "column_name string, kind string, rows_checked bigint, rows_failed bigint, rows_newly_caught bigint"
)


class RuleCandidate(NamedTuple):
    column: str
    kind: str
    condition: str
    description: str


def audit_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 'required', 'value_set' and 'range' rules; their first four columns can be added to the catalog as is.

    Each candidate is evaluated on its full feed, and dropped if too many rows fail it or if the catalog already
    catches all of its failures. `rows_newly_caught` counts the failing rows that no existing rule flags.
    """
    inputs = InputReader(spark, data_dir)
    catalog = inputs.rules()
    feeds = {feed: inputs.feed(feed) for feed in FEEDS}
    steps = (
        partial(suggest_rules, df, feed, catalog.checked(feed, df))
        for feed, df in feeds.items()
    )
    return create_literal_df(
        spark,
        [row for rows in run_concurrently(spark, *steps) for row in rows],
        SUGGESTION_SCHEMA,
    )


def suggest_rules(rows: DataFrame, feed: Feed, present: Sequence[Rule]) -> list[tuple]:
    """Suggest up to two rules per column of one feed. Each column is scanned at most four times."""
    histograms = _compute_histograms(rows, feed)
    frequent_values = _count_frequent_values(rows, feed)
    candidates = [
        candidate
        for field in feed.fields
        for candidate in _generate_candidates(
            field, histograms[field.name], frequent_values[field.name]
        )
    ]
    predicates = [expr(candidate.condition) for candidate in candidates]
    metrics = rows.withColumn("_known", violates_any(present)).agg(
        F.count("*"),
        *(
            struct(count_if(predicate), count_if(predicate & ~col("_known")))
            for predicate in predicates
        ),
    )
    row_count, *failure_counts = metrics.first()

    existing_ids = {rule.id.lower() for rule in present}
    existing_conditions = {rule.condition for rule in present}
    unused_ids = (
        rule_id
        for number in count(1)
        if (rule_id := f"{feed.rule_prefix}{number:02d}") not in existing_ids
    )
    return [
        (
            next(unused_ids),
            f"{column}_{kind}",
            description,
            condition,
            feed.name,
            column,
            kind,
            row_count,
            failed,
            newly_caught,
        )
        for (column, kind, condition, description), (failed, newly_caught) in zip(
            candidates, failure_counts
        )
        if failed <= TOLERANCE * row_count
        and (newly_caught or not failed)
        and condition not in existing_conditions
    ]


def _compute_histograms(rows: DataFrame, feed: Feed) -> dict[str, Counter]:
    """Count rows per bin for each column. Bins are keyed by string (None for nulls) and have low cardinality."""
    binned = rows.withColumns({field.name: _bin(field) for field in feed.fields})
    histograms = defaultdict(Counter)
    for name, value, row_count in (
        unpivot_columns(binned, feed.columns)
        .groupBy("column_name", "value")
        .count()
        .collect()
    ):
        histograms[name][value] = row_count
    return histograms


def _count_frequent_values(rows: DataFrame, feed: Feed) -> dict[str, Counter]:
    """Return exact counts of the value set candidates in each string or integer column, whatever its cardinality."""
    categorical = rows.select(
        *(
            as_text(field.name).alias(field.name)
            for field in feed.fields
            if field.dtype in CATEGORICAL_TYPES
        )
    )
    frequent_values = defaultdict(Counter)
    for name, value, row_count, _ in find_frequent_values(
        categorical, categorical.columns, MIN_FREQUENCY_DENOMINATOR
    ).collect():
        frequent_values[name][value] = row_count
    return frequent_values


def _bin(field: Field) -> Column:
    """Bin dates and timestamps by year, numbers to three significant digits, and all strings into a single bin."""
    value = col(field.name)
    if _is_temporal(field):
        return F.year(value.cast("date"))
    if field.dtype == StringType():
        return when(value.isNotNull(), "text")
    bin_width = F.pow(
        10, floor(log10(greatest(F.abs(value.cast("double")), lit(100)))) - 2
    )
    return (F.round(value / bin_width) * bin_width).cast("bigint")


def _generate_candidates(
    field: Field, histogram: Counter, frequent_values: Counter
) -> Iterator[RuleCandidate]:
    name = field.name
    non_null_counts = Counter(
        {
            value: row_count
            for value, row_count in histogram.items()
            if value is not None
        }
    )
    if not non_null_counts:
        return
    yield RuleCandidate(name, "required", f"{name} IS NULL", f"The {name} is missing.")

    if _is_temporal(field):
        # Only suggest a lower bound, as an upper bound would go stale over time.
        year = int(_quantile(non_null_counts, RANGE_TAIL))
        yield RuleCandidate(
            name, "range", f"year({name}) < {year}", f"The {name} lies before {year}."
        )
    elif allowed := _infer_value_set(field, frequent_values, non_null_counts.total()):
        yield RuleCandidate(
            name,
            "value_set",
            allowed.broken_by(name),
            f"The {name} is none of its usual values.",
        )
    elif field.dtype != StringType():
        bounds = _round_range(
            _quantile(non_null_counts, RANGE_TAIL),
            _quantile(non_null_counts, 1 - RANGE_TAIL),
        )
        yield RuleCandidate(
            name,
            "range",
            bounds.broken_by(name),
            f"The {name} lies outside {bounds.low} to {bounds.high}.",
        )


def _infer_value_set(
    field: Field, frequent_values: Counter, non_null_count: int
) -> OneOf | None:
    """Return the column's frequent values if they form a small set that covers nearly all non-null rows."""
    if (
        2 <= len(frequent_values) <= MAX_SET_SIZE
        and frequent_values.total() >= (1 - TOLERANCE) * non_null_count
    ):
        return OneOf(
            tuple(sorted(map(CATEGORICAL_TYPES[field.dtype], frequent_values)))
        )
    return None


def _quantile(histogram: Counter, q: float) -> float:
    sorted_values = sorted(histogram, key=float)
    cumulative_counts = accumulate(histogram[value] for value in sorted_values)
    target_rank = q * histogram.total()
    return next(
        float(value)
        for value, rank in zip(sorted_values, cumulative_counts)
        if rank >= target_rank
    )


def _round_range(low: float, high: float) -> Between:
    """Round both bounds outwards at the larger one's leading digit, e.g. 312 to 787 becomes 300 to 800."""
    step = 10 ** (len(str(int(max(abs(low), abs(high))))) - 1)
    return Between(math.floor(low / step) * step, math.ceil(high / step) * step)


def _is_temporal(field: Field) -> bool:
    return field.dtype in (DateType(), TimestampNTZType())
