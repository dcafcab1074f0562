"""Data quality checks for declared constraints: allowed values, required columns, keys, uniqueness and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starload.functions.columns import any_null, any_of, as_text, none_null
from starload.functions.measures import total
from starload.model.constraints import Between, TableConstraints, OneOf

Domains = Mapping[str, OneOf | Between]


def find_invalid_values(df: DataFrame, domains: Domains) -> DataFrame:
    """Return each row once per column with an invalid value, adding `column_name` and `bad_value`. Nulls are valid."""
    violations = (
        when(
            F.expr(domain.broken_by(name)),
            struct(lit(name).alias("column_name"), as_text(name).alias("bad_value")),
        )
        for name, domain in domains.items()
    )
    return df.filter(_outside(domains)).select(
        "*", inline(array_compact(array(*violations)))
    )


def find_incomplete_rows(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in required columns, adding a comma-separated `missing_columns` list."""
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in required_columns)
    )
    return df.filter(any_null(required_columns)).withColumn(
        "missing_columns", missing_columns
    )


def count_constraint_violations(
    df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Count violations in a single scan and return one summary row, with `may_publish` true if there are none."""
    counts_per_key = df.groupBy(*constraints.key).agg(
        count("*").alias("_rows"),
        count_if(any_null(constraints.required)).alias("_incomplete"),
        count_if(_outside(constraints.domains)).alias("_invalid"),
    )
    counts = counts_per_key.agg(
        total("_rows").alias("row_count"),
        total(col("_rows") - 1).alias("key_violations"),
        total("_incomplete").alias("null_violations"),
        total("_invalid").alias("domain_violations"),
    )
    return counts.withColumn(
        "may_publish",
        F.expr("key_violations + null_violations + domain_violations = 0"),
    )


def find_uniqueness_violations(
    df: DataFrame, column: str, key: Sequence[str]
) -> DataFrame:
    """Return the non-null values of `column` shared by multiple distinct keys, with the key count in `owners`.

    Nulls in the key are treated as regular values. Duplicate rows with the same key are not a violation.
    """
    distinct_pairs = df.filter(col(column).isNotNull()).select(column, *key).distinct()
    return (
        distinct_pairs.groupBy(column)
        .agg(count("*").alias("owners"))
        .filter("owners > 1")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the foreign key values missing from `parent_df`, with the named aggregates over their child rows.

    Keys containing a null are skipped. `child_df` is aggregated to one row per key first to avoid a skewed join.
    """
    child_keys = (
        child_df.filter(none_null(key))
        .groupBy(*key)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    return child_keys.join(parent_df.select(*key).distinct(), list(key), "left_anti")


def _outside(domains: Domains) -> Column:
    return any_of(F.expr(domain.broken_by(name)) for name, domain in domains.items())
