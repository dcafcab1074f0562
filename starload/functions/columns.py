"""Multi-column expressions: null checks, boolean reductions and key formatting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit


def as_text(value: Column | str) -> Column:
    """Cast to string: numbers in plain decimal, dates as yyyy-mm-dd, timestamps with microsecond precision."""
    return (col(value) if isinstance(value, str) else value).cast("string")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none. Uses a balanced tree, as Spark plans deep ones slowly."""
    terms = list(conditions) or [lit(False)]
    mid = len(terms) // 2
    return any_of(terms[:mid]) | any_of(terms[mid:]) if mid else terms[0]


def any_null(columns: Iterable[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def none_null(columns: Iterable[str]) -> Column:
    return ~any_null(columns)


def format_key(key_columns: Sequence[str]) -> Column:
    """Format a key for display by joining its non-null values with a comma and a space."""
    return concat_ws(", ", *map(as_text, key_columns))
