"""Document keys, and helpers for joining operator results back to the input rows.

A document is keyed by its id and text. Rows with a null or reused id are therefore still evaluated on their own text,
and rows with the same id and text share one result. Results carry `text_hash` for this, never the text itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64

from starload.operators.skew import broadcast_if_small
from starload.sources.scratch import materialize

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def doc_key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return the expressions that compute `DOC_KEY_COLUMNS` from a document row."""
    return [col(id_column).alias("doc_id"), text_hash(text_column)]


def text_hash(text_column: str) -> Column:
    return xxhash64(text_column, isnull(text_column)).alias("text_hash")


def as_struct_key(*columns: Column | str) -> Column:
    """Combine columns into a struct named `key`. Joins on a struct compare its fields null-safely."""
    return struct(*columns).alias("key")


def pack_rows(docs: DataFrame, *key_columns: Column) -> DataFrame:
    """Return (key, row), nesting all columns in `row` to avoid name collisions. Select `row.*` to unpack."""
    return docs.select(as_struct_key(*key_columns), struct("*").alias("row"))


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Anti-join `docs` with `rejected` on `DOC_KEY_COLUMNS`. No text is shuffled if the keys can be broadcast."""
    rejected_keys = broadcast_if_small(
        materialize(rejected.select(as_struct_key(*DOC_KEY_COLUMNS)))
    )
    return (
        pack_rows(docs, *doc_key_columns(id_column, text_column))
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )
