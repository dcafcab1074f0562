"""SCD Type 1 dimensions: one row per key, overwritten by the latest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starload.functions.columns import none_null
from starload.operators.dedup import max_per_key
from starload.operators.frames import union_all


def scd1_merge(
    target: DataFrame, batch: DataFrame, key: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Upsert `batch` into `target` with a single shuffle and return the result.

    Batch rows take precedence over target rows. Among batch rows, the latest by `recency` is kept, with ties broken by
    the highest attribute values. That row overwrites every attribute, even with nulls. Rows with a null in any key
    column are dropped.
    """
    candidates = union_all(
        [target.withColumn("_sent", lit(False)), batch.withColumn("_sent", lit(True))]
    )
    latest_df = max_per_key(
        candidates.filter(none_null(key)), key, ["_sent", *recency, *target.columns]
    )
    return latest_df.select(*target.columns)
