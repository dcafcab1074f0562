"""Assign consecutive surrogate keys without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    raise_error,
    when,
    xxhash64,
)

from starload.operators.frames import create_literal_df, union_all
from starload.operators.timeline import Timeline, total_before
from starload.sources.scratch import materialize

MAX_BROADCAST_RUNS = 500_000
MIN_ROWS_PER_TASK = 20_000


def assign_row_numbers(
    source: DataFrame | Sequence[DataFrame],
    column: str,
    after: int = 0,
    order: Sequence[str] = (),
) -> DataFrame:
    """Set `column` to after + 1, after + 2, ... for the rows of one or more direct Parquet scans.

    Numbers increase with the `order` columns, which must be non-null. Within a file, rows with equal `order` values
    must form one contiguous run. A row's number is its index within its run plus the total size of all preceding runs.
    Files are immutable, so the numbering is deterministic across task retries.
    """
    scans = [source] if isinstance(source, DataFrame) else source
    source = union_all(scans)
    if not source.inputFiles():
        return source.withColumn(
            column, raise_error(lit("only written rows can be numbered")).cast("bigint")
        )
    metadata_cols = {
        "_file": col("_metadata.file_path"),
        "_index": col("_metadata.row_index"),
    }
    indexed_df = union_all(scan.withColumns(metadata_cols) for scan in scans)
    run_key = [*order, "_file"]
    row_count = count("*")
    is_contiguous = F.max("_index") - F.min("_index") + 1 == row_count
    run_size = when(is_contiguous, row_count).otherwise(
        raise_error(lit("a file is not sorted by the order of its numbers"))
    )
    runs = indexed_df.groupBy(*run_key).agg(
        F.min("_index").alias("_first"), run_size.alias("_rows")
    )
    runs = runs.select(
        *order, xxhash64("_file").alias("_hash"), "_file", "_first", "_rows"
    )

    collected_runs = sorted(runs.take(MAX_BROADCAST_RUNS + 1))
    if len(collected_runs) <= MAX_BROADCAST_RUNS:
        offsets = list(accumulate((run["_rows"] for run in collected_runs), initial=0))
        schema = runs.withColumn("_before", col("_rows")).schema
        offsets_df = create_literal_df(
            source.sparkSession,
            [(*run, offset) for run, offset in zip(collected_runs, offsets)],
            schema,
        )
        # Coalesce so that many small input files do not become many small tasks, each writing small output files.
        joined_df = indexed_df.join(broadcast(offsets_df), run_key).coalesce(
            1 + offsets[-1] // MIN_ROWS_PER_TASK
        )
    else:
        joined_df = indexed_df.join(
            _with_row_offsets(runs, [*order, "_hash", "_file"]), run_key
        )
    row_number = col("_before") + col("_index") - col("_first") + after + 1
    return joined_df.withColumn(column, row_number).select(
        *dict.fromkeys([*source.columns, column])
    )


def _with_row_offsets(runs: DataFrame, order: Sequence[str]) -> DataFrame:
    runs = materialize(runs.withColumn("_all", lit(0)))
    order_col, *tiebreakers = order
    return Timeline.of(runs, ["_all"], order_col).annotate(
        runs, tiebreakers, _before=total_before(col("_rows"))
    )
