"""Split CSV files into records in parallel, with support for line breaks in quoted fields.

Spark's multi-line mode reads each file in one task. Here files are split into blocks and read as plain lines. A line
starts a record unless it begins inside a quoted field. The ending quote state of each line, and then of each block, is
computed for both starting states (outside and inside quotes). Chaining a file's blocks then resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from starload.operators.frames import union_all
from starload.operators.skew import lookup_join
from starload.sources.scratch import materialize

BLOCK_KEY = ["source_file", "block"]
RECORD_KEY = ["source_file", "record_no"]
QUOTE_STATES = {"outside": False, "inside": True}

# A quote opens a quoted field only at the start of the field. A stray quote invalidates only its own record.
OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
ENDS_QUOTED_PATTERN = (
    rf'\A(?:(?:{OPEN_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_FIELD_PATTERN}\z'
)


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_end: str = "\n"
) -> DataFrame:
    """Read the files under `path` as lines with their `source_file` and `block`, in batch or streaming mode."""
    return reader.text(path, lineSep=line_end, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def assemble_records(
    lines: DataFrame, line_end: str = "\n", skipped: DataFrame | None = None
) -> DataFrame:
    """Assemble lines into (source_file, record_no, record_text, unclosed) rows, excluding the files in `skipped`.

    `lines` must contain complete files, exactly as read. The header is record 1. If a file ends inside a quoted field,
    every line from the start of that record on becomes a separate `unclosed` record, so the rest of the file is
    neither collected into one record nor dropped.
    """
    lines = lines.withColumn("read_order", monotonically_increasing_id())
    numbered_df = _assign_record_numbers(
        lines
        if skipped is None
        else lookup_join(lines, skipped, ["source_file"], "left_anti")
    )
    is_single_line = col("unclosed") | (col("starts") & ~col("ends_quoted.outside"))
    single_line_df = numbered_df.filter(is_single_line).select(
        *RECORD_KEY, col("line").alias("record_text"), "unclosed"
    )

    sorted_lines = sort_array(collect_list(struct("block", "line_no", "line")))
    multiline_groups = numbered_df.filter(~is_single_line).groupBy(
        *RECORD_KEY, "unclosed"
    )
    return union_all(
        [
            single_line_df,
            multiline_groups.agg(
                array_join(sorted_lines["line"], line_end).alias("record_text")
            ),
        ]
    )


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's `record_no`, whether it `starts` that record, and whether it is `unclosed`."""
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy("read_order")
    line_by_state = {"outside": col("line"), "inside": concat(lit('"'), "line")}
    ends_quoted = {
        state: when(
            col("line").contains('"'), line_by_state[state].rlike(ENDS_QUOTED_PATTERN)
        )
        for state in QUOTE_STATES
    }
    line_states = materialize(
        lines.withColumn(
            "ends_quoted",
            struct(
                *(
                    ends_quoted[state].otherwise(QUOTE_STATES[state]).alias(state)
                    for state in QUOTE_STATES
                )
            ),
        )
        .transform(_with_start_quote_states, block_window)
        .withColumn("line_no", row_number().over(block_window))
        .withColumns(
            {
                f"starts_{state}": count_if(~col(f"quoted_{state}")).over(block_window)
                for state in QUOTE_STATES
            }
        )
        .drop("read_order")
    )
    lines_with_offsets = line_states.join(
        _compute_block_offsets(line_states), BLOCK_KEY
    )
    unclosed_offset = col("earlier_lines") + col("line_no") - col("unclosed_from")
    record_no = (
        col("earlier_records")
        + _select_by_quote_state("starts")
        + greatest(unclosed_offset, lit(0))
    )
    is_unclosed = (unclosed_offset >= 0).eqNullSafe(True)
    return lines_with_offsets.withColumns(
        {
            "record_no": record_no,
            "starts": ~_select_by_quote_state("quoted"),
            "unclosed": is_unclosed,
        }
    )


def _compute_block_offsets(line_states: DataFrame) -> DataFrame:
    """Return each block's starting quote state, line and record offsets, and the first line of any unclosed record."""
    summaries = line_states.groupBy(*BLOCK_KEY).agg(
        F.max("line_no").alias("lines"),
        struct(
            *(
                max_by(_ends_quoted(f"quoted_{state}"), "line_no").alias(state)
                for state in QUOTE_STATES
            )
        ).alias("ends"),
        *(F.max(f"starts_{state}").alias(f"starts_{state}") for state in QUOTE_STATES),
        *(
            F.max(when(~col(f"quoted_{state}"), col("line_no"))).alias(
                f"last_start_{state}"
            )
            for state in QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = (
        _with_start_quote_states(
            summaries.withColumnRenamed("ends", "ends_quoted"), file_window
        )
        .withColumn("opens_quoted", col("quoted_outside"))
        .withColumn(
            "earlier_lines",
            zeroifnull(F.sum("lines").over(_preceding_rows(file_window))),
        )
        .withColumn(
            "earlier_records",
            zeroifnull(
                F.sum(_select_by_quote_state("starts")).over(
                    _preceding_rows(file_window)
                )
            ),
        )
    )
    last_start = F.max(
        col("earlier_lines") + _select_by_quote_state("last_start")
    ).over(full_file_window)
    unclosed_from = when(
        last(_ends_quoted("opens_quoted")).over(full_file_window), last_start
    ).alias("unclosed_from")
    return blocks.select(
        *BLOCK_KEY, "opens_quoted", "earlier_lines", "earlier_records", unclosed_from
    )


def _with_start_quote_states(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `quoted_<state>`: whether a line or block starts inside quotes, for each initial state of the window.

    Each row preserves, toggles or sets the quote state. A row's starting state is therefore the last value set,
    inverted once for each toggle since.
    """
    from_outside, from_inside = (col("ends_quoted")[state] for state in QUOTE_STATES)
    parity_df = rows.withColumn(
        "flipped",
        count_if(from_outside & ~from_inside).over(_preceding_rows(window)) % 2 == 1,
    )
    reset_state = when(from_outside == from_inside, from_outside != col("flipped"))
    last_set_df = parity_df.withColumn(
        "last_set", last(reset_state, ignorenulls=True).over(_preceding_rows(window))
    )
    start_states = {
        f"quoted_{state}": coalesce("last_set", lit(QUOTE_STATES[state]))
        != col("flipped")
        for state in QUOTE_STATES
    }
    return last_set_df.withColumns(start_states).drop("flipped", "last_set")


def _ends_quoted(start_state_column: str) -> Column:
    return when(col(start_state_column), col("ends_quoted.inside")).otherwise(
        col("ends_quoted.outside")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("opens_quoted"), col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
