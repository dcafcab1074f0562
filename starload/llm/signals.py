"""Text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starload.llm.batches import Tokens, map_texts, split_lines, split_words

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_signals(text: Column | str) -> Column:
    """Return a struct of exact counts, all 0 for a null text. Words are split on ASCII whitespace.

    * n_words, word_chars: words, and their total length in code points
    * n_symbols: characters that match `SYMBOL_PATTERN`
    * n_upper_words: words with at least one uppercase letter and no lowercase letters
    * n_repeat_words: words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once in the text
    * n_lines, n_dup_lines: non-blank lines, and those that duplicate an earlier line
    """
    return map_texts(
        _compute_signals,
        text,
        f"struct<{', '.join(f'{name}: bigint' for name in SIGNALS)}>",
    )


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def sum_over_words(values_by_word_id: pa.Array) -> np.ndarray:
        return count_per_text(
            words.owners, values_by_word_id.to_numpy(zero_copy_only=False)[words.ids]
        )

    distinct_line_text_indices = np.unique(lines.owners << 32 | lines.ids) >> 32
    counts = [
        count_per_text(words.owners),
        sum_over_words(pc.utf8_length(words.spellings)),
        sum_over_words(pc.count_substring_regex(words.spellings, SYMBOL_PATTERN)),
        sum_over_words(pc.utf8_is_upper(words.spellings)),
        count_per_text(words.owners, _is_in_repeated_window(words)),
        count_per_text(lines.owners),
        count_per_text(lines.owners) - count_per_text(distinct_line_text_indices),
    ]
    return pa.StructArray.from_arrays(counts, SIGNALS)


def _is_in_repeated_window(words: Tokens) -> np.ndarray:
    """Flag words in repeated windows. Prefixes are extended one word at a time, pruning those unique in their text."""
    starts = np.flatnonzero(
        words.owners[: 1 - REPEAT_WINDOW] == words.owners[REPEAT_WINDOW - 1 :]
    )
    prefix_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        _, prefix_ids, counts = np.unique(
            prefix_ids << 32 | words.ids[starts + offset],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
