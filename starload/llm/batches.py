"""Helpers for applying vectorised Python functions to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 1 << 20

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


class Tokens(NamedTuple):
    """Flattened, dictionary-encoded tokens: token i is `spellings[ids[i]]` and belongs to text `owners[i]`."""

    spellings: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of about 1 MiB of whole texts, with nulls replaced by empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk.fill_null("")) for chunk in iter_chunks(texts)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, result_type)(make_valid_utf8(text))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. The JVM and Python both buffer several batches, 64 MiB each by default."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each smaller than `CHUNK_BYTES` excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace."""
    return _encode_non_blank_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts on line feeds, dropping blank lines."""
    return _encode_non_blank_tokens(pc.split_pattern(texts, "\n"))


def word_count(text: Column | str) -> Column:
    """Count words as defined by `split_words`, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(utf8.split()) for utf8 in texts.cast(pa.large_binary()).to_pylist()],
            pa.int64(),
        )

    return map_texts(count_words, text, "bigint")


def _encode_non_blank_tokens(token_lists: pa.ListArray) -> Tokens:
    tokens = token_lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(tokens), 0), pc.ascii_is_space(tokens)
    )
    encoded = tokens.filter(is_non_blank).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_blank)
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )
