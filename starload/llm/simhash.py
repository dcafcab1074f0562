"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starload.llm.batches import map_texts
from starload.llm.documents import (
    DOC_KEY_COLUMNS,
    as_struct_key,
    doc_key_columns,
    pack_rows,
)
from starload.llm.popcount_grid import PopcountGrid
from starload.operators.components import connected_components
from starload.operators.skew import broadcast_if_small, lookup_join
from starload.sources.scratch import materialize

HASH_SEED = 42
HASHES_PER_SUM = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash. A bit is 1 if it is set in over half the word shingles' XXH64 hashes; ties give 0.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle counts, a text
    shorter than `shingle_words` is treated as one shingle, and a null or blank text returns 0.
    """

    def compute_simhashes(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(utf8.lower().split(), shingle_words) for utf8 in encoded],
            pa.int64(),
        )

    return map_texts(compute_simhashes, text, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    grid: PopcountGrid = PopcountGrid(max_distance=3),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, text_hash, fingerprint, component_id and component_size for each input row.

    Groups are the connected components formed by linking fingerprints within the grid's maximum Hamming distance. A
    component's id is its minimum doc_id, or null if all its ids are null. Fingerprints are deduplicated first, so exact
    duplicates add no search cost. All null and blank texts share one fingerprint.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    simhash = fingerprint(text_column, shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(*doc_key_columns(id_column, text_column), simhash)
    )
    by_fingerprint = fingerprints_df.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first"), count("*").alias("rows"))
    )
    roots_df = connected_components(grid.spanning_links(distinct_df)).toDF(
        "fingerprint", "root"
    )
    membership_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    membership_df = materialize(membership_df)

    components_df = membership_df.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("size")
    )
    duplicates_df = lookup_join(
        membership_df, materialize(components_df.filter("size > 1")), ["root"], "inner"
    )
    labelled_df = lookup_join(
        fingerprints_df,
        materialize(duplicates_df.select("fingerprint", "component_id", "size")),
        ["fingerprint"],
    )
    return labelled_df.select(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **search_options,
) -> DataFrame:
    """Keep the full row with the minimum id in each `find_near_duplicate_groups` component, breaking ties arbitrarily."""
    groups_df = find_near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **search_options
    )
    duplicates_df = materialize(
        groups_df.filter("component_size > 1")
        .select(as_struct_key(*DOC_KEY_COLUMNS), "component_id")
        .distinct()
    )
    canonical_keys_df = duplicates_df.filter(
        col("key.doc_id").eqNullSafe(col("component_id"))
    )
    packed_df = pack_rows(docs, *doc_key_columns(id_column, text_column))
    singletons_df = packed_df.join(
        broadcast_if_small(duplicates_df), "key", "left_anti"
    )
    canonical_df = packed_df.join(
        broadcast_if_small(canonical_keys_df), "key"
    ).dropDuplicates(["component_id"])
    return singletons_df.select("row").union(canonical_df.select("row")).select("row.*")


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_SUM):
        bits = np.unpackbits(
            hashes[start : start + HASHES_PER_SUM].view(np.uint8)
        ).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
