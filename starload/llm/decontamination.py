"""Detect benchmark contamination in training documents, using only built-in functions.

Items are short and documents may be long, so Jaccard similarity is a poor signal. Matching uses containment instead:
the fraction of an item's word shingles present in the document. MinHash estimates it as the fraction of the item's k
smallest hashes (its signature) found among the document's smallest hashes (its sketch).

Items are partitioned by size, with search parameters tuned per partition (Zhu et al., "LSH Ensemble", 2016):

* The largest item size sets k to more than twice the number of shingles a match may be missing. A match is therefore
  guaranteed to contain most of the signature, while a document that shares only a common phrase with the item does not.
* The smallest item size sets the minimum length a document needs to be searched.
* The largest signature hash is the threshold for including a document's hashes in its sketch. The sketch therefore
  grows with the document, as in scaled MinHash, so items are not missed in long documents.

Candidates are then verified against the shingle text.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    floor,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    when,
    zeroifnull,
)

from starload.llm.documents import (
    DOC_KEY_COLUMNS,
    as_struct_key,
    doc_key_columns,
    exclude_documents,
)
from starload.llm.grams import ngram_text, with_ngram_hashes
from starload.operators.skew import broadcast_if_small, lookup_join
from starload.sources.scratch import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, text_hash, item_id, containment) for each `benchmark` item (item_id, text) found in a document.

    Words are case-insensitive runs of letters and digits. An item shorter than a shingle must appear in full.
    `min_containment` is inclusive. Null and empty texts never match, long texts are not truncated, and null ids
    are preserved. Duplicate rows count once, empty input returns no rows, and other columns are ignored.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    threshold = lit(Decimal(str(min_containment)))
    items = materialize(_build_item_shingles(benchmark, shingle_words))
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        shingle_words
    ]
    texts = docs.select(
        as_struct_key(*doc_key_columns(id_column, text_column)),
        col(text_column).alias("text"),
    )

    candidates = materialize(
        _find_candidates(
            texts, materialize(_build_signatures(items, threshold)), widths
        )
    )
    matches = _count_shared_shingles(texts, candidates, items, widths).filter(
        col("shared") >= threshold * col("size")
    )
    containment = (col("shared") / col("size")).alias("containment")
    return matches.select("key.*", col("item.doc_id").alias("item_id"), containment)


def summarize_contamination(
    docs: DataFrame,
    matches: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, a `contaminated` flag, max `containment` (or 0) and matched `item_ids` for each row of `docs`."""
    matches_by_doc = matches.groupBy(as_struct_key(*DOC_KEY_COLUMNS)).agg(
        F.max("containment").alias("containment"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    joined = docs.select(as_struct_key(*doc_key_columns(id_column, text_column))).join(
        matches_by_doc, "key", "left"
    )
    return joined.select(
        "key.doc_id",
        col("containment").isNotNull().alias("contaminated"),
        zeroifnull("containment").alias("containment"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **match_options,
) -> DataFrame:
    """Drop the rows of `docs` matched by `find_benchmark_matches`, preserving all columns."""
    matches = find_benchmark_matches(
        docs, benchmark, id_column=id_column, text_column=text_column, **match_options
    )
    return exclude_documents(docs, matches, id_column, text_column)


def _shingle_texts(texts: DataFrame, widths: Collection[int]) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(WORD), 0)
    return with_ngram_hashes(texts.select("key", words.alias("words")), widths)


def _build_item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's distinct shingles, with the shingle count as `size` and the hash order as `rank`."""
    ngrams = _shingle_texts(
        benchmark.select(as_struct_key(*doc_key_columns("item_id", "text")), "text"),
        range(1, shingle_words + 1),
    )
    widest_ngrams = ngrams.filter(
        col("width") == least(size("words"), lit(shingle_words))
    ).dropna(subset="gram_hash")
    shingles = widest_ngrams.select(
        col("key").alias("item"), "width", "gram_hash", ngram_text().alias("shingle")
    ).distinct()
    item_window = Window.partitionBy("item")
    return shingles.withColumns(
        {
            "size": count("*").over(item_window),
            "rank": row_number().over(item_window.orderBy("gram_hash", "shingle")),
        }
    )


def _build_signatures(items: DataFrame, threshold: Column) -> DataFrame:
    """Return each item's k smallest hashes, minimum hit count and partition bounds, partitioning by log2(size)."""
    min_overlap = ceil(threshold * col("size")).cast("bigint")
    partitioned = items.withColumns(
        {"partition": floor(log2("size")), "may_lack": col("size") - min_overlap}
    )
    bounds = partitioned.groupBy("partition").agg(
        (2 * F.max("may_lack") + 1).alias("k"), F.min(min_overlap).alias("least_words")
    )
    signatures = partitioned.join(broadcast(bounds), "partition").filter("rank <= k")
    max_hashes = signatures.groupBy("partition").agg(
        F.max("gram_hash").alias("ceiling")
    )
    return signatures.join(broadcast(max_hashes), "partition").selectExpr(
        "item",
        "rank",
        "gram_hash",
        "least(k, size) - may_lack AS least_hits",
        "least_words",
        "ceiling",
    )


def _find_candidates(
    texts: DataFrame, signatures: DataFrame, widths: Collection[int]
) -> DataFrame:
    """Return the (key, item) pairs where the document's sketch contains enough of the item's signature."""
    partitions = signatures.select("least_words", "ceiling").distinct().collect()
    hash_threshold = lit(None)
    for min_words, max_hash in sorted(
        partitions, key=lambda partition: partition.ceiling
    ):
        hash_threshold = when(size("words") >= min_words, max_hash).otherwise(
            hash_threshold
        )
    sketches = (
        _shingle_texts(texts, widths)
        .filter(col("gram_hash") <= hash_threshold)
        .select("key", "gram_hash")
    )
    hits = lookup_join(
        sketches, signatures.drop("least_words", "ceiling"), ["gram_hash"], "inner"
    )
    hit_counts = hits.groupBy("key", "item", "least_hits").agg(
        count_distinct("rank").alias("hits")
    )
    return hit_counts.filter("hits >= least_hits").select("key", "item")


def _count_shared_shingles(
    texts: DataFrame, candidates: DataFrame, items: DataFrame, widths: Collection[int]
) -> DataFrame:
    """Count the shingles shared by each candidate document and item, comparing them as text."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    )
    doc_shingles = _shingle_texts(candidate_texts, widths).select(
        "key", "gram_hash", ngram_text().alias("shingle")
    )
    hash_matches = lookup_join(
        doc_shingles, items.select("gram_hash").distinct(), ["gram_hash"], "left_semi"
    )
    item_shingles = lookup_join(
        candidates, items.select("item", "size", "shingle"), ["item"], "inner"
    )
    shared_shingles = item_shingles.join(
        hash_matches.select("key", "shingle").distinct(),
        ["key", "shingle"],
        "left_semi",
    )
    return shared_shingles.groupBy("key", "item", "size").agg(
        count("*").alias("shared")
    )
