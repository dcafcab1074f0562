"""Queries that run each operator on a full input table with production settings and return compact per-document results.

Each query takes a SparkSession and a directory containing these tables as `<table>.parquet`: documents (doc_id, text,
lang, source, n_chars), labels (doc_id, toxic), benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from starload.llm.decontamination import summarize_contamination, find_benchmark_matches
from starload.llm.language import fit_language_model
from starload.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from starload.llm.licenses import scan_licenses
from starload.llm.mixing import mix_sources
from starload.llm.quality import BASIC_RULES, evaluate_quality
from starload.llm.secrets import SECRET_PATTERNS, RANDOM_KIND, find_secret_spans
from starload.llm.sharding import assign_hilbert_shards
from starload.llm.simhash import find_near_duplicate_groups
from starload.llm.toxicity import fit_toxicity_model
from starload.llm.warc import write_archive
from starload.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, match positions for the three base phrases, and top notice similarity."""
    scanned_df = scan_licenses(
        read_table(spark, sf_dir, "documents"), (*PHRASE_TEMPLATES, *NOTICE_TEMPLATES)
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(PHRASE_TEMPLATES)
    )

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["first_word"]).alias("first_word"),
        array_max(base_notices["first_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        zeroifnull(array_max("notices.similarity")).alias("score"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one third of the labels held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    usage_df = mix_sources(
        read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one fifth of the documents held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    prediction = fit_language_model(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, clustered by language, source and length."""
    sharded_df = assign_hilbert_shards(
        read_table(spark, sf_dir, "documents"), SHARD_DIMENSIONS, SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base (pattern-matched) spans.

    A base span covers the full match, so the span of an assignment starts at the variable name.
    """
    docs = read_table(spark, sf_dir, "documents")
    scanned_df = docs.select(
        "doc_id", find_secret_spans("text", whole_matches=True).alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, return the benchmark items that have at least 80% of their five-word shingles in it."""
    docs = read_table(spark, sf_dir, "documents")
    contamination_df = summarize_contamination(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )
    return contamination_df.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in scratch storage, then read them back and return per-page metadata."""
    archive = write_archive(
        read_table(spark, sf_dir, "pages"), new_scratch_path(spark, "archive")
    )
    return archive.pages(archive.index()).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, and whether it is kept given its source's failure rate."""
    return evaluate_quality(read_table(spark, sf_dir, "documents")).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASIC_RULES))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
