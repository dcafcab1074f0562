"""License notice detection using n-gram matching and diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. When a document quotes a template, the
matches share a diagonal: the position in the document minus the position in the template. An inserted or deleted word
shifts the remaining matches to a neighbouring diagonal, so votes are pooled across neighbours. Each peak with enough
votes is then verified using the word-level edit distance between its span and the template.

The templates are broadcast, so only the matches and one small row per document are shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    first,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from starload.llm.documents import DOC_KEY_COLUMNS, doc_key_columns
from starload.llm.grams import with_ngram_hashes
from starload.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)
from starload.operators.frames import create_literal_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_DRIFT = 8

TEMPLATE_SCHEMA = "template int, label string, exact boolean, wording array<string>, required array<string>, grams int, drift int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASE_TEMPLATES, *NOTICE_TEMPLATES),
    *,
    gram_words: int = 3,
    min_vote_share: float = 0.3,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with doc_id, text_hash, n_words and its license `notices` in order of appearance.

    Each notice has first_word and last_word (zero-based), the template index, a label and a similarity score.
    A template shorter than `gram_words` is treated as a single n-gram. If neighbouring diagonals tie on votes, the
    lowest diagonal is the peak.

    Null or empty texts have no words and no notices, and long texts are not truncated. Rows are deduplicated by id
    and text, empty input produces empty output, and other columns are ignored.
    """
    templates_df, template_ngrams, widths = _build_template_tables(
        docs.sparkSession, templates, gram_words
    )
    lowercase_text = translate(
        coalesce(text_column, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_df = docs.select(
        *doc_key_columns(id_column, text_column),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    diagonals = _count_votes(
        with_ngram_hashes(tokenized_df, widths), template_ngrams
    ).join(broadcast(templates_df), "template", "left")
    peaks = _merge_neighbours(diagonals)

    has_enough_votes = col("pooled_votes") >= when(col("exact"), 1).otherwise(
        min_vote_share
    ) * col("grams")
    is_candidate = has_enough_votes & (size(array_except("required", "span")) == 0)
    scored_df = _with_span(peaks).withColumn(
        "similarity", when(is_candidate, _edit_similarity("span", "wording"))
    )
    is_notice = col("similarity") >= when(col("exact"), 1).otherwise(min_similarity)
    notice = struct("first_word", "last_word", "template", "label", "similarity")
    return scored_df.groupBy(*DOC_KEY_COLUMNS, "n_words").agg(
        array_sort(collect_set(when(is_notice, notice))).alias("notices")
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, DataFrame, set[int]]:
    """Return a DataFrame of templates, a DataFrame of their n-grams, and the set of n-gram widths used."""
    if not templates:
        raise ValueError("there are no templates to look for")
    rows, widths = [], set()
    for template_index, template in enumerate(templates):
        words = _tokenize(template.text)
        required_words = _tokenize(template.required)
        if not words:
            raise ValueError(f"a template of {template.label} has no words")
        drift = 0 if template.exact else min(MAX_DRIFT, len(words) // 4)
        width = min(gram_words, len(words))
        rows.append(
            (
                template_index,
                template.label,
                template.exact,
                words,
                required_words,
                len(words) - width + 1,
                drift,
            )
        )
        widths.add(width)
    templates_df = create_literal_df(spark, rows, TEMPLATE_SCHEMA)
    all_ngrams = with_ngram_hashes(
        templates_df.withColumnRenamed("wording", "words"), widths
    ).dropna(subset="gram_hash")
    template_ngrams = all_ngrams.filter(
        col("width") == least(size("words"), lit(gram_words))
    )
    return (
        templates_df,
        template_ngrams.selectExpr(
            "gram_hash", "template", "position AS offset", "size(words) AS length"
        ),
        widths,
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _count_votes(doc_ngrams: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return one row per diagonal with its vote count and context words.

    The row at position 0 is always retained so that documents without matches stay in the output.
    """
    joined_df = doc_ngrams.join(broadcast(template_ngrams), "gram_hash", "left")
    diagonal = col("position") - col("offset")
    context_start = greatest(diagonal - MAX_DRIFT, lit(0))
    matches = joined_df.filter("template IS NOT NULL OR position = 0").select(
        *DOC_KEY_COLUMNS,
        size("words").cast("bigint").alias("n_words"),
        "template",
        diagonal.alias("diagonal"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, col("length") + 2 * MAX_DRIFT).alias(
            "context"
        ),
        "offset",
    )
    # All downstream steps group within a document, so repartitioning by document key avoids further shuffles.
    by_diagonal = matches.repartition(*DOC_KEY_COLUMNS).groupBy(
        *DOC_KEY_COLUMNS, "n_words", "template", "diagonal", "context_start"
    )
    return by_diagonal.agg(
        size(collect_set("offset")).alias("votes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        first("context").alias("context"),
    )


def _merge_neighbours(diagonals: DataFrame) -> DataFrame:
    """Keep diagonals whose vote count is a local maximum, adding pooled votes and the match's start and end diagonals."""
    neighbour_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS, "template")
        .orderBy("diagonal")
        .rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    )
    neighbours = collect_list(
        struct("diagonal", "votes", "first_offset", "last_offset")
    ).over(neighbour_window)
    within_drift = F.filter(
        "nearby",
        lambda neighbour: F.abs(neighbour.diagonal - col("diagonal")) <= col("drift"),
    )

    def argmin_diagonal(key_fn) -> Column:
        ranked = transform(
            "nearby",
            lambda neighbour: struct(
                key_fn(neighbour).alias("rank"), neighbour.diagonal.alias("at")
            ),
        )
        return array_min(ranked)["at"]

    merged_df = diagonals.withColumn("nearby", neighbours).withColumn(
        "nearby", within_drift
    )
    return merged_df.filter(
        argmin_diagonal(lambda neighbour: -neighbour.votes).eqNullSafe(col("diagonal"))
    ).withColumns(
        {
            "pooled_votes": aggregate(
                "nearby.votes", lit(0), lambda acc, votes: acc + votes
            ),
            "opening": argmin_diagonal(lambda neighbour: neighbour.first_offset),
            "closing": argmin_diagonal(lambda neighbour: -neighbour.last_offset),
        }
    )


def _with_span(peaks: DataFrame) -> DataFrame:
    """Add the candidate word span, from the template's start on the `opening` diagonal to its end on `closing`."""
    first_word = greatest("opening", lit(0)).cast("bigint")
    last_word = least(col("closing") + size("wording"), "n_words") - 1
    span = F.slice(
        "context",
        (first_word - col("context_start") + 1).cast("int"),
        (last_word - first_word + 1).cast("int"),
    )
    return peaks.withColumns(
        {
            "first_word": first_word,
            "last_word": last_word,
            "span": when(last_word >= first_word, span),
        }
    )


def _edit_similarity(span_column: str, template_column: str) -> Column:
    """Return the normalized Levenshtein similarity of two word arrays: 1 - distance / max length."""

    def compute_next_row(prev_row: Column, word: Column) -> Column:
        def append_cost(row: Column, template_word: Column) -> Column:
            index = size(row)
            cost = least(
                prev_row[index] + 1,
                row[index - 1] + 1,
                prev_row[index - 1] + (word != template_word).cast("int"),
            )
            return concat(row, array(cost))

        return aggregate(template_column, array(prev_row[0] + 1), append_cost)

    distance = element_at(
        aggregate(
            span_column, sequence(lit(0), size(template_column)), compute_next_row
        ),
        -1,
    )
    max_length = greatest(size(span_column), size(template_column))
    return when(col(span_column) == col(template_column), 1.0).otherwise(
        (max_length - distance) / max_length
    )
