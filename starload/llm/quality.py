"""Document-level quality rules and host-level filtering.

A host that mostly serves low-quality content also serves some that the rules miss, so all its documents are dropped.
Failure rates from small samples are unreliable, so each host's rate is shrunk towards the corpus mean using a beta
prior whose strength is estimated from the between-host variance (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    try_parse_url,
    when,
)

from starload.llm.documents import doc_key_columns, text_hash
from starload.llm.signals import text_signals
from starload.operators.skew import lookup_join
from starload.sources.scratch import materialize

# SQL predicates over the text signals. Each is true when a document fails the rule.
BASIC_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
RULES = BASIC_RULES | {
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines >= 5 AND 100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Bounds on the prior strength (alpha + beta), as a pseudo-count of documents per host.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1_000.0


class QualityReport(NamedTuple):
    """Document-level and host-level quality results.

    `documents` has one row per input row: doc_id, text_hash, host, the signals, failed_rules, host_failure_rate and
    kept.

    `hosts` has one row per host: host, documents (distinct count), failures, a failure count per rule,
    host_failure_rate and host_rejected.
    """

    documents: DataFrame
    hosts: DataFrame


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    max_host_failure_rate: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> QualityReport:
    """Mark a document as kept if it passes all rules and its host is not rejected.

    Texts are read once and never shuffled. A host is rejected if both its raw and smoothed failure rates are strictly
    above `max_host_failure_rate`. The host column may contain URLs or plain names. Documents with a null host are
    evaluated on the rules alone. Null texts have no words, and long texts are not truncated.

    Texts are deduplicated per host, so a single heavily repeated stub page cannot get a host rejected. Duplicate rows
    each get a result, empty input produces empty reports, and other columns are ignored.
    """
    signals = text_signals(text_column).alias("signals")
    signals_df = docs.select(
        *doc_key_columns(id_column, text_column),
        extract_domain(host_column).alias("host"),
        signals,
    )
    checked_df = materialize(_with_failed_rules(signals_df, rules))
    hosts = _evaluate_hosts(checked_df, rules, max_host_failure_rate)
    joined_df = lookup_join(
        checked_df, hosts.select("host", "host_failure_rate", "host_rejected"), ["host"]
    )
    is_accepted = (size("failed_rules") == 0) & ~col("host_rejected").eqNullSafe(True)
    return QualityReport(
        joined_df.select(
            *checked_df.columns, "host_failure_rate", is_accepted.alias("kept")
        ),
        hosts,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    *,
    max_host_failure_rate: float = 0.5,
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` would keep, preserving all columns.

    Signals are computed twice, once for host statistics and once for row filtering. This is cheaper than shuffling the
    texts to join them with the results.
    """
    signals = text_signals(text_column).alias("signals")
    signals_df = docs.select(
        struct("*").alias("row"),
        text_hash(text_column),
        extract_domain(host_column).alias("host"),
        signals,
    )
    checked_df = _with_failed_rules(signals_df, rules)
    rejected_hosts = (
        _evaluate_hosts(checked_df, rules, max_host_failure_rate)
        .filter("host_rejected")
        .select("host")
    )
    return lookup_join(
        checked_df.filter("size(failed_rules) = 0"),
        rejected_hosts,
        ["host"],
        "left_anti",
    ).select("row.*")


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate (alpha, beta) from per-host `documents` and `failures` by the method of moments (Kleinman, 1973).

    The overdispersion of host failure rates relative to binomial variance gives the intra-host correlation,
    1 / (alpha + beta + 1).
    """
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = num_failures / num_docs
    bernoulli_variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates
        - num_failures * mean
        - bernoulli_variance * (num_hosts - 1)
    )
    max_overdispersion = bernoulli_variance * (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    strength = (
        max_overdispersion / overdispersion - 1
        if min(overdispersion, max_overdispersion) > 1e-9
        else MAX_PRIOR_STRENGTH
    )
    strength = min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
    return mean * strength, (1 - mean) * strength


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase host without the "www." prefix. Values that are not URLs are returned unchanged."""
    host = lower(
        try_parse_url(regexp_substr(url, lit(r"^\w+://[^/?#\s]+")), lit("HOST"))
    )
    return coalesce(regexp_replace(host, r"^www\.", ""), url)


def _with_failed_rules(signals_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    failed_rules = array_compact(
        array(*(when(expr(predicate), name) for name, predicate in rules.items()))
    )
    return (
        signals_df.select("*", "signals.*")
        .drop("signals")
        .withColumn("failed_rules", failed_rules.cast("array<string>"))
    )


def _evaluate_hosts(
    checked_df: DataFrame, rules: Mapping[str, str], max_failure_rate: float
) -> DataFrame:
    host_counts = materialize(
        checked_df.select("host", "text_hash", "failed_rules")
        .dropna(subset="host")
        .distinct()
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
            *(
                count_if(array_contains("failed_rules", name)).alias(name)
                for name in rules
            ),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    is_rejected = (
        least(smoothed_rate, col("failures") / col("documents")) > max_failure_rate
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )
