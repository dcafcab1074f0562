"""Tests for exact quality signals and sample-size-aware host rejection. All low-quality text is synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from starload.llm import queries
from starload.llm.quality import fit_beta_prior, drop_low_quality, evaluate_quality
from starload.llm.sql import QUALITY_SIGNALS_SQL
from starload.operators.frames import create_literal_df
from tests.llm.corpus import (
    assert_matches_sql,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import assert_rows, collect_multiset


def test_sample_verdicts_match_sql_and_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    assert_matches_sql(verdicts, medium_dir, QUALITY_SIGNALS_SQL)
    labeled = (
        verdicts.toArrow()
        .join(pq.read_table(f"{medium_dir}/labels.parquet"), "doc_id")
        .to_pandas()
    )
    assert not labeled.kept[labeled.base_failed].any()
    assert labeled.kept[(labeled.quality == 1) & ~labeled.base_failed].mean() > 0.99
    assert labeled.kept[labeled.quality == 0].mean() < 0.05


def test_signals_match_sql_for_repetitive_text_and_unusual_whitespace(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "a b c d ",
        "a ",
        "a ",
        "B ",
        "#é|",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "😀 ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 11)], k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    data_dir = write_corpus(
        tmp_path, documents=make_documents([*texts, None, *["1 2 3 4 5 6 7 8"] * 2])
    )
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir), data_dir, QUALITY_SIGNALS_SQL
    )


def test_each_rule_flags_only_its_quality_issue(spark):
    text_by_failed_rules = {
        (): generate_text(1),
        ("too_short",): generate_text(1, 19),
        ("repeated_passages",): f"{generate_text(1)} {generate_text(1, 20)}",
        ("symbols",): generate_text(1).replace(" ", " | "),
        ("repeated_lines",): "\nhome\nback\nnext\n".join(generate_text(1).split()),
        ("shouting",): generate_text(1).upper(),
        ("odd_word_length",): " ".join(word * 9 for word in generate_text(1).split()),
    }
    verdicts = evaluate_quality(
        table(spark, make_documents(text_by_failed_rules.values()))
    ).documents
    assert_rows(
        verdicts.select("doc_id", "failed_rules"), enumerate(text_by_failed_rules)
    )


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5_000)
    counts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    prior = fit_beta_prior(
        create_literal_df(spark, counts, "documents bigint, failures bigint")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_host_rejection_requires_sufficient_evidence(spark, either_join):
    counts_by_host = {
        "https://www.Spam.example/a b": (15, 3),
        "http://spam.example:80/c": (15, 2),
        "unlucky": (2, 1),
        None: (30, 1),
        **{f"sound {i}": (1, 29) for i in range(40)},
    }
    pages = [
        (host, word_count)
        for host, (failing, passing) in counts_by_host.items()
        for word_count in [5] * failing + [60] * passing
    ]
    rows = [
        make_document(i, generate_text(i, word_count), source=host)
        for i, (host, word_count) in enumerate(pages)
    ]
    docs = table(
        spark,
        [
            *rows,
            *(
                make_document(-i, "Page not found", source="sound 0")
                for i in range(1, 500)
            ),
        ],
    )
    report = evaluate_quality(docs)
    rejected = report.hosts.where("host_rejected").select(
        "host", "documents", "too_short"
    )
    assert_rows(rejected, [("spam.example", 35, 30)])
    kept_counts = collect_multiset(report.documents.where("kept"), "host")
    assert [
        kept_counts[host,] for host in ("spam.example", "unlucky", None, "sound 0")
    ] == [0, 1, 1, 29]
    assert collect_multiset(drop_low_quality(docs), "doc_id") == collect_multiset(
        report.documents.where("kept"), "doc_id"
    )


def test_drop_low_quality_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    valid_rows = [row for row in rows if len((row["text"] or "").split()) >= 20]
    assert collect_multiset(drop_low_quality(table(spark, rows))) == collect_multiset(
        table(spark, valid_rows)
    )
