"""Tests for license detection by diagonal voting: exact phrases at any position and fuzzy matches of edited notices."""

import random

import pytest

from starload.llm import queries
from starload.llm.license_templates import LicenseTemplate
from starload.llm.licenses import scan_licenses
from starload.llm.sql import LICENSE_PHRASES_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    make_document,
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)

MIT_LICENSE_TEXT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files"
).split()


def notices(spark, rows, *templates):
    scan_results = scan_licenses(table(spark, rows), *templates).collect()
    return {
        row.doc_id: [
            (notice.label, notice.first_word, notice.last_word, notice.similarity)
            for notice in row.notices
        ]
        for row in scan_results
    }


def test_sample_data_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.license_scan(spark, medium_dir), medium_dir, LICENSE_PHRASES_SQL
    )


def test_counts_match_sql_for_adjacent_overlapping_and_partial_phrases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "cc",
        "BY",
        "CC-by",
        "all",
        "All rights",
        "reserved.",
        "general_public",
        "License",
        "licenſe",
        "é",
        "\n",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(300)]
    data_dir = write_corpus(
        tmp_path, documents=make_documents([*texts, None, "", "cc by " * 500])
    )
    result_df = queries.license_scan(spark, data_dir)
    assert_matches_sql(result_df, data_dir, LICENSE_PHRASES_SQL)
    for row in result_df.collect():
        assert set(row.base_labels.split(",")) <= set(
            row.labels.split(",")
        ) and row.score == bool(row.n_base)


def test_detects_edited_notices_across_adjacent_diagonals(spark):
    variants = [
        MIT_LICENSE_TEXT,
        [*MIT_LICENSE_TEXT[:7], "all", "of", "it", *MIT_LICENSE_TEXT[7:]],
        [*MIT_LICENSE_TEXT[:5], *MIT_LICENSE_TEXT[6:13], *MIT_LICENSE_TEXT[14:]],
        ["permision", *MIT_LICENSE_TEXT[1:10], "getting", *MIT_LICENSE_TEXT[11:]],
        [*MIT_LICENSE_TEXT, *MIT_LICENSE_TEXT],
        MIT_LICENSE_TEXT[:12],
        [*MIT_LICENSE_TEXT[10:], *MIT_LICENSE_TEXT[:10]],
    ]
    matches = notices(
        spark,
        make_documents(
            f"{generate_text(1, 30)} {' '.join(variant)} {generate_text(2, 30)}"
            for variant in variants
        ),
    )
    assert matches == {
        0: [("mit", 30, 49, 1.0)],
        1: [("mit", 30, 52, 20 / 23)],
        2: [("mit", 30, 47, 0.9)],
        3: [("mit", 30, 49, 0.9)],
        4: [("mit", 30, 49, 1.0), ("mit", 50, 69, 1.0)],
        5: [],
        6: [],
    }


def test_detects_notices_truncated_at_text_boundaries(spark):
    matches = notices(
        spark,
        make_documents(
            [" ".join(MIT_LICENSE_TEXT[3:]), " ".join(MIT_LICENSE_TEXT[:-4])]
        ),
    )
    assert matches == {0: [("mit", 0, 16, 0.85)], 1: [("mit", 0, 15, 0.8)]}


def test_ignores_similar_notices_with_different_name_or_version(spark):
    license_names = [
        "Apache Licence, Version 2.0",
        "Artistic License, Version 2.0",
        "Apache License, Version 1.0",
    ]
    matches = notices(
        spark, make_documents(f"Licensed under the {name}" for name in license_names)
    )
    assert matches == {0: [("apache-2.0", 0, 7, 0.875)], 1: [], 2: []}


def test_scan_licenses_handles_edge_case_rows(spark):
    trailing_notice_doc = make_document(
        1, f"{generate_text(3, 200_000)} All rights reserved"
    )
    duplicate_docs = [make_document(2, "CC BY")] * 2
    rows = scan_licenses(
        table(
            spark, [*make_edge_case_documents(), trailing_notice_doc, *duplicate_docs]
        )
    ).collect()
    assert len(rows) == 12
    assert {
        row.doc_id: [notice.first_word for notice in row.notices]
        for row in rows
        if row.notices
    } == {
        1: [200_000],
        2: [0],
    }
    assert {row.doc_id for row in rows if row.n_words == 0} == {900, 901, 902, None}


def test_custom_templates_are_applied_and_validated(spark):
    custom_templates = [LicenseTemplate("house", "Internal", exact=True)]
    assert notices(spark, make_documents(["cc by INTERNAL"]), custom_templates) == {
        0: [("house", 2, 2, 1.0)]
    }
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(table(spark, []), [LicenseTemplate("blank", "...")])
