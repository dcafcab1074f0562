"""Tests that each pipeline stage produces the expected documents and every query handles empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from starload.llm import queries
from starload.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

QUERIES = [
    queries.license_scan,
    queries.toxicity_scores,
    queries.source_mix,
    queries.language_predictions,
    queries.shard_assignments,
    queries.secret_scan,
    queries.benchmark_contamination,
    queries.simhash_components,
    queries.archived_pages,
    queries.quality_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_drops_or_upsamples_expected_documents(spark, tmp_path):
    item = generate_text("item", 20)
    clean_docs = [
        make_document(
            doc_id, generate_text(doc_id), source=["books", "web"][doc_id % 2]
        )
        for doc_id in range(60)
    ]
    bad_docs = [
        make_document(100, generate_text(100).upper()),
        make_document(101, generate_text(1).title()),
        make_document(102, f"{generate_text(102)} {item}"),
    ]
    rows = [*clean_docs, *bad_docs, *make_edge_case_documents(600)]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": item}]
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == DOCUMENTS_SCHEMA.names
        stage_outputs.append(docs_df.collect())
    raw, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row["doc_id"] for row in stage_rows)
        for stage_rows in (rows, *stage_outputs)
    )
    assert raw - filtered == Counter([100, 900, 901, 902, 907, None])
    assert filtered - deduplicated == Counter([101, 905, 906])
    assert deduplicated - decontaminated == Counter([102])
    assert (
        mixed == sharded
        and mixed.keys() <= decontaminated.keys()
        and max(mixed.values()) == 2
    )

    words_by_source = Counter()
    for row in stage_outputs[-1]:
        words_by_source[row.source] += len(row.text.split())
        assert row.n_chars == len(row.text)
    assert words_by_source == {
        "books": round(4_380 * 5 / 7),
        "web": round(4_380 * 2 / 7),
    }
    assert {row.shard for row in stage_outputs[-1]} == set(range(40))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
