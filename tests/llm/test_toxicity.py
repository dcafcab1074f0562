"""Tests for the toxicity model's gradients, windowed scoring and held-out accuracy. All insults are made up."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, rpad

from starload.llm import queries, recurrent
from starload.llm.toxicity import ToxicitySettings, fit_toxicity_model, train
from starload.llm.training import SampleLimits
from starload.llm.vocabulary import split_normalized_words
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import collect_multiset

INSULTS = ["zorbwit", "zorbface", "zorbling", "quaxhead"]
FAST_SETTINGS = ToxicitySettings(searches=2, steps_per_search=60, batch_size=64)


def make_toxic_text(seed, word_count, insult, position):
    words = generate_text(seed, word_count).split()
    return " ".join([*words[:position], insult, *words[position:]])


TEXTS = [
    (
        make_toxic_text(n, 100, INSULTS[n // 3 % 4], n % 100)
        if n % 3 == 0
        else generate_text(n, 100)
    )
    for n in range(450)
]
TOXICITY_LABELS = [int(n % 3 == 0) for n in range(450)]


@pytest.fixture(scope="module")
def model():
    return train(pa.array(TEXTS), np.array(TOXICITY_LABELS, np.float32), FAST_SETTINGS)


def numeric_gradient(loss_fn, values):
    gradient = np.zeros_like(values)
    for index in np.ndindex(values.shape):
        original, losses = values[index], []
        for delta in (1e-6, -1e-6):
            values[index] = original + delta
            losses.append(loss_fn())
        values[index], gradient[index] = original, (losses[0] - losses[1]) / 2e-6
    return gradient


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in recurrent.init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    gradients, d_vectors = recurrent.backward(
        weights, recurrent.forward(weights, vectors), d_logits
    )
    for actual, values in [
        (d_vectors, vectors),
        *((gradients[name], weights[name]) for name in weights),
    ]:
        expected = numeric_gradient(
            lambda: recurrent.forward(weights, vectors).logits @ d_logits, values
        )
        np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_embedding_gradients_match_finite_differences(model):
    float64_model = replace(
        model,
        weights={name: value.astype(float) for name, value in model.weights.items()},
    )
    spellings = split_normalized_words(pa.array(["kalo zorbwit quaxy"])).spellings
    windows = np.array([[0, 1, 2, -1]])
    gradients = float64_model.gradients(spellings, windows, np.zeros(1))
    for embedding_name in ("words", "characters"):
        column = float64_model.weights[embedding_name][:, :1]
        expected = numeric_gradient(
            lambda: np.logaddexp(0, float64_model.window_logits(spellings, windows)[0]),
            column,
        )
        assert expected.any()
        np.testing.assert_allclose(
            gradients[embedding_name][:, :1], expected, atol=1e-6
        )


def test_detects_single_insult_regardless_of_position_and_text_length(model):
    cases = [
        (0, 0),
        *((70, position) for position in range(71)),
        (50_000, 0),
        (50_000, 23_456),
        (50_000, 50_000),
    ]
    scores = model.score_texts(
        pa.array(
            make_toxic_text("new", word_count, "Zorbwit!", position)
            for word_count, position in cases
        )
    ).to_numpy()
    assert scores.min() > 0.7
    assert (
        model.score_texts(
            pa.array(generate_text("new", word_count) for word_count in (1, 70, 50_000))
        )
        .to_numpy()
        .max()
        < 0.3
    )


def test_character_embeddings_generalize_to_unseen_word(model):
    assert (
        model.score_texts(pa.array([make_toxic_text("new", 50, "zorbfaced", 9)]))[
            0
        ].as_py()
        > 0.7
    )


def test_fits_and_scores_edge_case_documents(spark):
    docs = table(spark, [*make_documents(TEXTS), *make_edge_case_documents()])
    label_rows = [
        *enumerate(TOXICITY_LABELS),
        (0, 1),
        (900, 1),
        (901, 1),
        (904, 0),
        (905, 1),
        (906, None),
        (None, 1),
        (12_345, 1),
    ]
    labels = table(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_rows],
        "labels",
    )
    scored = docs.select(
        "doc_id", fit_toxicity_model(docs, labels, FAST_SETTINGS).score("text")
    ).collect()
    scores = dict(scored)
    assert len(scored) == len(TEXTS) + len(make_edge_case_documents(0)) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [int(scores[doc_id] >= 0.7) for doc_id in range(450)] == TOXICITY_LABELS
    assert scores[900] == scores[901] == scores[902] == 0 and scores[
        904
    ] == pytest.approx(scores[905], abs=1e-6)


def test_scores_are_zero_without_toxic_training_examples(spark):
    docs = table(spark, make_documents(TEXTS[:5]))
    assert set(
        collect_multiset(
            docs.select(
                fit_toxicity_model(docs, table(spark, [], "labels")).score("text")
            )
        )
    ) == {("0",)}


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    df = spark.range(3_000).select(
        (col("id") % 30 == 0).alias("label"), rpad("id", 100, "x").alias("text")
    )
    row_limit = SampleLimits(rows=40, text_bytes=1 << 20)
    byte_limit = SampleLimits(rows=40, text_bytes=1_000)
    samples = [
        row_limit.collect(row_limit.draw(df.repartition(num_partitions), "text"))
        for num_partitions in (1, 5)
    ]
    assert (
        samples[0] == samples[1]
        and sorted(samples[0]["label"].to_pylist()) == [False] * 20 + [True] * 20
    )
    assert len(byte_limit.collect(byte_limit.draw(df, "text"))) == 10


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_root):
    scored = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toArrow()
    assert len(scored) == 10_000
    labeled = scored.join(
        pq.read_table(data_root / "sf0.1" / "labels.parquet"),
        "doc_id",
        join_type="inner",
    ).to_pandas()
    held_out = labeled[labeled.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_pickled_scorer_runs_without_importing_starload(model, tmp_path):
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a'])); print(*sys.modules)"
    pickled_scorer = cloudpickle.dumps(model.score_texts)
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_scorer,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"numpy" in result.stdout and b"starload" not in result.stdout
