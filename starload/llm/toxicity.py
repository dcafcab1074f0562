"""Toxicity scores from a bidirectional GRU with attention pooling over word and character inputs.

A text is cut into overlapping windows of words, the network scores every window, and the text gets the score of its
worst one. So one insult is not diluted by the pages around it. Labels are per document, which makes training a
multiple-instance problem: it alternates between finding each document's worst window and fitting those windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from starload.llm import recurrent
from starload.llm.batches import Tokens, map_texts
from starload.llm.training import SampleLimits
from starload.llm.vocabulary import Features, Vocabulary, split_normalized_words
from starload.sources.scratch import materialize

WINDOWS_PER_BLOCK = 512
PADDING = -1


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape of the network and how it is trained."""

    window_words: int = 32
    stride_words: int = 16
    vocabulary_size: int = 8_192
    embedding_size: int = 8
    hidden_size: int = 8
    searches: int = 3
    steps_per_search: int = 150
    batch_size: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 3e-4
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError(
                "the stride must be between one word and a window, or words would go unscored"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. Its size is bounded by the settings, and it travels to the tasks with the scoring function."""

    settings: ToxicitySettings
    vocabulary: Vocabulary
    weights: recurrent.Weights

    def score(self, text: Column | str) -> Column:
        """From 0 to 1, higher where the text is likelier toxic. It depends on the text alone, and on all of it.

        A null text or one without words scores 0. Being a column, it works on any table, empty or with repeated rows.
        """
        return map_texts(self.score_texts, text, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        tokens = split_normalized_words(texts)
        windows, owners = _build_windows(tokens, self.settings)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owners, self.window_logits(tokens.spellings, windows))
        return pa.array(recurrent.sigmoid(worst))

    def window_logits(self, spellings: pa.Array, windows: np.ndarray) -> np.ndarray:
        vectors = self._vectors(self.vocabulary.features(spellings), len(spellings) + 1)
        logits = np.empty(len(windows))
        for start in range(0, len(windows), WINDOWS_PER_BLOCK):
            block = slice(start, start + WINDOWS_PER_BLOCK)
            logits[block] = recurrent.forward(
                self.weights, vectors.take(windows[block].T, axis=0)
            ).logits
        return logits

    def gradients(
        self, spellings: pa.Array, windows: np.ndarray, toxic: np.ndarray
    ) -> recurrent.Weights:
        """Of the windows' mean cross-entropy, for the network and for both embedding tables."""
        words, places = np.unique(windows.T, return_inverse=True)
        features = self.vocabulary.features(
            spellings.take(pa.array(words, mask=words == PADDING)).fill_null("")
        )
        vectors = self._vectors(features, len(words))
        run = recurrent.forward(self.weights, vectors[places])
        d_logits = (recurrent.sigmoid(run.logits) - toxic) / len(toxic)
        gradients, d_inputs = recurrent.backward(self.weights, run, d_logits)
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, places, d_inputs)
        for (kind, inputs), d_half in zip(
            features.items(), np.hsplit(d_vectors, len(features))
        ):
            gradients[kind] = inputs.gradient(self.weights[kind], d_half)
        return gradients

    def _vectors(self, features: dict[str, Features], count: int) -> np.ndarray:
        return np.hstack(
            [
                inputs.embed(self.weights[kind], count)
                for kind, inputs in features.items()
            ]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    sample: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 << 20),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit on a `sample` of the documents that `labels` marks as toxic (1) or not (0).

    Rows with a null id, label or text teach nothing, and repeated examples count once. Other columns are ignored.
    Without a toxic example, as with empty tables, the model scores every text 0.
    """
    marks = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("boolean").alias("label")
    )
    texts = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    # Ids are drawn before the join, so the corpus is scanned once and not shuffled.
    examples = materialize(
        texts.join(broadcast(sample.draw(marks, by="doc_id")), "doc_id")
    )
    chosen = sample.collect(sample.draw(examples, by="text"))
    return train(
        chosen["text"].combine_chunks(),
        chosen["label"].to_numpy().astype(np.float32),
        settings,
    )


def train(
    texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit on texts that are in memory. The same examples in the same order give the same model."""
    rng = np.random.default_rng(settings.seed)
    tokens = split_normalized_words(texts)
    pa.default_memory_pool().release_unused()
    model = _init_model(
        Vocabulary.fit(tokens, toxic, settings.vocabulary_size), settings, rng
    )
    windows, owners = _build_windows(tokens, settings)
    if not toxic[owners].any():
        model.weights["output_bias"][:] = -np.inf
        return model

    optimiser = recurrent.Adam(
        model.weights, settings.learning_rate, settings.weight_decay
    )
    for search in range(settings.searches):
        if search == 0:
            suspicion = _word_log_odds(model.vocabulary, tokens.spellings)[windows].max(
                axis=1
            )
        else:
            suspicion = model.window_logits(tokens.spellings, windows)
        by_suspicion = np.lexsort((rng.random(len(owners)), -suspicion, owners))
        worst = by_suspicion[np.unique(owners, return_index=True)[1]]
        for _ in range(settings.steps_per_search):
            batch = rng.choice(worst, settings.batch_size)
            optimiser.step(
                model.gradients(tokens.spellings, windows[batch], toxic[owners[batch]])
            )
    return model


def _init_model(
    vocabulary: Vocabulary, settings: ToxicitySettings, rng: np.random.Generator
) -> ToxicityModel:
    """Embeddings start with their log odds in one coordinate, which tells the first steps where to look."""
    weights = recurrent.init_weights(
        2 * settings.embedding_size, settings.hidden_size, rng
    )
    for kind, log_odds in vocabulary.log_odds.items():
        weights[kind] = np.zeros((len(log_odds), settings.embedding_size), np.float32)
        weights[kind][:, 0] = log_odds / 4
    return ToxicityModel(settings, vocabulary, weights)


def _word_log_odds(vocabulary: Vocabulary, spellings: pa.Array) -> np.ndarray:
    """The log odds of each word's inputs, which stand in for the network until it has learned something."""
    features = vocabulary.features(spellings).items()
    return sum(
        inputs.embed(vocabulary.log_odds[kind][:, None], len(spellings) + 1)
        for kind, inputs in features
    )[:, 0]


def _build_windows(
    tokens: Tokens, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """The word ids of windows that cover every word, and the text of each.

    A text's last window is filled up with `PADDING`, which picks the spare last row from a table of word vectors.
    """
    width = settings.window_words
    stride = settings.stride_words
    lengths = np.bincount(tokens.owners)
    counts = (lengths > 0) + (np.maximum(lengths - width, 0) + stride - 1) // stride
    owners = np.repeat(np.arange(len(lengths)), counts)
    ends = np.cumsum(lengths)[owners]
    starts = (
        ends
        - lengths[owners]
        + stride * (np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners])
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(tokens.ids, (0, width)), width
    )[starts]
    windows[np.arange(width) >= (ends - starts)[:, None]] = PADDING
    return windows, owners
