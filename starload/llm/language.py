"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams of lengths 1 to p that two texts
share, normalised to 1 for identical texts. A Nystroem approximation restricts the solution to a few landmark texts, and
a one-vs-rest regression is fitted per language.

Presence features saturate on long texts, where a quoted sentence would weigh as much as the rest. Texts are therefore
scored in segments, and the segment scores are weighted by letter count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starload.llm.batches import map_texts
from starload.llm.training import SampleLimits

UNDETERMINED = "und"
SEGMENTS_PER_BATCH = 32
MIN_EXAMPLE_LENGTH = 8
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageSettings:
    """Kernel and regression hyperparameters. The model is fitted on `examples` excerpts of the sampled documents.

    N-grams are hashed into 2 ** `hash_bits` buckets, which should be several times the n-gram count of one segment.
    """

    examples: int = 12_000
    landmarks: int = 512
    longest_gram: int = 4
    hash_bits: int = 15
    piece_characters: int = 2_048
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` is the landmark spectra times their dual coefficients, one column per language.

    Precomputing this product gives the same scores as computing a kernel row per text, at a fraction of the cost.
    """

    settings: LanguageSettings
    languages: tuple[str, ...]
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `language` and a `score` from 0 to 1, based solely on the full text.

        Null texts and texts without letters get "und" with score 0. Ties go to the language that sorts first. As a
        column expression, it works on any DataFrame, including one that is empty or has duplicate rows.
        """
        return map_texts(
            self.identify_texts, text, "struct<language: string, score: double>"
        )

    def identify_texts(self, texts: pa.Array) -> pa.StructArray:
        weighted_scores = np.zeros((len(texts), len(self.languages)))
        letter_counts = np.zeros(len(texts))
        for batch in batched(
            _split_segments(texts.to_pylist(), self.settings.piece_characters),
            SEGMENTS_PER_BATCH,
        ):
            text_indices, segments = map(list, zip(*batch))
            presence, norms, segment_letter_counts = _compute_spectra(
                segments, self.settings
            )
            np.add.at(
                weighted_scores,
                text_indices,
                presence @ self.weights * (segment_letter_counts / norms)[:, None],
            )
            np.add.at(letter_counts, text_indices, segment_letter_counts)
        predictions = np.where(
            letter_counts > 0,
            np.array(self.languages, object)[weighted_scores.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.clip(
            weighted_scores.max(axis=1) / np.maximum(letter_counts, 1), 0, 1
        )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    *,
    sample: SampleLimits = SampleLimits(rows=4_000, text_bytes=16 << 20),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a `sample` of the documents, balanced across languages.

    Rows with a null label or no letters are skipped, and duplicate examples count once. Other columns are
    ignored. With no examples, as with an empty table, the model predicts "und" for every text.
    """
    labelled = docs.select(
        col(label_column).cast("string").alias("label"), col(text_column).alias("text")
    )
    sampled = sample.collect(
        sample.draw(labelled.filter(col("text").rlike(r"\p{L}")), by="text")
    )
    return train(sampled["text"].to_pylist(), sampled["label"].to_pylist(), settings)


def train(
    texts: Sequence[str], labels: Sequence[str], settings: LanguageSettings
) -> LanguageModel:
    """Solve (K^T K + ridge * L) a = K^T Y, where K is the example-landmark kernel and L is the landmark kernel."""
    if not texts:
        return LanguageModel(
            settings,
            (UNDETERMINED,),
            np.zeros((1 << settings.hash_bits, 1), np.float32),
        )
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    examples, example_classes = _sample_excerpts(texts, classes, settings)
    landmarks = compute_normalized_spectra(examples[: settings.landmarks], settings)
    blocks = [
        compute_normalized_spectra(batch, settings) @ landmarks.T
        for batch in batched(examples, 8 * SEGMENTS_PER_BATCH)
    ]
    kernel = np.vstack(blocks, dtype=np.float64)
    normal_matrix = kernel.T @ kernel + settings.ridge * kernel[: len(landmarks)]
    coefficients = np.linalg.lstsq(
        normal_matrix, kernel.T @ np.eye(len(languages))[example_classes], rcond=1e-10
    )[0]
    return LanguageModel(
        settings, tuple(languages), landmarks.T @ coefficients.astype(np.float32)
    )


def compute_normalized_spectra(
    segments: Sequence[str], settings: LanguageSettings
) -> np.ndarray:
    """Return one unit-norm feature row per segment. The dot product of two rows is their kernel value."""
    presence, norms, _ = _compute_spectra(segments, settings)
    return np.divide(presence, norms[:, None], out=presence)


def _compute_spectra(
    segments: Sequence[str], settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's binary n-gram presence vector, its L2 norm, and the segment's letter count.

    Case is ignored, and non-letter ASCII characters are treated as spaces.
    """
    padding = " " * (settings.longest_gram - 1)
    padded = [padding + segment.lower() for segment in segments]
    lengths = np.fromiter(map(len, padded), np.int64)
    code_points = np.frombuffer(
        ("".join(padded) + padding).encode("utf-32-le"), np.uint32
    )
    is_letter = np.char.isalpha(code_points.view("U1"))
    code_points = np.where(
        is_letter | (code_points > 127), code_points, np.uint32(ord(" "))
    )

    presence = np.zeros((len(segments), 1 << settings.hash_bits), np.float32)
    row_starts = np.repeat(np.arange(len(segments)) << settings.hash_bits, lengths)
    hashes = np.zeros(len(row_starts), np.uint32)
    for offset in range(settings.longest_gram):
        hashes = (hashes + code_points[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        presence.ravel()[row_starts + (hashes >> (32 - settings.hash_bits))] = 1
    letter_counts = np.add.reduceat(
        is_letter, np.cumsum(lengths) - lengths, dtype=np.int64
    )
    return presence, np.sqrt(presence.sum(axis=1)), letter_counts


def _split_segments(texts: Sequence[str], max_length: int) -> Iterator[tuple[int, str]]:
    """Split each text into segments of roughly equal length, yielding (text index, segment)."""
    for text_index, text in enumerate(texts):
        num_segments = -(-len(text) // max_length)
        for i in range(num_segments):
            yield text_index, text[
                i * len(text) // num_segments : (i + 1) * len(text) // num_segments
            ]


def _sample_excerpts(
    texts: Sequence[str], classes: np.ndarray, settings: LanguageSettings
) -> tuple[list[str], np.ndarray]:
    """Sample word- to segment-length excerpts, round-robin by language so the first ones make balanced landmarks."""
    rng = np.random.default_rng(settings.seed)
    indices_by_class = [
        np.flatnonzero(classes == class_index)
        for class_index in range(classes.max() + 1)
    ]
    excerpt_classes = np.arange(min(settings.examples, 16 * len(texts))) % len(
        indices_by_class
    )
    lengths = np.geomspace(
        MIN_EXAMPLE_LENGTH, settings.piece_characters, len(excerpt_classes)
    ).astype(int)
    excerpts = []
    for excerpt_class, length in zip(excerpt_classes, rng.permutation(lengths)):
        text = texts[rng.choice(indices_by_class[excerpt_class])]
        start = rng.integers(max(1, len(text) - length + 1))
        excerpts.append(text[start : start + length])
    return excerpts, excerpt_classes
