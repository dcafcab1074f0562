"""Word and character n-gram vocabulary for the toxicity model's embeddings.

Labels are per document and do not locate the toxic passage. With an embedding for every rare word, the model would
overfit by memorizing documents. The vocabulary is therefore limited to common words, for context, and to words and
n-grams significantly associated with toxic documents. Out-of-vocabulary words map to the zero vector.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.batches import Tokens, split_words

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
NGRAM_BYTE_LENGTHS = range(3, 8)
COUNTING_BUCKETS = 7

COMMON_DOCUMENTS = 200
MIN_LOG_LIKELIHOOD_RATIO = 10.0
MIN_LOG_ODDS = 2.5


class Features(NamedTuple):
    """Sparse word-to-embedding mapping: embedding row `rows[i]` contributes to `words[i]` with weight `weights[i]`."""

    words: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def embed(self, table: np.ndarray, word_count: int) -> np.ndarray:
        vectors = np.zeros((word_count, table.shape[1]), table.dtype)
        np.add.at(vectors, self.words, table[self.rows] * self.weights[:, None])
        return vectors

    def gradient(self, table: np.ndarray, d_vectors: np.ndarray) -> np.ndarray:
        d_table = np.zeros_like(table)
        np.add.at(d_table, self.rows, d_vectors[self.words] * self.weights[:, None])
        return d_table


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary `entries` and their toxicity `log_odds`, keyed by feature kind ("words" or "characters")."""

    entries: dict[str, pa.Array]
    log_odds: dict[str, np.ndarray]

    @classmethod
    def fit(cls, tokens: Tokens, labels: np.ndarray, max_size: int) -> Vocabulary:
        """Select up to `max_size` entries of each feature kind. Words are counted by document frequency."""
        word_count = len(tokens.spellings)
        text_indices, doc_word_ids = np.divmod(
            np.unique(tokens.owners * word_count + tokens.ids), word_count
        )
        totals = np.bincount(doc_word_ids)
        toxic_counts = np.bincount(doc_word_ids, labels[text_indices])
        base_rate = (toxic_counts.sum() + 1) / (totals.sum() + 2)

        word_log_odds = _significant_log_odds(toxic_counts, totals, base_rate)
        top_word_ids = _select_top_entries(
            word_log_odds,
            totals,
            (word_log_odds > 0) | (totals >= COMMON_DOCUMENTS),
            max_size,
        )
        significant_ngrams = []
        for word_ids, codes in _bucket_ngrams(_iter_character_ngrams(tokens.spellings)):
            ngrams, ngram_ids = np.unique(codes, return_inverse=True)
            ngram_totals = np.bincount(ngram_ids, totals[word_ids])
            log_odds = _significant_log_odds(
                np.bincount(ngram_ids, toxic_counts[word_ids]), ngram_totals, base_rate
            )
            significant_ngrams.append(
                (
                    ngrams[log_odds > 0],
                    log_odds[log_odds > 0],
                    ngram_totals[log_odds > 0],
                )
            )
        ngrams, ngram_log_odds, ngram_totals = map(
            np.concatenate, zip(*significant_ngrams)
        )
        top_ngram_ids = _select_top_entries(
            ngram_log_odds, ngram_totals, ngram_log_odds > 0, max_size
        )
        return cls(
            {
                "words": tokens.spellings.take(top_word_ids),
                "characters": pa.array(ngrams[top_ngram_ids]),
            },
            {
                "words": word_log_odds[top_word_ids],
                "characters": ngram_log_odds[top_ngram_ids],
            },
        )

    def features(self, words: pa.Array) -> dict[str, Features]:
        """Return the word and character n-gram features for the given words."""
        word_ids, word_rows = self._look_up("words", np.arange(len(words)), words)
        matches = [
            self._look_up("characters", ngram_word_ids, codes)
            for ngram_word_ids, codes in _iter_character_ngrams(words)
        ]
        ngram_word_ids, ngram_rows = map(np.concatenate, zip(*matches))
        ngram_weights = (
            np.bincount(ngram_word_ids)[ngram_word_ids].astype(np.float32) ** -0.5
        )
        return {
            "words": Features(word_ids, word_rows, np.ones(len(word_ids), np.float32)),
            "characters": Features(ngram_word_ids, ngram_rows, ngram_weights),
        }

    def _look_up(
        self, kind: str, word_ids: np.ndarray, values: pa.Array | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = pc.index_in(values, self.entries[kind])
        return (
            word_ids[rows.is_valid().to_numpy(zero_copy_only=False)],
            rows.drop_null().to_numpy(),
        )


def split_normalized_words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
    tokens = split_words(texts)
    normalized = (
        pc.utf8_trim(pc.utf8_lower(tokens.spellings), PUNCTUATION)
        .cast(pa.string())
        .dictionary_encode()
    )
    return Tokens(
        normalized.dictionary, normalized.indices.to_numpy()[tokens.ids], tokens.owners
    )


def _iter_character_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, codes) for each n-gram length over the space-padded words. A code packs an n-gram's UTF-8 bytes."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    word_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.binary_length(padded).to_numpy()
    )
    utf8 = np.frombuffer(padded.buffers()[2] or b"", np.uint8, len(word_ids))
    codes = utf8.astype(np.int64)
    for length in range(2, NGRAM_BYTE_LENGTHS.stop):
        codes = codes[:-1]
        codes <<= 8
        codes |= utf8[length - 1 :]
        if length in NGRAM_BYTE_LENGTHS:
            is_within_word = word_ids[: len(codes)] == word_ids[length - 1 :]
            yield word_ids[: len(codes)][is_within_word], codes[is_within_word]


def _bucket_ngrams(
    ngrams: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition n-grams into buckets by code, so each bucket can be counted separately to reduce peak memory."""
    for word_ids, codes in ngrams:
        buckets = codes.astype(np.uint8) % COUNTING_BUCKETS
        for bucket in range(COUNTING_BUCKETS):
            yield word_ids[buckets == bucket], codes[buckets == bucket]


def _significant_log_odds(
    toxic_counts: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each entry's toxicity log odds, or 0 if the association is weak or not statistically significant."""
    clean_counts = totals - toxic_counts
    log_odds = np.log(
        (toxic_counts / base_rate + 1) / (clean_counts / (1 - base_rate) + 1)
    )
    class_counts = (
        (toxic_counts, totals * base_rate),
        (clean_counts, totals * (1 - base_rate)),
    )
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in class_counts
    )
    return np.where(
        (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO) & (log_odds >= MIN_LOG_ODDS),
        log_odds,
        0,
    )


def _select_top_entries(
    log_odds: np.ndarray, totals: np.ndarray, is_eligible: np.ndarray, max_size: int
) -> np.ndarray:
    candidate_ids = np.flatnonzero(is_eligible)
    return candidate_ids[
        np.lexsort((-totals[candidate_ids], -log_odds[candidate_ids]))
    ][:max_size]
