"""Detect credentials using regex patterns and tokenizer compression ratio.

A BPE vocabulary is trained on ordinary text, so it averages three to five characters per token on words and names,
but fewer than two on random strings. Digests and identifiers also compress poorly without being secrets, so their
known formats are allowlisted before the ratio check.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from starload.llm.batches import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ENCODE_CHUNK_SIZE = 256
MAX_CHARS_PER_TOKEN = 1.9

# Maps each secret kind with a known format to (pattern, minimum length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
PREFILTER_PATTERN = rf"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{{16}}|{CANDIDATE_PATTERN}"""

# Formats exempt from the compression ratio check. The first pattern matches MD5 and SHA-family hex digests.
IDENTIFIER_PART_PATTERN = r"(?:[A-Z]?[a-z]++|[A-Z]++)?[0-9]*+"
ALLOWLIST_PATTERNS = (
    r"(?:0x)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})",
    r"(?:md5|sha1|sha256|sha384|sha512)-.*",  # subresource integrity
    r"[A-Z2-7]{32}",  # base32-encoded SHA-1
    r"(?:[a-z/_-]*[/_-])?[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUID
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",  # ULID
    rf"{IDENTIFIER_PART_PATTERN}(?:[+/_-]++{IDENTIFIER_PART_PATTERN})*+",  # words, numbers, snake case, paths
    r"[a-z]*+(?:[A-Z][a-z]{2,}+)++[0-9]*+",  # camel case
)

Span = tuple[str, int, int]
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_secret_spans(
    text: Column | str,
    vocabulary: str | None = None,
    max_ratio: float = MAX_CHARS_PER_TOKEN,
    whole_matches: bool = False,
) -> Column:
    """Return detected secrets as an array of (kind, start, end), using code point offsets with an exclusive end.

    Spans are sorted by start, then by `SECRET_KINDS` order. A candidate with at most `max_ratio` characters per token
    gets kind "random", unless it overlaps a pattern match. `vocabulary` is the path to a tiktoken rank file and defaults
    to `DEFAULT_VOCABULARY` under $TOKENIZER_DIR. It is loaded on the driver and shipped to the executors.

    For an assignment, the span covers only the value. With `whole_matches`, it starts at the key name instead.

    Null or empty texts have no spans, and long texts are not truncated. The result is a column expression, so it also
    works on empty DataFrames and duplicate rows.
    """
    encoding = _load_encoding(vocabulary)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, encoding, max_ratio, whole_matches), SPANS_TYPE)

    return map_texts(
        scan_batch, text, "array<struct<kind: string, start: int, end: int>>"
    )


def redact_secrets(
    text: Column | str,
    vocabulary: str | None = None,
    max_ratio: float = MAX_CHARS_PER_TOKEN,
    marker: str = "[SECRET]",
) -> Column:
    """Replace each span from `find_secret_spans` with `marker`, merging overlapping spans. Nulls are preserved."""
    encoding = _load_encoding(vocabulary)

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), _scan(texts, encoding, max_ratio))
        return pa.array(
            [
                marker.join(_iter_text_outside_spans(raw_text, spans))
                for raw_text, spans in texts_with_spans
            ],
            texts.type,
        )

    return when(isnotnull(text), map_texts(redact_batch, text, "string"))


def _load_encoding(vocabulary: str | None) -> tiktoken.Encoding:
    lines = (
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _scan(
    texts: pa.Array,
    encoding: tiktoken.Encoding,
    max_ratio: float,
    whole_matches: bool = False,
) -> list[list[Span]]:
    """Return the secret spans of each text. A linear-time prefilter lets most texts skip the slower patterns."""
    candidate_texts = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    )
    return [
        _find_spans(text, encoding, max_ratio, whole_matches)
        for text in candidate_texts.to_pylist()
    ]


def _iter_text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]


def _find_spans(
    text: str, encoding: tiktoken.Encoding, max_ratio: float, whole_matches: bool
) -> list[Span]:
    spans, match_mask = [], bytearray(len(text))
    for kind, match in _iter_pattern_matches(text):
        start, end = match.span(match.lastindex)
        spans.append((kind, match.start() if whole_matches else start, end))
        match_mask[start:end] = b"\1" * (end - start)
    for match in re.finditer(CANDIDATE_PATTERN, text):
        is_excluded = any(match_mask[match.start() : match.end()]) or any(
            re.fullmatch(pattern, match[0]) for pattern in ALLOWLIST_PATTERNS
        )
        if not is_excluded and _characters_per_token(match[0], encoding) <= max_ratio:
            spans.append((RANDOM_KIND, *match.span()))
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


def _characters_per_token(candidate: str, encoding: tiktoken.Encoding) -> float:
    """Return the mean characters per token, encoding in chunks because BPE merging is quadratic on long letter runs."""
    chunks = (
        candidate[start : start + ENCODE_CHUNK_SIZE]
        for start in range(0, len(candidate), ENCODE_CHUNK_SIZE)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )
