"""Row hashes: MD5 digests formatted as UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, md5, overlay

from starload.functions.columns import as_text


def key_hash(*values: Column | str) -> Column:
    """Hash the values concatenated without a delimiter. Returns null if any value is null.

    This is the hash stored on landed rows. ('a', 'bc') and ('ab', 'c') collide, so use `change_hash` for change
    detection instead.
    """
    return _uuid_md5(concat(*map(as_text, values)))


def change_hash(*values: Column | str) -> Column:
    """Return a null-safe change detection hash that preserves field boundaries. The result is never null.

    Each value is encoded as <length>:<text>, and a null is encoded as N.
    """
    texts = map(as_text, values)
    encoded = (
        coalesce(concat(as_text(length(text)), lit(":"), text), lit("N"))
        for text in texts
    )
    return _uuid_md5(concat(*encoded))


def _uuid_md5(text: Column) -> Column:
    digest = md5(text)
    # Insert hyphens from right to left so the remaining positions do not shift.
    for position in (21, 17, 13, 9):
        digest = overlay(digest, lit("-"), position, 0)
    return digest
