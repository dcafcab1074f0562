"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16
COMPRESSION_LEVEL = 1


def encode_record(page: Mapping[str, Any], captured_at: str) -> bytes:
    """Serialize a page as a gzip-compressed WARC record.

    `page` must contain page_id, url, payload, payload_digest and record_type. A revisit also requires refers_to and
    refers_to_url.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    block += BLANK_LINE
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["payload_digest"]
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == RESPONSE:
        block += page["payload"]
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["payload_digest"]
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": captured_at,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_WBITS
    )


def decode_record(gzip_member: bytes | memoryview) -> dict[str, Any]:
    """Parse a compressed WARC record into page_id, record_type, payload_digest, refers_to and payload.

    The payload is None for a revisit. Raises if the record is corrupt.
    """
    header, _, body = zlib.decompress(gzip_member, GZIP_WBITS).partition(BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == RESPONSE:
        payload = body[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": payload,
    }


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode a URL so that it cannot inject a line break into the header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
