"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "refers_to_record": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


def format_record(row: dict, date: str) -> bytes:
    """Serialize a page as a response record or, if it has an ``original``, as a revisit with only HTTP headers."""
    original = row["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if original else row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(row["url"]),
        "WARC-Payload-Digest": _format_sha1_digest(
            bytes.fromhex(row["payload_digest"])
        ),
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's responses and revisits as ``RECORD_SCHEMA`` rows. Raise ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version[:20]!r}.")
        fields = _read_headers(stream)
        block = stream.read(int(fields.get("content-length", "0")))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not end where its length says."
            )
        if _sha1_hex(fields.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not match its digest."
            )
        if fields.get("warc-type") in ("response", "revisit"):
            yield _as_row(fields, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _as_row(fields: dict[str, str], block: bytes) -> dict:
    url = fields.get("warc-target-uri")
    page_id = fields.get("page-id")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": None if page_id is None else int(page_id),
        "url": None if url == _UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        return row | {"payload_digest": _sha1_hex(fields.get("warc-payload-digest"))}
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _format_target_uri(url: str | None) -> str:
    return _UNKNOWN_URL if url is None else quote(url, safe=_URL_PUNCTUATION)


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _sha1_hex(digest_header: str | None) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest header to lowercase hex. Return None for other algorithms."""
    algorithm, _, value = (digest_header or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
