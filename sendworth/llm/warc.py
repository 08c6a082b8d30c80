"""Encode and decode individual WARC 1.1 records (ISO 28500), and format their CDXJ index lines."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from typing import Any
from urllib.parse import quote

from sendworth.llm.zip_directory import ArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages with no known URL, since every record requires a target URI.
NO_URL = "about:unknown"

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_page(page: dict[str, Any], date: str) -> tuple[bytes, dict[str, str]]:
    """Return a page's WARC record as a single gzip member, along with the fields for its index line.

    `page` has `page_id`, `url`, `payload` and, for a revisit, the `page_id` and `url` of its `original`.
    """
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(page["payload"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    compressor = zlib.compressobj(1, wbits=GZIP_WBITS)
    record = (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )
    mime = "warc/revisit" if original else "text/html"
    return record, {
        "url": headers["WARC-Target-URI"],
        "mime": mime,
        "status": "200",
        "digest": f"sha1:{digest}",
    }


def format_index_line(fields: dict[str, Any], date: str) -> str:
    """Format a CDXJ line: a sortable URL key, a 14-digit timestamp and the fields as JSON."""
    url_key = fields["url"].lower() or "-"
    if url_match := _HOST_AND_PATH.match(url_key):
        url_key = f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
    return f"{url_key} {''.join(filter(str.isdigit, date))} {json.dumps(fields)}\n"


def decode_record(raw: bytes) -> dict[str, Any]:
    """Decode a plain or gzipped record into column values, validating a response payload against its SHA-1 digest.

    A revisit has no payload; its size and digest come from its headers and describe the original payload.
    """
    try:
        record = (
            zlib.decompress(raw, GZIP_WBITS) if raw.startswith(b"\x1f\x8b") else raw
        )
    except zlib.error as error:
        raise ArchiveError(f"a record cannot be decompressed: {error}") from error
    warc_header, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    size = _number(headers.get("content-length"))
    if not warc_header.startswith(b"WARC/") or size is None or len(body) < size:
        raise ArchiveError("the index points at no whole WARC record")
    http_header, payload = b"", body[:size]
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _number(_parse_headers(http_header).get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ArchiveError(
                f"the payload of {headers.get('warc-record-id')} does not match its digest"
            )
    url = headers.get("warc-target-uri")
    return {
        "page_id": _number(headers.get("warc-page-id")),
        "url": None if url == NO_URL else url,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": _number(headers.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    fields = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _number(value: str | None) -> int | None:
    return (
        int(value)
        if value and value.isascii() and value.removeprefix("-").isdigit()
        else None
    )


def _format_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def _make_record_id(page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {digest} {_format_target_uri(page['url'])}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
