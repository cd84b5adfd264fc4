"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_READ_BYTES = 8192
_PAGE_URN_PATTERN = re.compile(r"<urn:page:(-?\d+)>")


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no payload, only the size and SHA-1 of the original payload."""

    record_type: str
    page_id: int | None
    refers_to: int | None
    url: str | None
    date: str
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def build_compressed_record(
    page: dict, payload: bytes, original: dict | None, level: int
) -> bytes:
    """Build a gzipped response record for ``page`` (``id``, ``url``, ``date``), or a revisit of ``original`` if set."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _format_record_id(page),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip_member(warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, level)


def gzip_member(content: bytes, level: int) -> bytes:
    return zlib.compress(content, level, _GZIP_FORMAT)


def read_records(archive: bytes | memoryview) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield ``(offset, length, record)`` for each response and revisit in a plain or gzipped archive.

    The offset and length give the byte range needed to fetch the record.
    Raises ``ValueError`` if the archive is corrupt.
    """
    if bytes(archive[:2]) != _GZIP_MAGIC:
        yield from _iter_records(bytes(archive))
        return
    for offset, length, content in _iter_gzip_members(memoryview(archive)):
        for _, _, record in _iter_records(content):
            yield offset, length, record


def _format_record_id(page: dict) -> str:
    return f"<urn:page:{'unknown' if page['id'] is None else page['id']}>"


def _format_target_uri(page: dict) -> str:
    return re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), page["url"] or "")


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    position = 0
    while position < len(archive):
        start = position
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = []
        while not decompressor.eof:
            chunk = archive[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"the gzip member at byte {start} is cut short")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"the gzip member at byte {start} is damaged"
                ) from error
            position += len(chunk) - len(decompressor.unused_data)
        yield start, position - start, b"".join(parts)


def _iter_records(content: bytes) -> Iterator[tuple[int, int, WarcRecord]]:
    start = 0
    while start < len(content):
        block_start = content.find(_BLANK_LINE, start) + len(_BLANK_LINE)
        fields = _parse_headers(content[start:block_start])
        end = block_start + int(fields.get("content-length", 0))
        if not (
            content.startswith(b"WARC/", start)
            and end > start
            and content.startswith(_BLANK_LINE, end)
        ):
            raise ValueError("a record is damaged or cut short")
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield start, end + len(_BLANK_LINE) - start, _parse_record(
                fields, content[block_start:end]
            )
        start = end + len(_BLANK_LINE)


def _parse_record(fields: dict[str, str], block: bytes) -> WarcRecord:
    http_header, _, payload = (
        block.partition(_BLANK_LINE)
        if block.startswith(b"HTTP/")
        else (b"", b"", block)
    )
    if fields["warc-type"] == RESPONSE:
        payload_info = hashlib.sha1(payload).hexdigest(), len(payload), payload
    else:
        size = _parse_headers(http_header).get("content-length", "")
        payload_info = (
            _digest_to_hex(fields.get("warc-payload-digest", "")),
            int(size) if size.isdecimal() else None,
            None,
        )
    id_matches = (
        _PAGE_URN_PATTERN.fullmatch(fields.get(name, ""))
        for name in ("warc-record-id", "warc-refers-to")
    )
    url = fields.get("warc-target-uri") or None
    date = fields.get("warc-date", "")
    return WarcRecord(
        fields["warc-type"],
        *(match and int(match[1]) for match in id_matches),
        url,
        date,
        *payload_info,
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _digest_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, digest = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex() if len(digest) == 32 else digest
    )
