"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Used when the URL is missing, because every record requires a target URI.
_PLACEHOLDER_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def format_record(record: Mapping) -> bytes:
    """Serialize a record with new WARC headers. Revisits keep HTTP headers but omit the payload."""
    block = record["http_head"]
    digest = record["payload_digest"]
    if block is None:
        block = _HTTP_HEADER_TEMPLATE % record["payload_bytes"]
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": _escape_url(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": digest and _format_sha1_digest(bytes.fromhex(digest)),
    }
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = _REVISIT_PROFILE
        if original := record["original"]:
            headers["WARC-Refers-To"] = original["record_id"]
            headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
            headers["WARC-Refers-To-Date"] = original["date"]
    else:
        block += record["payload"]
    headers["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_records(archive: bytes) -> Iterator[dict]:
    """Yield the responses and revisits of a plain or gzipped archive. Raises on corrupt input."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers = _read_headers(stream)
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the last record is cut off")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            headers[name] += line
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value
    return {name: value.strip(" \t") for name, value in headers.items()}


def _parse_record(headers: Mapping[str, str], block: bytes) -> dict:
    head_end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    head_length = head_end.end() if head_end else 0
    is_response = headers["warc-type"] == "response"
    payload = block[head_length:] if is_response else None
    digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    url = headers.get("warc-target-uri")
    page_id = headers.get("warc-page-id")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "date": headers.get("warc-date"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "payload_digest": hashlib.sha1(payload).hexdigest() if is_response else digest,
        "payload_bytes": len(payload) if is_response else None,
        "http_head": block[:head_length],
        "payload": payload,
    }


def _escape_url(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL stays on one header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
