"""Build and parse WARC 1.1 records. Each record is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Mapping
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_COMPRESSION_LEVEL = 4


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tierscope\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record without it if ``refers_to`` is set.

    Both types include the HTTP headers for the full payload. Whitespace and control characters in the URL
    are percent-encoded so they cannot terminate the header line.
    """
    digest = page["payload_digest"]
    original_id = page["refers_to"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(f"{page['page_id']}/{digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(f"{original_id}/{digest}")
        headers["WARC-Refers-To-Page-ID"] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _build_gzip_member(
        headers,
        _encode_header("HTTP/1.1 200 OK", http_headers)
        + (page["payload"] if original_id is None else b""),
    )


def parse_page_record(member: bytes) -> dict:
    """Parse a ``build_page_record`` record into its page fields, raising if corrupt. A revisit's payload is None."""
    headers, body = _split_header(gzip.decompress(member))
    http_headers, payload = _split_header(body[: int(headers["Content-Length"])])
    digest = base64.b32decode(
        headers["WARC-Payload-Digest"].removeprefix("sha1:")
    ).hex()
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("WARC-Page-ID")
    original_id = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers.get("WARC-Target-URI"),
        "record_type": headers["WARC-Type"],
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": original_id and int(original_id),
        "payload": payload if is_response else None,
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_gzip_member(headers: Mapping, block: bytes) -> bytes:
    record = (
        _encode_header("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _encode_header(start_line: str, headers: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
