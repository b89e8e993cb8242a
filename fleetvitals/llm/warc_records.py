"""Serialize and parse WARC 1.1 response and revisit records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_WARC_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_LEVEL = 4


def build_compressed_record(page: dict, date: str) -> bytes:
    """Build a page's gzipped record: a revisit if ``original`` is set, otherwise a response containing ``payload``."""
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _derive_record_id(
            date, page["sha256"], page["row"] if original else None
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "WARC-Block-Digest": _compute_digest(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _derive_record_id(date, page["sha256"], None),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers(_WARC_VERSION, fields) + block + _DOUBLE_CRLF,
        _GZIP_LEVEL,
        mtime=0,
    )


def parse_record(gzip_member: bytes) -> dict:
    """Parse a record into a ``RECORD_SCHEMA`` row, validating its length and digests. Revisits have a null ``payload``."""
    version, fields, body = _parse_message(gzip.decompress(gzip_member))
    block = body[: int(fields["Content-Length"])]
    if (
        version != _WARC_VERSION
        or body[len(block) :] != _DOUBLE_CRLF
        or _compute_digest(block) != fields["WARC-Block-Digest"]
    ):
        raise ValueError(f"Record {fields['WARC-Record-ID']} is damaged.")
    _, http_headers, payload = _parse_message(block)
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"]
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _compute_digest(payload)) != (size, digest):
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} does not hold the payload that it declares."
        )
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    start_line, *lines = header.decode().split("\r\n")
    return start_line, dict(line.split(": ", 1) for line in lines), body


def _derive_record_id(date: str, payload_hash: str, revisit_id: int | None) -> str:
    """Return a deterministic record ID, so that a revisit can reference its response without looking it up."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{payload_hash}/{revisit_id}').urn}>"
    )


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
