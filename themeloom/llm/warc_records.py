"""Serialize and parse WARC 1.1 (ISO 28500) records containing HTTP responses."""

import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for revisits whose payload is stored in another record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A parsed response or revisit record. A revisit has no payload, so its digest comes from its header."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    date: str | None
    refers_to_id: str | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def format_record(capture: dict, original: dict | None) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if ``original`` is given."""
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['payload_bytes']}"
    block = http_head.encode() + _BLANK_LINE + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _derive_record_id(capture, capture["payload_digest"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}",
        "X-Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(original, capture["payload_digest"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(archive: bytes) -> Iterator[Record]:
    """Yield the responses and revisits in a plain or gzipped archive. Raises ``ValueError`` if it is corrupt."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while fields := _read_header_fields(stream):
        content_length = int(fields.get("content-length", ""))
        block = stream.read(content_length)
        if len(block) != content_length or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"the record {fields.get('warc-record-id')} does not have the length that it declares"
            )
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _build_record(fields, block)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read the next record's header into a dict keyed by lowercase field name. Returns an empty dict at EOF."""
    version = stream.readline()
    if version and not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:20]!r}")
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    digest = (
        declared_digest
        if algorithm == "sha256" and len(declared_digest) == 64
        else None
    )
    payload = None
    if fields["warc-type"] == RESPONSE:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        declared_digest = digest
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} does not have the digest that it declares"
            )
    return Record(
        record_id=fields.get("warc-record-id"),
        record_type=fields["warc-type"],
        page_id=int(fields["x-page-id"]) if "x-page-id" in fields else None,
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        refers_to_id=fields.get("warc-refers-to"),
        payload_digest=digest,
        payload_bytes=None if payload is None else len(payload),
        payload=payload,
    )


def _derive_record_id(capture: dict, digest: str) -> str:
    """Derive a deterministic record ID, so a revisit can reference a response written by another task."""
    name = f"{capture['page_id']} {capture['date']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL so that embedded line breaks cannot terminate the header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"
