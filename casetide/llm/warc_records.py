"""Deterministic serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
DOUBLE_CRLF = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive's content does not match its headers or manifest."""


class Page(NamedTuple):
    """The key that identifies a page. ``digest`` is the hex SHA-1 of the payload."""

    url: str | None
    page_id: int | None
    digest: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded as printable ASCII to prevent header injection."""
        return quote(self.url or NO_URL, safe=string.punctuation)


@dataclass(frozen=True)
class RecordBuilder:
    """Builds each record as a separate gzip member. Identical input produces identical bytes."""

    date: str
    level: int

    def info(self, shard: int, part: int) -> bytes:
        fields = {"Content-Type": "application/warc-fields"}
        block = b"software: casetide\r\nformat: WARC File Format 1.1\r\n"
        return self._member("warcinfo", (shard, part), fields, block)

    def page(
        self, page: Page, payload: bytes, original: Page | None, occurrence: int = 0
    ) -> bytes:
        """Build a response record, or a revisit record (HTTP headers only) if ``original`` is set.

        ``occurrence`` is the number of earlier records for the same page, which keeps record ids
        unique. A revisit refers to the first record of its original.
        """
        record_key = (*page, occurrence) if occurrence else page
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        http_headers = _encode_headers("HTTP/1.1 200 OK", http_fields)
        fields = {
            "WARC-Target-URI": page.uri,
            "WARC-Payload-Digest": _format_digest(bytes.fromhex(page.digest)),
            "Page-ID": page.page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is None:
            return self._member("response", record_key, fields, http_headers + payload)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(original),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original.page_id,
        }
        return self._member("revisit", record_key, fields, http_headers)

    def _record_id(self, record_key: tuple) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii((self.date, *record_key)))}>"

    def _member(
        self, record_type: str, record_key: tuple, fields: Mapping, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(record_key),
            "WARC-Date": self.date,
            **fields,
            "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
            "Content-Length": len(block),
        }
        return zlib.compress(
            _encode_headers(VERSION, headers) + block + DOUBLE_CRLF,
            self.level,
            GZIP_WBITS,
        )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and digest-verified block of each record in an uncompressed stream."""
    while first_line := stream.readline():
        lines = [first_line]
        while (line := stream.readline()).strip():
            lines.append(line)
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {first_line[:20]!r}")
        headers = _fields(lines)
        block = stream.read(int(headers["Content-Length"]))
        digest = _format_digest(hashlib.sha1(block).digest())
        if (
            stream.read(len(DOUBLE_CRLF)) != DOUBLE_CRLF
            or digest != headers["WARC-Block-Digest"]
        ):
            raise CorruptArchiveError(
                f"The block of {headers['WARC-Record-ID']} is damaged"
            )
        yield headers, block


def parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    """Parse a response or revisit record as a page row. Only responses have a payload to verify."""
    http_headers, _, payload = block.partition(DOUBLE_CRLF)
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise CorruptArchiveError(
            f"The payload of {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(_fields(http_headers.splitlines())["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _encode_headers(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + DOUBLE_CRLF


def _fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines[1:])
