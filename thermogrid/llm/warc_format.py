"""Serialize and parse WARC 1.1 records for web pages. Each record is compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION, _END = b"WARC/1.1\r\n", b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;=~"
_GZIP_WBITS = 31


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header, or a URN built from the page id if the URL is missing."""
        return (
            quote(self.url, _URI_SAFE_CHARS)
            if self.url
            else f"urn:page:{'' if self.page_id is None else self.page_id}"
        )

    def record_id(self, payload_digest: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.uri} {payload_digest}')}>"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_compressed_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Build a gzipped response record, or a revisit record if the `original` page storing the payload is given.

    The output is deterministic: it depends only on the arguments, with no system time or randomness.
    """
    payload_digest = digest(payload)
    http_headers = _serialize_headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    block = b"HTTP/1.1 200 OK\r\n" + http_headers + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "Page-ID": page.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": payload_digest,
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(_VERSION + _serialize_headers(headers) + block + _END)
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records in a decompressed archive. Raises `ValueError` on a truncated record or digest mismatch."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"Expected a WARC record, found {version[:20]!r}.")
        headers = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(headers.get("Content-Length", 0)))
        http_headers, _, payload = block.partition(_END)
        is_response = headers.get("WARC-Type") == "response"
        is_block_valid = stream.read(len(_END)) == _END and digest(
            block
        ) == headers.get("WARC-Block-Digest")
        if not is_block_valid or (
            is_response and digest(payload) != headers["WARC-Payload-Digest"]
        ):
            raise ValueError(f"The record {headers.get('WARC-Record-ID')} is damaged.")
        yield {
            "page_id": _parse_optional_int(headers.get("Page-ID")),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
            "payload_bytes": int(
                _parse_headers(iter(http_headers.split(b"\r\n")[1:]))["Content-Length"]
            ),
            "payload_digest": headers["WARC-Payload-Digest"],
            "payload": payload if is_response else None,
        }


def _serialize_headers(headers: dict) -> bytes:
    return (
        "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        ).encode()
        + b"\r\n"
    )


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
