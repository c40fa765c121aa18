"""Parse and serialize WARC records (ISO 28500) and CDXJ index lines."""

import gzip
import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from visitlens.llm.archives.zip_directory import ArchiveError

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_MIME = "warc/revisit"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class Record:
    """A WARC record with lowercase header names and a payload stripped of any HTTP headers."""

    headers: dict[str, str]
    payload: bytes

    @property
    def page_id(self) -> int | None:
        """The page ID set by the writer, or None if it is missing or not an integer."""
        value = self.headers.get(PAGE_ID_HEADER.lower(), "")
        return int(value) if value.removeprefix("-").isdecimal() else None


def format_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    record = _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])
    return gzip.compress(record, gzip_level, mtime=0)


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its start line, headers and body."""
    head, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *header_lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in header_lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body as is if a crawler already did so."""
    chunks, pos = [], 0
    try:
        while (
            size := int(
                body[pos : (end := body.index(b"\r\n", pos))].split(b";")[0], 16
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            pos = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)


def parse_record(data: bytes) -> Record:
    """Parse an optionally gzipped WARC record without decoding the payload's content encoding."""
    try:
        decompressed = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    except (OSError, EOFError, zlib.error) as error:
        raise ArchiveError(f"a record is damaged: {error}") from error
    version, headers, body = _parse_message(decompressed)
    length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ArchiveError("the index does not point at a whole WARC record")

    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_message(payload)
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            payload = _decode_chunked(payload)
    return Record(headers, payload)


def format_index_line(
    url: str | None, timestamp: str, fields: Mapping[str, object]
) -> bytes:
    """Format a CDXJ line with a SURT-style (reversed host) key so a site's pages sort together."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(
            reversed((parts.hostname or "").removeprefix("www.").split("."))
        )
        key = f"{host}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"
    except ValueError:
        key = url
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line, returning None for blank or metadata lines."""
    if not line.strip() or line.startswith((b"!", b"@")):
        return None
    try:
        return json.loads(line.split(b" ", 2)[2])
    except (IndexError, ValueError) as error:
        raise ArchiveError(f"not a CDXJ line: {line[:80]!r}") from error
