"""Locate the members of a ZIP or ZIP64 file using range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class ArchiveError(ValueError):
    """Raised when a package is corrupt or its format does not support range reads."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(f"expected a ZIP record {self.signature!r}")
        return struct.unpack_from(self.fields, data, offset)


STORED, DEFLATED = 0, 8

# ZIP record signatures and struct layouts. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD = 1
_SEE_ZIP64_FIELD = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_CHUNK_BYTES = 1 << 20


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or unescaped URI, as written by Spark, to a filesystem and path."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if not 0 <= offset <= offset + length <= file.size():
        raise ArchiveError(f"{length} bytes at {offset} lie outside the package")
    return file.read_at(length, offset)


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``size`` is the compressed size."""

    name: str
    method: int
    crc: int
    size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data, which requires reading its local header."""
        fixed_size = _LOCAL_HEADER.size
        field_lengths = _LOCAL_HEADER.read(
            read_range(file, self.header_offset, fixed_size)
        )
        return self.header_offset + fixed_size + sum(field_lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's content in chunks, verifying the CRC after the last one."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(f"{self.name} uses compression method {self.method}")
        start, crc = self.data_offset(file), 0
        raw = (
            read_range(file, start + offset, min(_CHUNK_BYTES, self.size - offset))
            for offset in range(0, self.size, _CHUNK_BYTES)
        )
        for chunk in (
            raw if self.method == STORED else decompress_chunks(raw, -zlib.MAX_WBITS)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise ArchiveError(f"{self.name} does not match its checksum")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_LOCATOR.size
    length = min(file.size(), locator_size + eocd_size + _MAX_COMMENT)
    tail = read_range(file, file.size() - length, length)

    # The signature can also appear in the comment, so find the record whose comment ends at EOF.
    pos = len(tail)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        trailing_bytes = len(tail) - pos - eocd_size
        if trailing_bytes >= 0 and _EOCD.read(tail, pos)[-1] == trailing_bytes:
            break
    else:
        raise ArchiveError(
            "no end of central directory: not a ZIP file, or a truncated one"
        )

    disk_number, *directory, _ = _EOCD.read(tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        [offset] = _ZIP64_LOCATOR.read(tail, pos - locator_size)
        disk_number, *directory = _ZIP64_EOCD.read(
            read_range(file, offset, _ZIP64_EOCD.size)
        )
    if disk_number:
        raise ArchiveError("the package is split over several files")
    return tuple(directory)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed sizes and offsets, in order, with values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if header_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_SEE_ZIP64_FIELD) > len(zip64_values):
        raise ArchiveError("a directory entry lacks its ZIP64 field")
    return [
        zip64_values.pop(0) if value == _SEE_ZIP64_FIELD else value for value in values
    ]


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the file's central directory."""
    count, length, offset = _locate_central_directory(file)
    directory = read_range(file, offset, length)
    pos = 0
    for _ in range(count):
        flags, method, crc, size, uncompressed_size, *lengths, header_offset = (
            _CENTRAL_HEADER.read(directory, pos)
        )
        name_pos = pos + _CENTRAL_HEADER.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        yield ZipMember(
            name,
            method,
            crc,
            *_resolve_zip64_values((uncompressed_size, size, header_offset), extra)[1:],
        )
