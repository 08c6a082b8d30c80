"""Locate the members of a ZIP or ZIP64 file with a few range reads, following PKWARE's APPNOTE specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents range reads."""


class ZipMember(NamedTuple):
    """A file inside a ZIP archive. `size` is its compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


class _RecordLayout(NamedTuple):
    """The signature of a ZIP record type and the `struct` format that unpacks the fields this module needs."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.fields, data, offset)


_END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<4xH6xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<16xI20xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    while pos < len(directory):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _DIRECTORY_ENTRY.read(directory, pos)
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset),
            directory[extra_pos : extra_pos + extra_size],
        )
        members.append(ZipMember(name, method, header_offset, compressed_size))
        pos = extra_pos + extra_size + comment_size
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset using its local header, which can differ in length from its directory entry."""
    header = read_range(file, member.header_offset, _LOCAL_HEADER.size)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.read(header))


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Iterate over a member's uncompressed content in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} uses compression method {member.method}")
    start = read_data_offset(file, member)
    chunks = (
        read_range(file, start + pos, min(_CHUNK_BYTES, member.size - pos))
        for pos in range(0, member.size, _CHUNK_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`, raising `ArchiveError` if the range is out of bounds."""
    if offset < 0 or offset + size > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + size} lie outside the file")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's (size, offset), using the end record whose comment extends to EOF."""
    signature = _END_OF_DIRECTORY.signature
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(
        file.size(), locator_size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = tail.rfind(
        signature, 0, max(0, len(tail) - _END_OF_DIRECTORY.size + len(signature))
    )
    while pos >= 0 and pos + _END_OF_DIRECTORY.size + _END_OF_DIRECTORY.read(tail, pos)[
        -1
    ] != len(tail):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ArchiveError("no end of central directory: not a ZIP file, or cut short")
    disk_number, size, offset, _ = _END_OF_DIRECTORY.read(tail, pos)
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        (record_offset,) = _ZIP64_LOCATOR.read(tail, pos - locator_size)
        disk_number, size, offset = _ZIP64_END_OF_DIRECTORY.read(
            read_range(file, record_offset, _ZIP64_END_OF_DIRECTORY.size)
        )
    if disk_number:
        raise ArchiveError("the archive spans several disks")
    return size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next 64-bit value from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA and pos + 4 + size <= len(extra):
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ArchiveError("a directory entry lacks its ZIP64 sizes")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
