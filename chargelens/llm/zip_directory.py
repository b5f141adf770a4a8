"""Read ZIP members in place using range reads (PKWARE APPNOTE 6.3, sections 4.3 and 4.5.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a package or record is truncated, malformed, or uses a feature that prevents reading it in place."""


@dataclass(frozen=True)
class _RecordLayout:
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def read(self, data: bytes, offset: int) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise CorruptArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct layouts. Fields not needed here are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4x H 4x H II H")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x 4x Q 4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<4x 12x I 12x QQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4x 4x HH 8x II HHH 8x I")
_LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<4x 22x HH")


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive, with its compressed size and local header offset."""

    name: str
    method: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory. Only the tail of the file is read."""
    n_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        (
            flags,
            method,
            stored_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_DIRECTORY_HEADER.read(directory, pos)
        extra_offset = pos + _CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[extra_offset - name_size : extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        zip64_fields = _zip64_values(
            directory[extra_offset : extra_offset + extra_size]
        )
        _, stored_size, header_offset = [
            next(zip64_fields, n) if n == _IN_ZIP64_EXTRA else n
            for n in (uncompressed_size, stored_size, header_offset)
        ]
        members.append(Member(name, method, stored_size, header_offset))
        pos = extra_offset + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset from its local header, whose extra fields may differ from the directory entry's."""
    header = file.read_at(_LOCAL_FILE_HEADER.size, member.header_offset)
    return (
        member.header_offset
        + _LOCAL_FILE_HEADER.size
        + sum(_LOCAL_FILE_HEADER.read(header, 0))
    )


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is packed by the unknown method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset)
        for offset in range(start, end, _CHUNK_BYTES)
    )
    return inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits)
                if decompressor is None or decompressor.eof
                else decompressor
            )
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("a compressed stream is cut short")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    tail_size = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    pos = max(0, len(tail) - _EOCD.size + len(_EOCD.signature))
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        disk, n_entries, size, offset, comment_size = _EOCD.read(tail, pos)
        if pos + _EOCD.size + comment_size == len(tail):
            break
    else:
        raise CorruptArchiveError("there is no end of central directory record")

    if pos >= _ZIP64_EOCD_LOCATOR.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, pos - _ZIP64_EOCD_LOCATOR.size
    ):
        [zip64_eocd_offset] = _ZIP64_EOCD_LOCATOR.read(
            tail, pos - _ZIP64_EOCD_LOCATOR.size
        )
        disk, n_entries, size, offset = _ZIP64_EOCD.read(
            file.read_at(_ZIP64_EOCD.size, zip64_eocd_offset), 0
        )
    if disk or offset + size > file.size():
        raise CorruptArchiveError("the central directory lies outside this file")
    return n_entries, size, offset


def _zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 uncompressed size, compressed size and offset. Each is present only if it overflowed 32 bits."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]
