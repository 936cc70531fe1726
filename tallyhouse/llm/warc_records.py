"""Read and write WARC records (ISO 28500), decoding content blocks lazily.

An archive is either uncompressed or has one gzip member per record. Members written here store
their length in the conventional ``sl`` extra field, so readers can skip them without decompressing.
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with no timestamp, up to the two lengths in its only extra field.
_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0" + b"sl\x08\0"
_LENGTHS = struct.Struct("<II")
_HEADER_CHUNK_BYTES = 1024
_BLOCK_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive has no complete, valid record at an expected offset."""


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member at the given level, or uncompressed at level 0."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    record = b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE])
    if level == 0:
        return record
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = _LENGTHS.pack(
        len(_MEMBER_HEADER) + len(compressed) + 2 * _LENGTHS.size, len(record)
    )
    return b"".join(
        [
            _MEMBER_HEADER,
            lengths,
            compressed,
            _LENGTHS.pack(zlib.crc32(record), len(record)),
        ]
    )


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    """Yield each record's offset, headers keyed by lowercase name, and a block reader function.

    The function is only valid until the iterator advances to the next record.
    """
    offset, file_size = 0, file.seek(0, 2)
    while offset < file_size:
        record = _LazyRecord(file, offset)
        yield offset, record.headers, record.block
        end = record.end()
        if not offset < end <= file_size:
            raise CorruptArchiveError(f"The record at byte {offset} is cut off")
        offset = end


class _LazyRecord:
    """A record whose headers are parsed eagerly and whose block is read on demand."""

    def __init__(self, file: BinaryIO, offset: int) -> None:
        self._file = file
        self._offset = offset
        self._content = bytearray()
        file.seek(offset)
        self._opening = file.read(len(_MEMBER_HEADER) + _LENGTHS.size)
        file.seek(offset)
        is_gzip = self._opening.startswith(_GZIP_MAGIC)
        self._inflater = (
            zlib.decompressobj(wbits=16 + zlib.MAX_WBITS) if is_gzip else None
        )
        while (header_end := self._content.find(_BLANK_LINE)) < 0:
            self._require(
                len(self._content) < _MAX_HEADER_BYTES, "has no end of its headers"
            )
            self._content += self._more(_HEADER_CHUNK_BYTES + len(self._content))

        header_text = self._content[:header_end].decode(errors="replace")
        version, *lines = (
            header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        )
        fields = (line.partition(":") for line in lines)
        self.headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        content_length = self.headers.get("content-length", "")
        self._require(
            version.startswith("WARC/") and content_length.isdecimal(),
            "has no valid head",
        )
        self._block_start = header_end + len(_BLANK_LINE)
        self._size = self._block_start + int(content_length) + len(_BLANK_LINE)

    def block(self) -> bytes:
        while len(self._content) < self._size or (
            self._inflater and not self._inflater.eof
        ):
            self._content += self._more(
                max(self._size - len(self._content), _HEADER_CHUNK_BYTES)
            )
        return bytes(
            memoryview(self._content)[self._block_start : self._size - len(_BLANK_LINE)]
        )

    def end(self) -> int:
        """Return the next record's offset, decompressing only members with no stored length."""
        if self._inflater is None:
            return self._offset + self._size
        if self._opening[3] & 4 and self._opening[12:16] == _MEMBER_HEADER[12:]:
            return self._offset + _LENGTHS.unpack(self._opening[16:])[0]
        decompressed_size = len(self._content)
        while not self._inflater.eof:
            decompressed_size += len(self._more(_BLOCK_CHUNK_BYTES))
        self._require(
            decompressed_size <= self._size, "shares its gzip member with other records"
        )
        return self._file.tell() - len(self._inflater.unused_data)

    def _more(self, max_bytes: int) -> bytes:
        pending = self._inflater.unconsumed_tail if self._inflater else b""
        data = pending or self._file.read(max_bytes)
        self._require(
            data and not (self._inflater and self._inflater.eof), "is cut off"
        )
        try:
            return (
                self._inflater.decompress(data, max_bytes) if self._inflater else data
            )
        except zlib.error as error:
            raise CorruptArchiveError(
                f"The record at byte {self._offset} won't inflate"
            ) from error

    def _require(self, condition: object, message: str) -> None:
        if not condition:
            raise CorruptArchiveError(f"The record at byte {self._offset} {message}")
