"""Reader and writer for the seekable Zstandard format.

A file consists of independent frames followed by a seek table in a skippable frame. Any Zstandard
tool can decompress the whole file, and the seek table allows random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of at least ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending = bytearray()


class SeekableReader:
    """Reads individual frames from a file finalised by :class:`SeekableWriter`."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = source.seek(0, 2) - _FOOTER.size
        if footer_start < _HEADER.size:
            raise ValueError("the file is too short to hold a seek table")
        self.frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, _FOOTER.size)
        )
        table_start = footer_start - self.frames * _ENTRY.size
        if magic != SEEKABLE_MAGIC or flags or table_start < _HEADER.size:
            raise ValueError("the file does not end in a plain seek table")
        entries = _ENTRY.iter_unpack(
            self._read(table_start, footer_start - table_start)
        )
        self._starts = list(
            accumulate((frame_size for frame_size, _ in entries), initial=0)
        )
        if self._starts[-1] != table_start - _HEADER.size:
            raise ValueError("the seek table does not match the size of the file")

    def frame(self, index: int) -> bytes:
        """Decompress a frame and verify its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, start: int, size: int) -> bytes:
        self._source.seek(start)
        return self._source.read(size)
