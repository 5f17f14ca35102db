"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read such a file sequentially. The seek table lets a reader fetch only the frames it needs.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the seek table's skippable frame and footer, and the footer's checksum flag.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

_FOOTER = struct.Struct("<IBI")


class BundleWriter:
    """Builds a seekable file in memory. A frame is closed once it reaches `frame_bytes`; records never span frames."""

    def __init__(self, frame_bytes: int, level: int):
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._open_frame = bytearray()
        self._content = bytearray()
        self._entries: list[bytes] = []

    def __len__(self) -> int:
        return len(self._content)

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._content += (
            struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._content

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack("<II", len(frame), len(self._open_frame)))
        self._content += frame
        self._open_frame.clear()


class BundleReader:
    """Provides random access to the frames of an open seekable file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER.size, 2)
        frame_count, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_struct = struct.Struct("<II4x" if flags & CHECKSUM_FLAG else "<II")
        file.seek(-_FOOTER.size - frame_count * entry_struct.size, 2)
        self._offsets = [
            0,
            *accumulate(
                size
                for size, _ in entry_struct.iter_unpack(
                    file.read(frame_count * entry_struct.size)
                )
            ),
        ]

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at `index`. A corrupt frame fails checksum validation."""
        start, end = self._offsets[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
