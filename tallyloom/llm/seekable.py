"""The Zstandard seekable format: independent frames followed by a skippable frame with a seek table of their sizes.

Any Zstandard decoder can read the file sequentially. Decoders that support the seek table get random access to frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Seek table layout: header (magic, size), entries (compressed and decompressed size), footer (frames, flags, magic).
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_SIZE = struct.calcsize(_ENTRY)
_FOOTER_SIZE = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Appends frames to a stream. Each frame has its own checksum, so the seek table omits checksums."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, content: bytes) -> int:
        """Write `content` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def write_seek_table(self) -> None:
        """Finalise the file by appending the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a file finalised by `SeekableWriter`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER_SIZE
        n_frames, flags, magic = (
            struct.unpack(_FOOTER, self._read(footer_offset, _FOOTER_SIZE))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file does not end in a seek table of the expected form."
            )
        seek_table = self._read(
            footer_offset - n_frames * _ENTRY_SIZE, n_frames * _ENTRY_SIZE
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_ENTRY, seek_table)
            ),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at `index`, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
