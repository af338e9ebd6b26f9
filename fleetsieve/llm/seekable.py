"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from fleetsieve.llm.arrays import lengths_to_offsets
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

# Struct layouts and magic numbers from the format specification. All integers are little-endian.
_TABLE_HEADER, _TABLE_MAGIC = "<II", 0x184D2A5E
_SEEK_TABLE_ENTRY = np.dtype(
    [("compressed", "<u4"), ("decompressed", "<u4"), ("checksum", "<u4")]
)
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80
_FOOTER_MAGIC = 0x8F92EAB1


class SeekableWriter:
    """Appends compressed frames to a stream. Call `finish` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        seek_table = np.array(self._entries, _SEEK_TABLE_ENTRY).tobytes() + footer
        self._stream.write(
            struct.pack(_TABLE_HEADER, _TABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a file, raising OSError if it detects corruption.

    Attributes:
        content_offsets: Start offset of each frame in the decompressed data, plus the end offset.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(0, 2)
        footer_start = file.tell() - struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_start, file.tell())
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise OSError("the file does not end in a seek table with checksums")
        table_start = footer_start - n_frames * _SEEK_TABLE_ENTRY.itemsize
        entries = np.frombuffer(
            self._read(table_start, footer_start), _SEEK_TABLE_ENTRY
        )
        self._checksums = entries["checksum"]
        self._frame_offsets = lengths_to_offsets(entries["compressed"])
        self.content_offsets = lengths_to_offsets(entries["decompressed"])
        if self._frame_offsets[-1] + struct.calcsize(_TABLE_HEADER) != table_start:
            raise OSError("the seek table does not match the file's size")

    def frame(self, index: int) -> bytes:
        compressed = self._read(*self._frame_offsets[index : index + 2].tolist())
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise OSError(f"frame {index} is damaged: {error}") from error
        if _checksum(content) != self._checksums[index]:
            raise OSError(f"frame {index} is damaged: its checksum differs")
        return content

    def _read(self, start: int, stop: int) -> bytes:
        if start < 0:
            raise OSError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(stop - start)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
