"""Read and write a file of token ids in the Zstandard seekable format.

The file holds one independent frame per document, then a skippable frame with the document ids,
then the seek table with every frame's sizes and checksum. Any Zstandard decoder can decompress the
whole file into a flat array of little-endian token ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tallyhouse.llm.arrays import sizes_to_offsets

# Magic numbers, checksum flag and struct layouts of the seekable format.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FRAME_HEADER, FOOTER = "<II", "<IBI"
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

# The document id frame starts with the bytes per token and a checksum of the entries that follow.
IDS_HEADER = "<II"
ID_ENTRY = np.dtype([("has_id", "?"), ("doc_id", "<i8")])

COMPRESSION_LEVEL = 1


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails an integrity check."""


class TokenFileWriter:
    """Writes documents to a stream incrementally, using ``token_bytes`` bytes per token id."""

    def __init__(self, stream: BinaryIO, token_bytes: int) -> None:
        self._stream = stream
        self._token_bytes = token_bytes
        self._compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append one document."""
        uncompressed = token_ids.astype(f"<u{self._token_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Append the document ids and the seek table."""
        entries = np.array(
            [(i is not None, i or 0) for i in self.doc_ids], ID_ENTRY
        ).tobytes()
        header = struct.pack(
            IDS_HEADER, self._token_bytes, _checksum(entries, self._token_bytes)
        )
        self._write_frame(
            _build_skippable_frame(SKIPPABLE_MAGIC, header + entries), b""
        )
        seek_table = np.array(self._frames, SEEK_ENTRY).tobytes()
        footer = struct.pack(FOOTER, len(self._frames), CHECKSUM_FLAG, FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Loads the seek table and document ids from the end of a file, then reads frames on demand.

    Frame ``i`` holds document ``doc_ids[i]``, which begins at token offset ``starts[i]`` in the file.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(FOOTER)
        table_end = stream.seek(0, 2) - footer_size
        num_frames, flags, magic = struct.unpack(
            FOOTER, self._read(table_end, footer_size)
        )
        _check_integrity(
            (flags, magic) == (CHECKSUM_FLAG, FOOTER_MAGIC) and num_frames > 0,
            "the footer",
        )

        table_size = num_frames * SEEK_ENTRY.itemsize
        header_size = struct.calcsize(FRAME_HEADER)
        self._frames = np.frombuffer(
            self._read(table_end - table_size, table_size), SEEK_ENTRY
        )
        self._offsets = sizes_to_offsets(self._frames["stored"]).tolist()
        _check_integrity(
            self._offsets[-1] + header_size + table_size == table_end, "the seek table"
        )

        payload = self._frame(num_frames - 1)[header_size:]
        self._token_bytes, checksum = struct.unpack_from(IDS_HEADER, payload)
        entries = payload[struct.calcsize(IDS_HEADER) :]
        _check_integrity(
            _checksum(entries, self._token_bytes) == checksum, "the list of ids"
        )
        id_records = np.frombuffer(entries, ID_ENTRY).tolist()
        self.doc_ids = [doc_id if has_id else None for has_id, doc_id in id_records]
        self.starts = sizes_to_offsets(self._frames["plain"][:-1]) // self._token_bytes

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress one frame, verify its checksum and return its token ids."""
        try:
            uncompressed = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame_index} is damaged") from error
        _, size, checksum = self._frames[frame_index].tolist()
        _check_integrity(
            (len(uncompressed), _checksum(uncompressed)) == (size, checksum),
            f"frame {frame_index}",
        )
        return np.frombuffer(uncompressed, f"<u{self._token_bytes}")

    def _frame(self, index: int) -> bytes:
        return self._read(
            self._offsets[index], self._offsets[index + 1] - self._offsets[index]
        )

    def _read(self, offset: int, size: int) -> bytes:
        _check_integrity(offset >= 0, "the end of the file")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(FRAME_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(data, seed) & 0xFFFFFFFF


def _check_integrity(is_valid: bool, section: str) -> None:
    if not is_valid:
        raise CorruptFileError(f"{section} is damaged")
