"""Read and write token files in the Zstandard seekable format, with one independent frame per document.

    frame ... frame | skippable frame: id width and doc ids | skippable frame: seek table

Plain `zstd -d` decompresses a file to its documents' raw little-endian token ids. The trailing seek table holds each
frame's compressed size, uncompressed size and checksum, so a reader can fetch and decompress individual documents.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from crashlens.llm.batches import lengths_to_offsets

# Magic numbers and checksum flag of the seekable format. The index uses the first magic number reserved for user data.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")  # magic, size
_ENTRY = struct.Struct("<III")  # compressed size, uncompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic
_INDEX_HEADER = struct.Struct(
    "<IQ"
)  # bytes per token id, number of leading documents with a null id
_CHECKSUM = struct.Struct("<I")


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _compute_checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to a stream. They must be added in ascending id order, nulls first."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), len(uncompressed), _compute_checksum(uncompressed)
        )

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        n_null_ids = self.doc_ids.count(None)
        index = (
            _INDEX_HEADER.pack(self._id_bytes, n_null_ids)
            + np.array(self.doc_ids[n_null_ids:], "<i8").tobytes()
        )
        self._write_frame(
            _pack_skippable_frame(
                _INDEX_MAGIC, index + _CHECKSUM.pack(_compute_checksum(index))
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )


class TokenFileReader:
    """Reads individual documents or contiguous ranges of documents from a seekable source."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = self._seek_table().T
        self._frame_offsets = lengths_to_offsets(compressed_sizes).tolist()
        content = self._read(*self._frame_offsets[-2:])[_SKIPPABLE_HEADER.size :]
        index = content[: -_CHECKSUM.size]
        checksum = content[-_CHECKSUM.size :]
        if checksum != _CHECKSUM.pack(_compute_checksum(index)):
            raise CorruptTokenFile("the document index does not match its checksum")
        self._id_bytes, self._unnamed = _INDEX_HEADER.unpack_from(index)
        self._named = np.frombuffer(index[_INDEX_HEADER.size :], "<i8")
        self.doc_ids: list[int | None] = [None] * self._unnamed + self._named.tolist()
        self.token_offsets = lengths_to_offsets(
            uncompressed_sizes[:-1] // self._id_bytes
        )

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._source.size():
            raise CorruptTokenFile("the file is shorter than its seek table says")
        return self._source.read_at(end - start, start)

    def _seek_table(self) -> np.ndarray:
        footer_start = self._source.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, footer_start + _FOOTER.size)
        )
        if magic != _SEEKABLE_MAGIC or flags != _HAS_CHECKSUMS or not n_frames:
            raise CorruptTokenFile("the file does not end in a seek table")
        return np.frombuffer(
            self._read(footer_start - n_frames * _ENTRY.size, footer_start), "<u4"
        ).reshape(n_frames, 3)

    def frames_of(self, doc_id: int) -> tuple[int, int]:
        """Return the half-open range of frames for `doc_id`. The range is empty if the id is not found."""
        return tuple(
            self._unnamed + int(self._named.searchsorted(doc_id, side))
            for side in ("left", "right")
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Fetch the frames in [start, end) with a single read, verify their checksums and return their token ids."""
        offsets, decompressed = self._frame_offsets, []
        compressed = self._read(offsets[start], offsets[end])
        for frame_index in range(start, end):
            frame = compressed[
                offsets[frame_index]
                - offsets[start] : offsets[frame_index + 1]
                - offsets[start]
            ]
            try:
                decompressed.append(self._decompressor.decompress(frame))
            except zstandard.ZstdError as error:
                raise CorruptTokenFile(
                    f"frame {frame_index} cannot be unpacked"
                ) from error
            if _compute_checksum(decompressed[-1]) != self._checksums[frame_index]:
                raise CorruptTokenFile(
                    f"frame {frame_index} does not match its checksum"
                )
        return np.frombuffer(b"".join(decompressed), f"<u{self._id_bytes}").astype(
            "<u4"
        )
