"""A compressed, random-access file format for token ids.

Token ids are split into fixed-size chunks. Each chunk is transposed into planes that hold the same
bit or byte of every id, and each plane is stored as one Zstandard frame. High-order planes vary
little and compress far better than interleaved ids. A file contains, in order:

1. the planes of each chunk, least significant first;
2. the chunk index: the offset of each plane plus the end offset of the last, as 64-bit integers;
3. the document metadata, as an Arrow stream of ``doc_id`` and ``n_tokens``;
4. a trailer: the offsets of sections 2 and 3, the token count, the layout and the magic bytes.

Integers are little-endian, as is the bit order within a bit plane.
"""

import struct
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC_BYTES = b"PLANES01"
_TRAILER = struct.Struct("<QQQIBB8s")
_ID_DTYPE = np.dtype("<u4")
_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class Layout:
    """File layout: token ids per chunk, plane width (1 or 8 bits) and token id width in bits."""

    chunk_ids: int
    plane_bits: int
    id_bits: int

    def __post_init__(self) -> None:
        if (
            self.chunk_ids < 1
            or self.plane_bits not in (1, 8)
            or not 1 <= self.id_bits <= 32
        ):
            raise ValueError(f"{self} is not possible")

    @property
    def planes(self) -> int:
        return -(-self.id_bits // self.plane_bits)

    def split(self, token_ids: np.ndarray) -> Iterator[np.ndarray]:
        for shift in range(0, self.id_bits, self.plane_bits):
            plane = (token_ids >> shift).astype(np.uint8)
            yield (
                plane
                if self.plane_bits == 8
                else np.packbits(plane & 1, bitorder="little")
            )

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        token_ids = np.zeros(count, _ID_DTYPE)
        for plane in reversed(planes):
            if self.plane_bits == 1:
                plane = np.unpackbits(plane, count=count, bitorder="little")
            token_ids <<= self.plane_bits
            token_ids |= plane
        return token_ids


class PlaneWriter:
    """Appends documents to a new file, buffering less than one chunk of token ids between calls."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._waiting = np.empty(0, _ID_DTYPE)
        self._offsets = [0]
        self._documents: list[pa.RecordBatch] = []
        self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._documents.append(
            pa.record_batch([doc_ids, token_counts], _DOCUMENT_SCHEMA)
        )
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids.astype(_ID_DTYPE)])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        index = np.array(self._offsets, "<i8").tobytes()
        documents = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents, _DOCUMENT_SCHEMA) as writer:
            writer.write(
                pa.Table.from_batches(
                    self._documents, _DOCUMENT_SCHEMA
                ).combine_chunks()
            )
        section_offsets = self._offsets[-1], self._offsets[-1] + len(index)
        trailer = _TRAILER.pack(
            *section_offsets, self.n_tokens, *astuple(self._layout), _MAGIC_BYTES
        )
        for section in (index, documents.getvalue(), trailer):
            self._stream.write(section)

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.split(chunk):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of token ids from a file, fetching only the chunks that overlap the range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._trailer_at = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, self._trailer_at)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("This is not a whole file of token planes.")
        index_offset, self._documents_at, self.n_tokens, *layout_fields, _ = (
            _TRAILER.unpack(trailer)
        )
        self.layout = Layout(*layout_fields)
        self._offsets = np.frombuffer(
            self._between(index_offset, self._documents_at), "<i8"
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_chunk: tuple[int, np.ndarray] | None = None

    def documents(self) -> pa.Table:
        """Return the id and token count of each document, in file order."""
        return pa.ipc.open_stream(
            self._between(self._documents_at, self._trailer_at)
        ).read_all()

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(
                f"{count} ids from {start} on are not among {self.n_tokens}"
            )
        chunk_size = self.layout.chunk_ids
        end = start + count
        parts = [
            self._chunk(index)[
                max(start - index * chunk_size, 0) : end - index * chunk_size
            ]
            for index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, _ID_DTYPE), *parts])

    def _chunk(self, index: int) -> np.ndarray:
        if self._last_chunk is None or self._last_chunk[0] != index:
            layout = self.layout
            offsets = self._offsets[index * layout.planes :][: layout.planes + 1]
            compressed = np.frombuffer(self._between(offsets[0], offsets[-1]), np.uint8)
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in np.split(compressed, offsets[1:-1] - offsets[0])
            ]
            count = min(layout.chunk_ids, self.n_tokens - index * layout.chunk_ids)
            self._last_chunk = index, layout.join(planes, count)
        return self._last_chunk[1]

    def _between(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
