"""Byte-level tokenization that encodes each distinct word once.

The split pattern of byte-level vocabularies never lets a token cross the space before a word. A
text can therefore be split at these positions and the token ids of its pieces concatenated.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltline.llm.characters import sizes_to_offsets
from smeltline.llm.tasks import to_binary_array, flatten_bytes, to_list_array

ID_TYPE = np.dtype("<i4")
SLICE_BYTES = 2 * 1024 * 1024
# Together these limit each Python worker's cache to tens of megabytes.
REMEMBERED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 32

# Non-ASCII whitespace starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class PieceEncoder:
    """Encodes texts as lists of token ids, calling ``encode`` only for uncached pieces."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._pieces = self._packed_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, byte_offsets)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        id_bytes, piece_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        token_offsets = (
            piece_offsets[np.searchsorted(split_points, byte_offsets)]
            // ID_TYPE.itemsize
        )
        return to_list_array(id_bytes.view(ID_TYPE), token_offsets)

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, encoding any cache misses."""
        # Look up the cached pieces in the batch so the hash table is built on the smaller side.
        positions = pc.index_in(self._pieces, unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        packed_ids = self._packed_ids.take(
            pa.array(cache_indices, mask=cache_indices < 0)
        )
        misses = unique_pieces.filter(packed_ids.is_null())
        if not len(misses):
            return packed_ids
        batches = [
            self._encoded(misses[start : start + 2048])
            for start in range(0, len(misses), 2048)
        ]
        new_ids = pa.concat_arrays(batches)
        self._remember(misses, new_ids)
        return pc.replace_with_mask(packed_ids, packed_ids.is_null(), new_ids)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        encoded = self._encode(
            pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        flat_ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return to_binary_array(flat_ids, sizes_to_offsets(list(map(len, encoded))))

    def _remember(self, pieces: pa.Array, packed_ids: pa.Array) -> None:
        # Frequent words appear early, so evict the newest entries when the cache is full.
        is_full = len(self._pieces) + len(pieces) > REMEMBERED_PIECES
        retained = slice(REMEMBERED_PIECES * 3 // 4 if is_full else None)
        is_cacheable = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_BYTES)
        self._pieces = pa.concat_arrays(
            [self._pieces[retained], pieces.filter(is_cacheable)]
        )
        self._packed_ids = pa.concat_arrays(
            [self._packed_ids[retained], packed_ids.filter(is_cacheable)]
        )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no token crosses.

    These are text boundaries, spaces before a word and line feeds after a word.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_split_point[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    before_newlines = np.flatnonzero(data[1:] == 0x0A)
    is_split_point[before_newlines + 1] = (data[before_newlines] > 0x20) & (
        data[before_newlines] < 0x7F
    )
    # Don't split at a text's last byte, since the byte after it belongs to another text.
    is_split_point[offsets - 1] = False
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
