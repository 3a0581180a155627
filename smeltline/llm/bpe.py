"""Byte-level BPE encoding and decoding, using SentencePiece to apply the merges.

A rank file lists byte strings in merge order. SentencePiece's BPE merges the highest-scoring pair
first, so a model whose pieces are those byte strings, mapped to one character per byte and scored
by negative rank, produces the same merges. That model is serialised directly from the ranks; no
training is involved.
"""

import base64
import struct
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from smeltline.llm import pieces, tasks
from smeltline.llm.characters import sizes_to_offsets

# Pre-tokenisation for byte-level rank files: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b so that SentencePiece never sees whitespace or control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


class ByteBpe:
    """A byte-level BPE tokeniser, exposed as column functions that need no shuffle.

    Each row is processed independently and in full, so duplicate rows, empty tables and other
    column names need no special handling. Equal pairs in a pre-token are merged left to right.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        """``ranks`` must be contiguous from 0 and include all 256 single-byte tokens."""
        tasks.prepare_session(spark)
        self._codec = spark.sparkContext.broadcast(_Codec(serialise_model(ranks)))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            spark, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, with no special tokens. Null or empty text gives ``[]``."""
        codec = self._codec
        return tasks.map_texts(
            text,
            lambda texts: codec.value.encode(texts),
            "array<int>",
            pieces.SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null or has a null or unknown id."""
        codec = self._codec

        def decode(id_lists: pa.Array) -> pa.Array:
            return codec.value.decode(id_lists)

        return F.arrow_udf(decode, "binary")(tasks.column(ids))

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Return a text's token ``ids`` and ``decoded`` bytes, using one Python worker per task.

        If ``packed``, ids are returned as binary little-endian 32-bit integers instead of an array.
        """
        codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            decoded = codec.value.decode(ids)
            ids = tasks.to_binary_array(*_flatten_ids(ids)) if packed else ids
            return tasks.to_struct_array(ids=ids, decoded=decoded)

        result_type = (
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
        )
        return tasks.map_texts(text, encode_and_decode, result_type, pieces.SLICE_BYTES)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised SentencePiece model in which each token's id is its rank."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if any(ranks[token] != rank or not token for rank, token in enumerate(tokens)):
        raise ValueError("Ranks must number non-empty tokens from 0 without gaps.")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte must have a rank.")

    # Field numbers and enum values come from SentencePiece's ModelProto.
    normal, unknown, bpe_model = 1, 2, 2
    entries = [
        (_bytes_to_chars(token), float(-rank), normal)
        for rank, token in enumerate(tokens)
    ]
    vocabulary = [
        _encode_message({1: _encode_message({1: piece, 2: score, 3: piece_type})})
        for piece, score, piece_type in [*entries, ("<unk>", 0.0, unknown)]
    ]
    trainer_spec = _encode_message({3: bpe_model})
    # Disable the dummy prefix, whitespace removal and whitespace escaping.
    normaliser_spec = _encode_message({1: "identity", 3: False, 4: False, 5: False})
    return b"".join(
        [*vocabulary, _encode_message({2: trainer_spec, 3: normaliser_spec})]
    )


def _encode_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode values, keyed by field number, in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += _encode_varint(field_number << 3), _encode_varint(value)
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            )
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    return id_lists.flatten().fill_null(-1).to_numpy(), sizes_to_offsets(sizes)


class _Codec:
    """Executor-side encoder and decoder. The model is loaded once per Python worker."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _tokens(self) -> pa.Array:
        vocabulary = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in vocabulary]
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._tokens.to_pylist())}

    @cached_property
    def encode(self) -> pieces.PieceEncoder:
        return pieces.PieceEncoder(self._encode_pieces)

    def _encode_pieces(self, texts: list[str]) -> list[list[int]]:
        pre_tokenised = [
            [word.encode() for word in _PRE_TOKEN.findall(text)] for text in texts
        ]
        words = {word for text in pre_tokenised for word in text}
        # A pre-token in the vocabulary maps to a single token, even if no merges produce it.
        ids = {word: [self._ranks[word]] for word in words if word in self._ranks}
        oov_words = list(words - ids.keys())
        ids.update(
            zip(
                oov_words,
                self._processor.encode(
                    list(map(_bytes_to_chars, oov_words)), num_threads=1
                ),
            )
        )
        return [
            [token_id for word in text for token_id in ids[word]]
            for text in pre_tokenised
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, row_offsets = _flatten_ids(id_lists)
        is_unknown = (ids < 0) | (ids >= len(self._tokens))
        data, token_offsets = tasks.flatten_bytes(
            self._tokens.take(np.where(is_unknown, 0, ids))
        )
        all_known = (
            np.diff(np.searchsorted(np.flatnonzero(is_unknown), row_offsets)) == 0
        )
        is_valid = pc.and_(id_lists.is_valid(), all_known)
        return pc.if_else(
            is_valid, tasks.to_binary_array(data, token_offsets[row_offsets]), None
        )
