import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from smeltline.llm import pieces, queries
from smeltline.llm.bpe import SPLIT_PATTERN, ByteBpe, serialise_model
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import apply_to_texts, dataset, generate_text

BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"   \n\n\t\r\x00\x1c\x1f\x7f\x85\xa0 ᠎ ​ 　﻿",
    *"aaaesté1٣½.'!▁日本の🍜́",
    *["'s", "'LL", "'ll", "the", " the", "<unk>", "<s>", "<|endoftext|>", "000"],
]


@pytest.fixture(scope="module")
def path():
    return pieces.resolve_vocabulary_path(queries.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def plain(path):
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, plain):
    def build_expected_row(doc_id, text):
        ids = np.array(plain.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (ids, text.encode())),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, corpus_dir),
        [
            build_expected_row(row["doc_id"], row["text"] or "")
            for row in dataset(corpus_dir)
        ],
    )


def test_encode_matches_tiktoken_on_mixed_whitespace_and_scripts(
    spark, frame, path, plain
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    actual = apply_to_texts(frame, ByteBpe.from_rank_file(spark, path).encode, texts)
    assert actual == list(map(plain.encode_ordinary, texts))


def test_cache_eviction_preserves_token_ids(plain, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 40)
    encode = pieces.PieceEncoder(lambda words: list(map(plain.encode_ordinary, words)))
    for seed in (0, 0, 1, 2, 0, 2):
        texts = [generate_text(30, seed), "", "long" * 20]
        assert encode(pa.array(texts)).to_pylist() == list(
            map(plain.encode_ordinary, texts)
        )


def test_ties_merge_leftmost_and_vocabulary_words_encode_as_one_token(spark, frame):
    tokenizer = ByteBpe(spark, BYTES | {b"aa": 256, b"xyz": 257})
    actual = apply_to_texts(frame, tokenizer.encode, ["aaa", "xyz", "xyzz", None])
    assert actual == [[256, 97], [257], list(b"xyzz"), []]

    id_rows = [([257, 0xFF],), ([],), (None,), ([97, 258],), ([-1],), ([None],)]
    decoded_df = frame("ids array<int>", id_rows).select(tokenizer.decode("ids"))
    assert collect_rows(decoded_df) == [(b"xyz\xff",), (b"",), *[(None,)] * 4]


def test_serialised_model_scores_pieces_by_negative_rank():
    model = sentencepiece.SentencePieceProcessor(
        model_proto=serialise_model(BYTES | {b"  ": 256})
    )
    assert [model.get_score(rank) for rank in (0, 1, 256)] == [0, -1, -256]
    with pytest.raises(ValueError, match="without gaps"):
        serialise_model(BYTES | {b"ab": 300})
    with pytest.raises(ValueError, match="Every single byte"):
        serialise_model({b"a": 0})
