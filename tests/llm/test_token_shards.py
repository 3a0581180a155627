import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltline.llm import queries
from smeltline.llm.pieces import resolve_vocabulary_path
from smeltline.llm.plane_files import Layout, PlaneReader, PlaneWriter
from smeltline.llm.token_shards import read_token_shards, write_token_shards
from tests.comparing import assert_same_rows
from tests.llm.texts import dataset, with_clashing_columns


def reference_token_stream(rows, vocabulary, eos_id):
    """Tokenize each text in full and yield its document id, start offset and packed token ids."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    offset = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        yield doc_id, offset, np.array(ids, "<u4").tobytes()
        offset += len(ids)


def make_plane_file(ids: np.ndarray, layout: Layout) -> bytes:
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.append(pa.array([doc_id]), np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return sink.getvalue().to_pybytes()


def test_stored_token_stream_matches_reference(spark, corpus_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in dataset(corpus_dir))
    expected = reference_token_stream(rows, queries.SHARD_VOCABULARY, queries.END_ID)
    assert_same_rows(
        queries.sharded_tokens(spark, corpus_dir),
        [
            (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
            for doc_id, offset, ids in expected
        ],
    )


def test_null_and_duplicate_ids_with_bit_planes_and_custom_tokenizer(
    spark, frame, tmp_path
):
    tied_texts = sorted(
        ["A  b", "twice", "twice"], key=lambda t: xxhash.xxh64_intdigest(t, 42) ^ 2**63
    )
    sorted_rows = [
        (None, "no id"),
        (-1, None),
        *((4, text) for text in tied_texts),
        (9, ""),
    ]
    docs = with_clashing_columns(frame("doc_id bigint, text string", sorted_rows[::-1]))
    vocabulary = "word_bpe_49k.json"
    options = {"chunk_ids": 3, "plane_bits": 1, "shards": 3}
    write_token_shards(
        docs, str(tmp_path), resolve_vocabulary_path(vocabulary), 70_000, **options
    )
    expected = reference_token_stream(sorted_rows, vocabulary, 70_000)
    assert_same_rows(read_token_shards(spark, str(tmp_path)), expected)


@settings(deadline=None)
@given(st.data(), st.integers(1, 20), st.sampled_from([1, 8]), st.integers(1, 32))
def test_reads_arbitrary_token_ranges(data, chunk_ids, plane_bits, id_bits):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**id_bits - 1))), np.uint32)
    reader = PlaneReader(
        pa.BufferReader(make_plane_file(ids, Layout(chunk_ids, plane_bits, id_bits)))
    )
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    assert (
        sum(reader.documents()["n_tokens"].to_pylist()) == reader.n_tokens == len(ids)
    )


def test_corruption_is_detected_and_other_chunks_stay_readable():
    content = bytearray(make_plane_file(np.arange(1000), Layout(100, 8, 16)))
    # Flip a bit to corrupt the first plane of the first chunk.
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    assert reader.read(100, 900).tolist() == list(range(100, 1000))
    with pytest.raises(zstandard.ZstdError):
        reader.read(99, 1)
    with pytest.raises(IndexError):
        reader.read(999, 2)
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
