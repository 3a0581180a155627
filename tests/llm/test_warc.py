import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltline.llm import queries, sql, warc, warc_records
from tests.building import write_files
from tests.comparing import assert_same_rows
from tests.llm.texts import fetch_corpus_sql_rows, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = HTTP_HEAD + b"3;a=b\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"


def segment(
    origin_id: str, number: int, block: bytes, total_length: int | None = None
) -> bytes:
    """Build one WARC segment of a synthetic response, as a third-party writer might store it."""
    response = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "Content-Type": "application/http",
    }
    continuation = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": "<c>",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "warc-segment-number": number,
        "WARC-Segment-Total-Length": total_length,
    }
    return warc_records.serialised(
        (response if number == 1 else continuation) | segment_headers, block
    )


def test_archived_pages_match_sql(spark, corpus_dir):
    expected = fetch_corpus_sql_rows(sql.ARCHIVED_PAGES, corpus_dir)
    assert any(row[3] == "revisit" for row in expected)
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_with_small_segments(spark, frame, tmp_path):
    html = "é" * 200
    rows = [
        (1, "u", html),
        (1, "u", html),
        (2, "a\nb", html),
        (None, None, html),
        (3, "u", None),
    ]
    pages = with_clashing_columns(frame(PAGES_SCHEMA, rows))
    assert (
        warc.write_archives(pages, str(tmp_path), segment_bytes=40, chunk_bytes=7) == 5
    )
    records = warc.read_archives(spark, str(tmp_path))
    assert_same_rows(
        records.select("page_id", "url", "record_type", "payload", "problem"),
        [
            *[(1, "u", "response", html.encode(), None)] * 2,
            (2, "a%0Ab", "revisit", None, None),
            (None, "about:blank", "response", html.encode(), None),
            (3, "u", "response", b"", None),
        ],
    )
    raw_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(tmp_path).iterdir()
    )
    assert (
        b"WARC-Type: continuation\r\n" in raw_bytes
        and b"WARC-Segment-Number: 11\r\n" in raw_bytes
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    a = MESSAGE[:20]
    b = MESSAGE[20:55]
    c = MESSAGE[55:]
    total = len(MESSAGE)
    # Synthetic archives. All records except the first are intentionally corrupt.
    files = {
        "1.warc.gz": segment("<whole>", 3, c, total) + segment("<whole>", 2, b),
        "deep/2.warc": gzip.decompress(
            segment("<whole>", 2, b) + segment("<whole>", 1, a)
        ),
        "3.warc.gz": b"".join(
            [
                segment("<gap>", 1, a) + segment("<gap>", 3, c, total),
                segment("<endless>", 1, a) + segment("<headless>", 2, b, total),
                segment("<length>", 1, a + b) + segment("<length>", 2, c, total + 1),
                segment("<two>", 1, a)
                + segment("<two>", 2, b + c, total)
                + segment("<two>", 2, b),
                segment("<chunks>", 1, a) + segment("<chunks>", 2, b, len(a + b)),
            ]
        ),
        "cut.warc.gz": segment("<lost>", 1, a)[:30],
        "notes.txt": "not an archive",
    }
    records = warc.read_archives(spark, write_files(tmp_path, files))
    assert_same_rows(
        records.select("record_id", "payload", "problem"),
        [
            ("<whole>", b"abcde", None),
            *[
                (record_id, None, "missing_segment")
                for record_id in ("<gap>", "<endless>", "<headless>")
            ],
            ("<length>", None, "wrong_total_length"),
            ("<two>", None, "conflicting_segments"),
            ("<chunks>", None, "bad_chunking"),
            (None, None, "cut_off"),
        ],
    )


@given(st.binary(), st.integers(1, 40))
def test_chunked_payload_round_trips_through_a_record(payload, chunk_bytes):
    record_bytes = warc_records.serialised(
        {"A": "b"}, warc_records.chunked(payload, chunk_bytes)
    )
    (record,) = warc_records.parse(gzip.open(io.BytesIO(record_bytes)))
    assert warc_records.decode_chunked(record.block) == payload
