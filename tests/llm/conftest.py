import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from smeltline.llm.datasets import SCHEMAS
from tests.llm.texts import EDGE_CASE_TEXTS

_PAGE = "<p>" + "é" * 60 + "</p>"
# Synthetic edge-case rows appended to the source datasets.
_EDGE_CASE_ROWS = {
    "documents": [
        (
            2**53 + index,
            text,
            None if index % 2 else "en",
            [None, "Ünï", "src1"][index % 3],
            None,
        )
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "pages": [
        (-5, None, None),
        (9001, "http://example.com/a b\r\nWARC-Type: revisit", ""),
        (9003, "http://example.com/copy", _PAGE),
        (9002, "http://example.com/first", _PAGE),
        (9004, "", "x" * 99),
        (9005, "", "x" * 99),
        (2**63 - 1, "http://example.com/long", "\r\n\r\nWARC/1.1\r\n0\r\n" * 9000),
    ],
    "embeddings": [
        (9000, None, 1),
        (9100, [0.5] * 63 + [None], 1),
        (9200, [float("nan")] * 64, None),
        (9201, [float("inf")] * 64, None),
        *[(vec_id, [-0.25] * 64, 1) for vec_id in range(-112, -99)],
    ],
    "labels": [
        (2**53, 1, 0),
        (2**53 + 1, None, None),
        (2**53 + 2, None, 1),
        (-1, 1, 0),
    ],
}


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest corpus datasets, each as a folder with the original rows and edge cases."""
    target_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        source = data_root / "sf0.001" / f"{name}.parquet"
        folder = target_dir / f"{name}.parquet"
        folder.mkdir()
        shutil.copyfile(source, folder / "supplied.parquet")
        schema = pq.read_schema(source)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), folder / "odd.parquet")
    return str(target_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty corpus datasets with the original schemas."""
    target_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)
