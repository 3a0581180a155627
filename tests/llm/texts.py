"""Synthetic texts and helpers for running operators on them."""

import random
from collections.abc import Callable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltline.llm.datasets import SCHEMAS
from tests.comparing import collect_rows

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key size digest payload sketch bucket label row place copies target document source_size"
    " found spans vector score draw features language block _slice a.b"
).split()


def words(count: int, seed: int = 0, letters: str = "abcdefghij") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count)]


def generate_text(word_count: int, seed: int = 0, letters: str = "abcdefghij") -> str:
    return " ".join(words(word_count, seed, letters))


LONG_TEXT = "\n".join(generate_text(60, seed) for seed in range(1000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "one",
    "12 34 !!! \N{COMBINING ACUTE ACCENT}",
    "\x00 İstanbul'da STRAẞE  x y\x1c z  \n\n  it's <|endoftext|> ",
    "日本語の文章です。 🍜🍜 Ελληνικά ΟΔΟΣ",
    "x" * 5_000,
    "la " * 3_000,
    LONG_TEXT,
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CLASHING_NAMES if name not in df.columns}
    )


def apply_to_texts(
    frame: Callable, column_fn: Callable[[str], Column], texts: Sequence
) -> list:
    """Evaluate a column function on each text, using a DataFrame with extra, clashing columns."""
    df = with_clashing_columns(frame("n int, text string", enumerate(texts)))
    return [
        value for _, value in sorted(collect_rows(df.select("n", column_fn("text"))))
    ]


def dataset(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def fetch_corpus_sql_rows(sql: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                f"{corpus_dir}/{name}.parquet/*.parquet"
            ).create_view(name)
        return connection.sql(sql).fetchall()
