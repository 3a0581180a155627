"""Corpus datasets, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltline.operators.columns import conform_to_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "labels": "doc_id bigint, quality int, toxic int",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset and conform it to its declared schema, filling missing columns with null."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return conform_to_schema(raw_df, StructType.fromDDL(SCHEMAS[name]))
