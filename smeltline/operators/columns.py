"""Row-level transformations for cleaning, casting, tagging and lineage. None require a shuffle."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from smeltline.functions.names import quoted
from smeltline.functions.parsing import parse_text
from smeltline.functions.times import as_of_or_now


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from all string columns. Tabs and non-breaking spaces are preserved."""
    return df.selectExpr(
        *(
            (
                f"trim({quoted(field.name)}) AS {quoted(field.name)}"
                if isinstance(field.dataType, StringType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def cast_columns(
    df: DataFrame, target_types: Mapping[str, DataType], zero_fractions: bool = False
) -> DataFrame:
    """Cast the named columns. Values that cannot be cast become null; no rows are dropped.

    Strings are parsed strictly with :func:`smeltline.functions.parsing.parse_text`.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: (
                parse_text(name, target_type, zero_fractions)
                if isinstance(source_types[name], StringType)
                else F.col(quoted(name)).try_cast(target_type)
            )
            for name, target_type in target_types.items()
            if target_type != source_types[name]
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, filling missing columns with null."""
    existing = {name.lower(): name for name in df.columns}

    def resolve_column(name: str) -> Column:
        return (
            F.col(quoted(existing[name.lower()]))
            if name.lower() in existing
            else F.lit(None)
        )

    return df.select(
        *(resolve_column(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def select_once(
    df: DataFrame, columns: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` and expensive ``columns``, evaluating the latter only once per row.

    With a plain projection, predicate pushdown duplicates the expression in every downstream
    predicate. Wrapping the columns in a generator blocks that pushdown.
    """
    return df.select(*map(quoted, keep), F.inline(F.array(F.struct(*columns))))


def repeat_rows(df: DataFrame, count_col: str, block_size: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing the count with a zero-based copy index.

    Counts must be positive. Copies are generated in blocks to avoid building one large array.
    """
    last_index = f"{quoted(count_col)} - 1"
    indices = F.expr(
        f"sequence(_first, least(_first + {block_size - 1}, {last_index}))"
    )
    blocks = df.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {block_size})) AS _first"
    )
    return blocks.withColumn(count_col, F.explode(indices)).drop("_first")


def with_constants(df: DataFrame, **values: object) -> DataFrame:
    """Add a literal column for each value, skipping values that are ``None``."""
    return df.withColumns(
        {name: F.lit(v) for name, v in values.items() if v is not None}
    )


def with_ingest_time(
    df: DataFrame, output_col: str, as_of: datetime | None = None
) -> DataFrame:
    """Add an ingestion timestamp that is constant within a query or micro-batch."""
    return df.withColumn(output_col, as_of_or_now(as_of))


def offset_ids(df: DataFrame, id_col: str, offset: int) -> DataFrame:
    """Add an offset to an ID column to distinguish copied rows from the originals."""
    return df.withColumn(id_col, F.col(quoted(id_col)) + offset)


def with_first_field(
    df: DataFrame, array_col: str, field: str, output_col: str
) -> DataFrame:
    """Add a field from an array's first element, or null if the array is null or empty."""
    return df.withColumn(output_col, F.get(quoted(array_col), 0)[field])


def filter_optional(df: DataFrame, column: str, value: str, wildcard: str) -> DataFrame:
    """Filter on ``column == value``, or keep all rows (nulls too) if ``value`` is ``wildcard``."""
    return df if value == wildcard else df.filter(F.col(quoted(column)) == value)
