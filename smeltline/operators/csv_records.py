"""Parse CSV records from files with different headers.

Spark's CSV reader maps fields by position, so it misreads folders with mixed layouts. Here each
record is a row holding its raw ``line`` and its file's ``header``, so any number of layouts can be
mapped by column name in a single pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from smeltline.functions import csv_text
from smeltline.functions.names import quoted, sanitize_column_name
from smeltline.functions.parsing import inferred_type, parse_text
from smeltline.operators.columns import select_once
from smeltline.operators.partitioning import ensure_parallelism
from smeltline.schemas import STRING, columns

LINES_PER_BLOCK = 5_000
MAX_COLUMNS = 2_000


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the first non-blank line of each file's ``content``; null if it has none."""
    return select_once(
        files, [csv_text.extract_header("content").alias("header")], keep=files.columns
    )


def split_into_line_blocks(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with one or more blocks of data ``lines``, possibly empty."""
    other_cols = [quoted(name) for name in files.columns if name != "content"]
    starts = f"sequence(2, greatest(size(_lines), 2), {LINES_PER_BLOCK})"
    return files.withColumn(
        "_lines", csv_text.split_non_blank_lines("content")
    ).selectExpr(
        *other_cols,
        f"explode(transform({starts}, i -> slice(_lines, i, {LINES_PER_BLOCK}))) AS lines",
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` and blocks of data ``lines``.

    Blocks are repartitioned when there are too few files to use the whole cluster.
    """
    return ensure_parallelism(split_into_line_blocks(with_header(files)))


def explode_lines(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode blocks into one row per ``line``. With ``keep_empty``, empty blocks yield a null."""
    explode = F.explode_outer if keep_empty else F.explode
    return (
        blocks.withColumn("line", explode("lines"))
        .withColumn("line", csv_text.strip_carriage_return("line"))
        .drop("lines")
    )


def get_source_names(schema: StructType) -> list[str]:
    """Return each field's source header name from its metadata, defaulting to the field name."""
    return [field.metadata.get("header", field.name) for field in schema]


def add_header_fields(
    schema: StructType, types: Mapping[str, DataType], reserved: Sequence[str]
) -> StructType:
    """Return ``schema`` plus one field per header name, renaming invalid or conflicting names."""
    extended_schema = StructType(list(schema))
    for name, data_type in types.items():
        column_name = sanitize_column_name(name, [*extended_schema.names, *reserved])
        extended_schema.add(column_name, data_type, metadata={"header": name})
    return extended_schema


def header_positions(names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in ``header``, or -1 if it is missing."""
    fields = csv_text.split_fields("header")
    positions = F.transform(
        _string_array_literal(names), lambda name: F.array_position(fields, name) - 1
    )
    return positions.cast("array<int>")


def header_is_data_row(expected_names: Sequence[str]) -> Column:
    """Check whether ``header`` is a data row: it has a numeric field and no expected names."""
    fields = csv_text.split_fields("header")
    has_number = F.exists(fields, lambda field: field.rlike(r"^-?[0-9]+(\.[0-9]*)?$"))
    return (
        has_number
        & ~F.arrays_overlap(fields, _string_array_literal(expected_names))
        & bool(expected_names)
    )


def _string_array_literal(names: Sequence[str]) -> Column:
    return F.lit(list(names)).cast("array<string>")


def bind_fields(
    records: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    damaged: str | None = None,
) -> DataFrame:
    """Parse each ``line`` into typed fields and return them with the ``keep`` columns.

    ``records`` must have ``positions``, the :func:`header_positions` of the schema's fields.
    Missing, empty or unparseable fields become null. To avoid data loss, ``damaged`` can name a
    corrupt-record column that holds the raw line when a non-empty field fails to parse or has no
    matching column.
    """
    raw_cols = [f"_text_{index}" for index in range(len(schema))]
    parsed = (
        records.withColumn("_fields", csv_text.split_fields("line"))
        .selectExpr(
            "*",
            *(
                f"nullif(get(_fields, positions[{i}]), '') AS {c}"
                for i, c in enumerate(raw_cols)
            ),
        )
        .withColumns(
            {
                f"{raw_col}_typed": parse_text(
                    raw_col, field.dataType, zero_fractions=True
                )
                for raw_col, field in zip(raw_cols, schema)
            }
        )
    )
    fields = [
        F.expr(f"{c}_typed AS {quoted(name)}")
        for c, name in zip(raw_cols, schema.names)
    ]
    if damaged:
        parsed_count = (
            " + ".join(f"int({c}_typed IS NOT NULL)" for c in raw_cols) or "0"
        )
        has_unparsed_field = f"size(array_remove(_fields, '')) > {parsed_count}"
        fields.append(
            F.expr(f"if({has_unparsed_field}, line, NULL) AS {quoted(damaged)}")
        )
    return select_once(parsed, fields, keep)


def parse_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Replace each file's ``content`` with its records, mapped to ``schema`` by header name."""
    blocks = split_files(files).withColumn(
        "positions", header_positions(get_source_names(schema))
    )
    other_cols = [name for name in files.columns if name != "content"]
    return bind_fields(explode_lines(blocks), schema, keep=other_cols)


def collect_header_names(headers: DataFrame, max_names: int = MAX_COLUMNS) -> list[str]:
    """Collect the distinct names in the ``header`` column, ordered by their lowest position.

    Each name will become a column, so exceeding ``max_names`` raises ``ValueError``. This usually
    means that files were landed without a header row.
    """
    rows = (
        headers.select(
            F.posexplode(csv_text.split_fields("header")).alias("position", "name")
        )
        .groupBy("name")
        .agg(F.expr("min(position) AS position"))
        .orderBy("position", "name")
        .take(max_names + 1)
    )
    if len(rows) > max_names:
        raise ValueError(
            f"The files' headers hold more than {max_names} different names."
        )
    return [row.name for row in rows]


def infer_types(records: DataFrame, num_fields: int) -> list[DataType]:
    """Infer the data type of each of the ``num_fields`` fields referenced by ``positions``."""
    schema = columns(**{f"field_{index}": STRING for index in range(num_fields)})
    (ddl_types,) = (
        bind_fields(records, schema, [])
        .agg(*map(inferred_type, schema.names))
        .collect()
    )
    return [DataType.fromDDL(ddl_type) for ddl_type in ddl_types]


def describe_layouts(files: DataFrame) -> DataFrame:
    """Return the column name, inferred type and non-empty count per header and field position."""
    blocks = (
        split_files(files.select("content"))
        .filter("header IS NOT NULL")
        .withColumn("width", F.size(csv_text.split_fields("header")))
    )
    return (
        explode_lines(blocks, keep_empty=True)
        .withColumn("fields", csv_text.split_fields("line"))
        .selectExpr("header", "fields", "explode(sequence(1, width)) AS position")
        .selectExpr(
            "header", "position", "nullif(get(fields, position - 1), '') AS value"
        )
        .groupBy("header", "position")
        .agg(
            inferred_type("value").alias("inferred_type"),
            F.expr("count(value) AS filled_values"),
        )
        .select(
            "header",
            "position",
            F.element_at(csv_text.split_fields("header"), F.col("position")).alias(
                "column_name"
            ),
            "inferred_type",
            "filled_values",
        )
    )
