"""Batch readers that recursively load CSV and JSON files from landing folders."""

from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from smeltline.functions import json_text
from smeltline.functions.names import sanitize_column_name
from smeltline.functions.parsing import inferred_type
from smeltline.operators.columns import cast_columns
from smeltline.operators.partitioning import get_parallelism
from smeltline.schemas import STRING, columns, get_field_types
from smeltline.scratch import create_scratch_folder
from smeltline.sources import file_tasks, filesystem


def _get_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def relative_path(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> Column:
    """Convert the file URI in column ``uri`` to a path relative to ``folder``."""
    encoded = F.replace(uri, F.lit(":///"), F.lit(":/"))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    path = F.when(F.col(uri).contains("%"), decoded).otherwise(encoded)
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    return F.substr(path, F.lit(len(prefix) + 1))


def with_file_lineage(
    df: DataFrame, folder: str, path_column: str, name_column: str | None = None
) -> DataFrame:
    """Add the relative file path and optional file name to rows read directly from ``folder``."""
    df = df.withColumn(path_column, relative_path(df.sparkSession, folder))
    file_name = F.substring_index(path_column, "/", -1)
    return df.withColumn(name_column, file_name) if name_column else df


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as a single row with a binary ``content`` column."""
    return _get_recursive_reader(spark).format("binaryFile").load(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as one row per ``line``, with the source file's relative ``file_path``."""
    lines_df = with_file_lineage(
        _get_recursive_reader(spark).text(folder), folder, "file_path"
    )
    return lines_df.withColumnRenamed("value", "line")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file_path`` of each non-empty file without opening it."""
    return read_whole_files(spark, folder).select(
        relative_path(spark, folder).alias("file_path")
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that have a header row and the same column layout.

    With ``schema``, fields are matched by position and header names are ignored. Otherwise, column
    names come from the header, which must match across files, and types are inferred from all
    values. Empty, missing or uncastable fields become null; the rest of the record is preserved.
    """
    reader = _get_recursive_reader(spark).options(header=True, escape='"')
    if schema is not None:
        raw_df = reader.schema(columns(**dict.fromkeys(schema.names, STRING))).csv(
            folder
        )
        return cast_columns(raw_df, get_field_types(schema))
    raw_df = reader.option("enforceSchema", False).csv(folder)
    inferred_types = raw_df.agg(*map(inferred_type, raw_df.columns)).first()
    return cast_columns(
        raw_df, dict(zip(raw_df.columns, map(DataType.fromDDL, inferred_types)))
    )


def read_json_arrays(
    spark: SparkSession, folder: str, expected_schema: StructType = StructType()
) -> tuple[DataFrame, DataFrame]:
    """Read files that each contain a single JSON array of objects.

    Returns two DataFrames: one row per object, and the ``file_path`` of each rejected file, such
    as a truncated download or an error page. Rejected files contribute no records. The schema is
    inferred from all objects, but fields in ``expected_schema`` are always present with their
    declared types.
    """
    documents_df = read_whole_files(spark, folder)
    text = F.ltrim(F.col("content").cast("string"), F.lit("\N{BYTE ORDER MARK}"))
    staging_path = f"{create_scratch_folder(spark)}/lines"
    # A JSON array is not splittable across tasks, so stage its objects as JSON Lines first.
    (
        documents_df.select(
            relative_path(spark, folder).alias("file_path"),
            json_text.parse_document(text, "array<string>").alias("elements"),
        )
        .selectExpr(
            "if(elements IS NULL, 'rejected', 'object') AS kind",
            "explode(coalesce(filter(elements, e -> startswith(e, '{')), array(file_path))) value",
        )
        .write.partitionBy("kind")
        .text(staging_path)
    )
    objects_path = f"{staging_path}/kind=object"
    rejected_path = f"{staging_path}/kind=rejected"
    for partition_path in (objects_path, rejected_path):
        filesystem.make_folder(spark, partition_path)

    schema = _merge_inferred_fields(
        expected_schema, _infer_json_schema(spark, objects_path)
    )
    record = F.from_json("value", schema).cast(_sanitize_field_names(schema))
    records_df = spark.read.text(objects_path).select(F.inline(F.array(record)))
    return records_df, spark.read.text(rejected_path).toDF("file_path").union(
        _list_empty_files(spark, folder)
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files, which Spark scans skip. Subfolders are searched in parallel."""
    find_empty = partial(
        file_tasks.find_empty_files, filesystem.qualify_path(spark, folder)
    )
    entry_schema = "file_path string, is_folder boolean"
    return (
        spark.range(0, 1, 1, 1)
        .selectExpr("'' AS file_path", "true AS is_folder")
        .mapInArrow(partial(find_empty, False), entry_schema)
        .repartition(get_parallelism(spark), "file_path")
        .mapInArrow(partial(find_empty, True), entry_schema)
        .filter("NOT is_folder")
        .select("file_path")
    )


def _infer_json_schema(spark: SparkSession, folder: str) -> StructType:
    if not filesystem.list_names(spark, folder):
        return StructType()
    # JSON keys may differ only by case, which requires a case-sensitive session.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.option("mode", "DROPMALFORMED").json(folder).schema


def _merge_inferred_fields(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively extend the declared type with fields found only in the inferred type."""
    if isinstance(declared, ArrayType) and isinstance(inferred, ArrayType):
        return ArrayType(
            _merge_inferred_fields(declared.elementType, inferred.elementType)
        )
    if isinstance(declared, StructType) and isinstance(inferred, StructType):
        inferred_types = get_field_types(inferred)
        merged_types = {
            f.name: _merge_inferred_fields(f.dataType, inferred_types.pop(f.name, None))
            for f in declared
        }
        return columns(**merged_types, **inferred_types)
    return declared


def _sanitize_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        sanitized_schema = StructType()
        for field in data_type:
            name = sanitize_column_name(field.name, sanitized_schema.names)
            sanitized_schema.add(name, _sanitize_field_names(field.dataType))
        return sanitized_schema
    return data_type
