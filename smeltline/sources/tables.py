"""Manage Parquet tables in the session catalog, identified as ``namespace.table``.

Parquet has no transactions, and Spark cannot overwrite a table while reading from it. Overwrites
therefore use a blue-green swap between two folders in the namespace, ``<table>.a`` and
``<table>.b``: write to the inactive folder, then point the catalog at it. New data can be derived
from the existing table, and a failed write leaves the table unchanged. Only these two folders are
ever overwritten. Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from smeltline.functions.names import quoted, quote_identifiers, string_literal
from smeltline.operators.columns import conform_to_schema
from smeltline.sources import filesystem

_BLUE_GREEN_SUFFIXES = (".a", ".b")
_STAMP_FILE = "_stamp"
# Completion markers for regular, stamped and streaming writes, respectively.
_WRITE_MARKERS = ("_SUCCESS", _STAMP_FILE, "_spark_metadata")


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated table or namespace name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def ensure_schema(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist.

    Tables stored at ``location`` by an earlier session are re-registered, so jobs also work
    with a non-persistent catalog.
    """
    if spark.catalog.databaseExists(quote_identifier(namespace)):
        return
    location_clause = f" LOCATION {string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)}{location_clause}"
    )
    for table, folder in _discover_tables(
        spark, _get_namespace_location(spark, namespace)
    ).items():
        _register_from_files(spark, f"{namespace}.{table}", folder)


def ensure_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create an empty table if it does not exist.

    An existing table keeps its data and schema, even if its catalog entry has been lost.
    """
    if table_exists(spark, name):
        return
    namespace_folder, table = get_default_location(spark, name).rsplit("/", 1)
    if existing_folder := _discover_tables(spark, namespace_folder).get(table):
        _register_from_files(spark, name, existing_folder)
    _create_table(
        spark,
        name,
        existing_folder or f"{namespace_folder}/{table}{_BLUE_GREEN_SUFFIXES[0]}",
        schema,
    )


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register the Parquet files in ``folder`` as an external table if it does not exist.

    Without ``schema``, columns and partitions are inferred from the files. With ``schema``, any
    missing columns are added to an existing table.
    """
    if not table_exists(spark, name):
        _create_table(spark, name, folder, schema, partition_by)
    elif schema and (
        added_fields := _get_added_fields(read_table(spark, name).schema, schema)
    ):
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} ADD COLUMNS ({StructType(added_fields).toDDL()})"
        )


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(quote_identifier(name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table so that writes from streams or other sessions are visible."""
    spark.catalog.refreshTable(quote_identifier(name))
    return spark.table(quote_identifier(name))


def preview_table(spark: SparkSession, name: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows from a table, preserving its schema."""
    return read_table(spark, name).limit(num_rows)


def overwrite_table(
    df: DataFrame,
    name: str,
    schema: Literal["replace", "merge"] = "replace",
    partition_by: Sequence[str] = (),
    stamp: int | None = None,
) -> DataFrame:
    """Overwrite or create a table and return a DataFrame that reads the written data.

    With ``schema="merge"``, existing columns keep their order and types, columns missing from
    ``df`` are filled with nulls, and new columns are appended. ``stamp`` is stored alongside the
    data so that incremental jobs can track progress with :func:`get_table_stamp`.

    Readers see either the old data or the new data. If the table is partitioned, or a column is
    dropped or changes type, the table is briefly unavailable between the drop and the rename.
    """
    if schema not in ("replace", "merge"):
        raise ValueError(f"schema must be 'replace' or 'merge', not {schema!r}")
    spark = df.sparkSession
    metadata = _describe_table(spark, name) if table_exists(spark, name) else None
    old_schema = read_table(spark, name).schema if metadata else None
    if metadata and schema == "merge":
        df = conform_to_schema(
            df, StructType(old_schema.fields + _get_added_fields(old_schema, df.schema))
        )

    is_first_active = metadata and metadata["location"].endswith(
        _BLUE_GREEN_SUFFIXES[0]
    )
    folder = (
        get_default_location(spark, name)
        + _BLUE_GREEN_SUFFIXES[1 if is_first_active else 0]
    )
    (
        df.write.option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", stamp is None)
        .parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    )
    if stamp is not None:
        filesystem.write_new_text(spark, f"{folder}/{_STAMP_FILE}", str(stamp))

    schema_prefix = old_schema and StructType(df.schema.fields[: len(old_schema)])
    if not metadata:
        _create_table(spark, name, folder, df.schema, partition_by)
    elif (
        not (partition_by or metadata.get("partition_columns"))
        and schema_prefix.simpleString() == old_schema.simpleString()
    ):
        if len(df.schema) > len(old_schema):
            register_table(spark, name, folder, df.schema)
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} SET LOCATION {string_literal(folder)}"
        )
    else:
        # The catalog cannot apply this change in place, so swap in a fully built staging table.
        staging_table = f"{name}_{uuid.uuid4().hex}"
        _create_table(spark, staging_table, folder, df.schema, partition_by)
        spark.sql(f"DROP TABLE {quote_identifier(name)}")
        spark.sql(
            f"ALTER TABLE {quote_identifier(staging_table)} RENAME TO {quote_identifier(name)}"
        )
    return spark.table(quote_identifier(name))


def overwrite_and_count(df: DataFrame, name: str) -> int:
    """Overwrite a table and return the row count observed during the write."""
    observation = Observation()
    overwrite_table(df.observe(observation, F.expr("count(*) AS rows")), name)
    return observation.get["rows"]


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name and filling missing columns with nulls."""
    spark = df.sparkSession
    schema = read_table(spark, name).schema
    if extra_fields := _get_added_fields(schema, df.schema):
        raise ValueError(
            f"{name} has no column {', '.join(field.name for field in extra_fields)}"
        )
    if filesystem.exists(spark, f"{get_table_location(spark, name)}/_spark_metadata"):
        raise ValueError(
            f"{name} is written by a stream; readers would not see appended rows"
        )
    conform_to_schema(df, schema).write.insertInto(quote_identifier(name))


def get_table_stamp(spark: SparkSession, name: str) -> int | None:
    """Return the stamp stored with the table's data, or ``None`` if there is no table or stamp."""
    if not table_exists(spark, name):
        return None
    text = filesystem.read_text(
        spark, f"{get_table_location(spark, name)}/{_STAMP_FILE}"
    )
    return None if text is None else int(text)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's current storage location."""
    return _describe_table(spark, name)["location"]


def get_default_location(spark: SparkSession, name: str) -> str:
    """Return the default table path, ``<namespace location>/<table>``."""
    namespace, _, table = name.rpartition(".")
    return f"{_get_namespace_location(spark, namespace or spark.catalog.currentDatabase())}/{table}"


def _get_namespace_location(spark: SparkSession, namespace: str) -> str:
    return spark.catalog.getDatabase(quote_identifier(namespace)).locationUri


def _describe_table(spark: SparkSession, name: str) -> dict:
    (row,) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON"
    ).collect()
    return json.loads(row[0])


def _discover_tables(spark: SparkSession, namespace_folder: str) -> dict[str, str]:
    """Map each table under a namespace to its blue-green folder with the latest completed write."""
    completed_writes = [
        (finished_at, entry.rpartition(".")[0], f"{namespace_folder}/{entry}")
        for entry in filesystem.list_names(spark, namespace_folder)
        if entry.endswith(_BLUE_GREEN_SUFFIXES)
        for marker in _WRITE_MARKERS
        if (
            finished_at := filesystem.get_modification_time(
                spark, f"{namespace_folder}/{entry}/{marker}"
            )
        )
    ]
    return {table: folder for _, table, folder in sorted(completed_writes)}


def _register_from_files(spark: SparkSession, name: str, folder: str) -> None:
    """Register a table from its data files. If there are none, leave creation to its job."""
    try:
        _create_table(spark, name, folder, schema=None)
    except AnalysisException:
        if any(
            not entry.startswith("_") for entry in filesystem.list_names(spark, folder)
        ):
            raise


def _get_added_fields(
    old_schema: StructType, new_schema: StructType
) -> list[StructField]:
    existing_names = {name.lower() for name in old_schema.names}
    return [
        field
        for field in new_schema.toNullable()
        if field.name.lower() not in existing_names
    ]


def _create_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType | None,
    partition_by: Sequence[str] = (),
) -> None:
    filesystem.make_folder(spark, folder)
    columns_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
    partition_clause = (
        f"PARTITIONED BY ({quote_identifiers(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} {columns_ddl} USING parquet {partition_clause}"
        f" LOCATION {string_literal(filesystem.qualify_path(spark, folder))}"
    )
    if partition_by or (
        schema is None and _describe_table(spark, name).get("partition_columns")
    ):
        spark.catalog.recoverPartitions(quote_identifier(name))
