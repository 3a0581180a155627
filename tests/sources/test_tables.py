from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from smeltline.schemas import INT, columns
from smeltline.sources import filesystem, tables
from tests.comparing import assert_same_rows

ID_SCHEMA = columns(id=INT)


def test_overwrite_can_read_from_target_table(spark, frame, work):
    name = work.table("counter")
    tables.overwrite_table(frame(ID_SCHEMA, [(0,)]), name)
    for _ in range(3):
        tables.overwrite_table(
            tables.read_table(spark, name).selectExpr("id + 1 AS id"), name
        )
    assert_same_rows(spark.table(name), [(3,)])


def test_failed_write_leaves_rows_and_stamp_unchanged(spark, frame, work):
    name = work.table("kept")
    tables.overwrite_table(frame(ID_SCHEMA, [(1,)]), name, stamp=7)
    failing_df = spark.range(9).select(
        F.raise_error(F.lit("lost")).cast("int").alias("id")
    )
    with pytest.raises(PySparkException):
        tables.overwrite_table(failing_df, name, stamp=8)
    assert_same_rows(tables.read_table(spark, name), [(1,)])
    assert tables.get_table_stamp(spark, name) == 7

    tables.ensure_schema(spark, f"{work.namespace}_next_session", work.path("tables"))
    assert_same_rows(spark.table(f"{work.namespace}_next_session.kept"), [(1,)])


def test_rows_and_stamp_are_committed_atomically(spark, frame, work, monkeypatch):
    tables.overwrite_table(frame(ID_SCHEMA, [(1,)]), work.table("totals"), stamp=1)
    monkeypatch.setattr(
        filesystem, "write_new_text", Mock(side_effect=InterruptedError)
    )
    with pytest.raises(InterruptedError):
        tables.overwrite_table(frame(ID_SCHEMA, [(2,)]), work.table("totals"), stamp=2)

    new_namespace = f"{work.namespace}_next_session"
    tables.ensure_schema(spark, new_namespace, work.path("tables"))
    assert_same_rows(spark.table(f"{new_namespace}.totals"), [(1,)])
    assert tables.get_table_stamp(spark, f"{new_namespace}.totals") == 1


def test_schema_merge_preserves_existing_columns_and_types(frame, work):
    name = work.table("grown")
    tables.overwrite_table(frame("id bigint, old string", [(1, "gone")]), name)
    for _ in range(2):
        merged = tables.overwrite_table(
            frame("new string, ID int", [("x", 2)]), name, "merge"
        )
        assert merged.dtypes == [("id", "bigint"), ("old", "string"), ("new", "string")]
        assert_same_rows(merged, [(2, None, "x")])
    assert tables.overwrite_table(frame(ID_SCHEMA, []), name).dtypes == [("id", "int")]


def test_adding_column_preserves_catalog_entry(spark, frame, work):
    name = work.table("grown")
    tables.overwrite_table(frame(ID_SCHEMA, [(1,)]), name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('team' = 'kitchen')")
    assert_same_rows(
        tables.overwrite_table(frame("id int, size int", [(2, 5)]), name), [(2, 5)]
    )
    assert_same_rows(
        spark.sql(f"SHOW TBLPROPERTIES {name} ('team')"), [("team", "kitchen")]
    )


def test_overwriting_external_table_preserves_original_files(spark, frame, work):
    name = work.table("external")
    folder = work.path("elsewhere")
    frame(ID_SCHEMA, [(1,)]).write.parquet(folder)
    tables.register_table(spark, name, folder)
    assert_same_rows(tables.overwrite_table(frame(ID_SCHEMA, [(2,)]), name), [(2,)])
    assert_same_rows(spark.read.parquet(folder), [(1,)])


def test_ensure_table_restores_latest_version_of_dropped_table(spark, frame, work):
    name = work.table("history")
    for version in (1, 2):
        tables.overwrite_table(frame(ID_SCHEMA, [(version,)]), name)
    spark.sql(f"DROP TABLE {name}")
    tables.ensure_table(spark, name, ID_SCHEMA)
    assert_same_rows(spark.table(name), [(2,)])


def test_appending_matches_columns_by_name(spark, frame, work):
    name = work.table("log")
    tables.ensure_table(spark, name, columns(ID_SCHEMA, size=INT))
    tables.append_table(frame("size int, id int", [(5, 1)]), name)
    tables.append_table(frame(ID_SCHEMA, [(2,)]), name)
    with pytest.raises(ValueError, match="no column colour"):
        tables.append_table(frame("colour string", [("red",)]), name)
    assert_same_rows(tables.read_table(spark, name), [(1, 5), (2, None)])
