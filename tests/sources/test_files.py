import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from smeltline.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from smeltline.sources import landing, readers
from tests.building import at, write_files
from tests.comparing import assert_same_rows

FILES_SCHEMA = "file_path string, content string"
SCHEMA = columns(id=BIGINT, text=STRING, at=TIMESTAMP, price=DOUBLE)
ROWS = [
    (2**63 - 1, ' "Té", \\ ', at(microseconds=1), 0.1),
    (-1, "#", None, 1e-300),
    (None, None, None, None),
]


def test_named_files_round_trip(spark, frame, tmp_path):
    source_df = frame(SCHEMA, ROWS).withColumn("key", F.expr("id IS NULL"))
    path = F.format_string("a b/%s.csv", "key")
    assert landing.write_csv_files(source_df, str(tmp_path), "key", path) == 2
    result_df = readers.read_csv(spark, str(tmp_path), SCHEMA)
    assert_same_rows(
        readers.with_file_lineage(result_df, str(tmp_path), "path"),
        [(*row, "a b/false.csv" if row[0] else "a b/true.csv") for row in ROWS],
    )


def test_batches_round_trip_with_inferred_schema(spark, frame, tmp_path):
    landing.write_csv_batches(frame(SCHEMA, ROWS), str(tmp_path), F.expr("id IS NULL"))
    result_df = readers.read_csv(spark, str(tmp_path))
    assert result_df.schema == SCHEMA
    assert_same_rows(result_df, ROWS)


def test_landing_preserves_bytes_and_copies_only_new_files(spark, frame, tmp_path):
    files = {"a/one.csv": "\ufeffid\r\n1", "a/two.csv": "new"}
    assert (
        landing.land_files(frame(FILES_SCHEMA, files.items()), str(tmp_path / "staged"))
        == 2
    )
    target = write_files(tmp_path / "landed", {"a/two.csv": "old"})

    assert landing.copy_new_files(spark, str(tmp_path / "staged"), target) == 1

    landed = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "landed/a").iterdir()
    }
    assert landed == {"one.csv": files["a/one.csv"], "two.csv": "old"}


@pytest.mark.parametrize("path", ["../outside.csv", "/outside.csv", "a/_hidden.csv"])
def test_landing_rejects_path_traversal_and_hidden_files(frame, tmp_path, path):
    with pytest.raises(PythonException, match="leaves the folder"):
        landing.land_files(
            frame(FILES_SCHEMA, [(path, "x")]), str(tmp_path / "landing")
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_json_schema_is_inferred_from_all_records(spark, tmp_path):
    # Synthetic responses, three of which are malformed.
    files = {
        "a.json": '\ufeff[{"code": 1, "area": {"km2": 5}},\n {"Code": "x"}]',
        "cut.json": '[{"code": "lost", "never": 1}, {"co',
        "empty.json": "",
        "a b/deep/empty.json": "",
        "a b/_SUCCESS": "",
    }
    folder = write_files(tmp_path, files)
    records, rejected = readers.read_json_arrays(
        spark, folder, columns(code=STRING, name=STRING)
    )
    assert records.columns == ["code", "name", "Code_2", "area"]
    assert_same_rows(records, [("1", None, None, {"km2": 5}), (None, None, "x", None)])
    assert_same_rows(
        rejected, [("cut.json",), ("empty.json",), ("a b/deep/empty.json",)]
    )


def test_reading_empty_folder_returns_no_rows(spark, tmp_path):
    assert_same_rows(readers.read_csv(spark, str(tmp_path), SCHEMA), [])
    for df in readers.read_json_arrays(spark, str(tmp_path), SCHEMA):
        assert_same_rows(df, [])


def test_copy_batches_multiple_small_files_per_task(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "8m"})
    staging = write_files(
        tmp_path / "staged", {f"{index}.csv": "id\n" for index in range(40)}
    )
    partition_counts, original_run = [], landing._run

    def spy_run(task, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_run(task, df)

    monkeypatch.setattr(landing, "_run", spy_run)
    assert landing.copy_new_files(spark, staging, str(tmp_path / "landed")) == 40
    assert 1 < partition_counts[0] <= spark.sparkContext.defaultParallelism
