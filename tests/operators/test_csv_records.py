import pytest
from pyspark.sql import functions as F

from smeltline.operators import csv_records
from smeltline.schemas import BIGINT, STRING, columns
from tests.comparing import assert_same_rows


def test_resolves_columns_by_name_from_each_file_header(frame):
    contents = [
        'id,code\n1.0," a,b "\n2\n',
        "code,other,id\r\nX,Y,3\r\n",
        "ID\n4",
        "id\n",
        "",
    ]
    files = frame("content string", [(content,) for content in contents])
    parsed = csv_records.parse_files(files, columns(id=BIGINT, code=STRING))
    assert_same_rows(parsed, [(1, " a,b "), (2, None), (3, "X"), (None, None)])


def test_large_file_is_split_across_partitions(frame):
    records = [str(number) for number in range(4 * csv_records.LINES_PER_BLOCK + 1)]
    files = frame("content string", [("\n".join(["id", *records]),)])
    lines = csv_records.explode_lines(csv_records.split_files(files))
    assert_same_rows(lines, [("id", record) for record in records])
    assert lines.select(F.spark_partition_id()).distinct().count() > 1


def test_rejects_too_many_header_names(frame):
    headers = frame("header string", [("b,a",), ("a,c",), (None,)])
    assert csv_records.collect_header_names(headers) == ["a", "b", "c"]
    with pytest.raises(ValueError, match="more than 2"):
        csv_records.collect_header_names(headers, max_names=2)
