"""Writers for landing folders. All file writes run on the executors."""

import csv
import io
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.functions.csv_text import WRITE_OPTIONS, format_record
from smeltline.functions.names import quoted
from smeltline.session import small_file_settings
from smeltline.sources import file_tasks, filesystem
from smeltline.sources.readers import list_files


def _run(task: Callable, rows: DataFrame) -> int:
    counts_df = rows.mapInArrow(task, "files bigint")
    return counts_df.agg(F.sum("files")).collect()[0][0] or 0


def land_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``file_path`` in ``folder`` and return the file count."""
    target = filesystem.qualify_path(files.sparkSession, folder)
    filesystem.make_folder(files.sparkSession, target)
    return _run(
        partial(file_tasks.write_contents, target), files.select("file_path", "content")
    )


def copy_new_files(spark: SparkSession, source: str, target: str) -> int:
    """Copy files under ``source`` that are missing from ``target`` and return the file count."""
    filesystem.make_folder(spark, target)
    folders = [filesystem.qualify_path(spark, folder) for folder in (source, target)]
    with small_file_settings(spark):
        source_df = list_files(spark, source)
        target_df = list_files(spark, target)
        missing_df = source_df.join(target_df, "file_path", "left_anti")
        return _run(partial(file_tasks.copy_contents, *folders), missing_df)


def format_csv_header(names: Sequence[str]) -> str:
    """Format column names as a CSV header line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(names)
    return buffer.getvalue()


def write_csv_files(
    df: DataFrame,
    folder: str,
    file_key: str,
    file_path: Column,
    is_grouped: bool = False,
) -> int:
    """Write one CSV file with a header per ``file_key`` column value and return the file count.

    ``file_path`` derives the relative output path from that value. Each file contains the
    remaining columns and overwrites any existing file at that path. Rows are streamed, so a file
    need not fit in memory, but a single task writes it; use :func:`write_csv_batches` for skewed
    keys. Set ``is_grouped`` to skip the shuffle and sort if each file's rows are already
    contiguous within one partition.
    """
    target = filesystem.qualify_path(df.sparkSession, folder)
    filesystem.make_folder(df.sparkSession, target)
    names = [name for name in df.columns if name != file_key]
    fields = [quoted(name) for name in names]
    if not is_grouped:
        df = df.repartition(file_key).sortWithinPartitions(
            file_key, *map(F.asc_nulls_last, fields)
        )
    line = F.concat(format_record(fields), F.lit("\n"))
    lines_df = df.select(file_path.alias("file_path"), line.alias("line"))
    return _run(
        partial(file_tasks.write_lines, target, format_csv_header(names)), lines_df
    )


def write_csv_batches(df: DataFrame, folder: str, batch: Column) -> None:
    """Append CSV files with headers to ``batch=<value>`` partitions, using Spark-generated names.

    Rows are rebalanced, so large batches are split across multiple tasks and files.
    """
    rebalanced_df = df.withColumn("batch", batch).hint("rebalance", "batch")
    writer = rebalanced_df.write.partitionBy("batch").options(
        header=True, **WRITE_OPTIONS
    )
    writer.csv(folder, mode="append")
