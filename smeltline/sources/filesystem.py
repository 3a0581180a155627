"""Helpers for folders and small metadata files on any Hadoop-compatible filesystem."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and without percent-encoding."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or ``None`` if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    return filesystem.getFileStatus(hadoop_path).getModificationTime()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its fully qualified path. Raise if it is not empty."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Like :func:`make_temporary_folder`, but delete the folder when the context exits."""
    folder = make_temporary_folder(spark, parent, prefix)
    try:
        yield folder
    finally:
        filesystem, hadoop_path = _resolve(spark, folder)
        filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    folder, file_name = path.rsplit("/", 1)
    filesystem, temp_path = _resolve(spark, f"{folder}/.{file_name}.{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not filesystem.rename(temp_path, _resolve(spark, path)[1]):
        raise FileExistsError(path)
