"""Executor-side code for listing files and writing files with explicit names.

Spark's writers generate their own file names. Where a name is part of the interface, tasks write
through PyArrow filesystems instead. Writes are idempotent: a retried task overwrites its files.
"""

import itertools
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs


class Folder:
    """A folder identified by a fully qualified path, such as ``hdfs://host/landing``."""

    def __init__(self, path: str):
        uri = re.sub(r"^s3[an]:", "s3:", quote(path, safe="/:@"))
        self._filesystem, self._root = fs.FileSystem.from_uri(uri)

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._filesystem.open_input_file(self._locate(relative_path))

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a hidden temporary file, renamed to the target path on success."""
        path = self._locate(relative_path)
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
        self._filesystem.create_dir(posixpath.dirname(path))
        with self._filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._filesystem.move(temp_path, path)

    def entries(
        self, subfolder: str | None, recursive: bool
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and ``FileInfo`` of each file and folder visible to Spark."""
        base_dir = self._locate(subfolder) if subfolder else self._root
        for info in self._filesystem.get_file_info(
            fs.FileSelector(base_dir, recursive=recursive)
        ):
            if _is_visible(path := info.path[len(self._root) :].lstrip("/")):
                yield path, info

    def _locate(self, relative_path: str) -> str:
        if not _is_visible(relative_path):
            raise ValueError(
                f"{relative_path!r} leaves the folder or would be hidden from Spark"
            )
        return f"{self._root}/{relative_path}"


def _is_visible(relative_path: str) -> bool:
    return all(
        part and not part.startswith((".", "_")) for part in relative_path.split("/")
    )


def find_empty_files(
    folder: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each ``is_folder`` row into its subfolders and empty files. Other rows pass through."""
    root = Folder(folder)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for subfolder in batch["file_path"].filter(batch["is_folder"]).to_pylist():
            entries = [
                {"file_path": path, "is_folder": not info.is_file}
                for path, info in root.entries(subfolder, recursive)
                if not info.size
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _build_file_count_batch(count: int) -> pa.RecordBatch:
    return pa.record_batch({"files": pa.array([count], pa.int64())})


def write_contents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``file_path``."""
    target = Folder(folder)
    for batch in batches:
        for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            with target.create(path) as stream:
                stream.write(content.as_buffer())
        yield _build_file_count_batch(batch.num_rows)


def copy_contents(
    source_folder: str, target_folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy the file at each row's ``file_path`` from ``source_folder`` to ``target_folder``."""
    source = Folder(source_folder)
    target = Folder(target_folder)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            with source.open(path) as source_file, target.create(path) as target_file:
                shutil.copyfileobj(source_file, target_file)
        yield _build_file_count_batch(batch.num_rows)


def write_lines(
    folder: str, header: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream consecutive rows sharing a ``file_path`` to that file. Each ``line`` must end in LF."""
    target, file_count = Folder(folder), 0
    for path, chunks in itertools.groupby(_pieces(batches), key=itemgetter(0)):
        with target.create(path) as stream:
            stream.write(header.encode())
            for _, chunk in chunks:
                stream.write(chunk)
        file_count += 1
    yield _build_file_count_batch(file_count)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        lines_per_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(lines_per_run, pa.scalar("", batch["line"].type))
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))
