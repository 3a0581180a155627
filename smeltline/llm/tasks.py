"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from smeltline.functions.names import quoted
from smeltline.scratch import get_scratch_root
from smeltline.sources import filesystem

# Intermediate arrays take tens of bytes per character, so this size keeps them in the CPU cache.
SLICE_BYTES = 256 * 1024
BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already configured.

    Spark reads the batch size at query execution time, so the setting is left on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source)
    folder = filesystem.make_temporary_folder(
        spark, get_scratch_root(spark), f"{_PACKAGE_NAME}-"
    )
    path = f"{folder}/{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
    filesystem.write_new_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(
        filesystem.qualify_path(spark, path).replace(" ", "%20")
    )
    _prepared_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def column(name: Column | str) -> Column:
    """Resolve a string as a literal column name, or return a Column unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(column(text)), F.lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice of whole texts at a time."""
    prepare_session(SparkSession.active())

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield pa.concat_arrays(
                [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
            )
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(sanitize_text(text))


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across stages, and their allocators would otherwise retain each
    stage's peak memory. Switching Arrow to the system allocator lets it and NumPy reuse each
    other's freed memory.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield contiguous slices of whole texts, exceeding ``slice_bytes`` by at most one text."""
    # Add a fixed per-row overhead, since even an empty text produces a result row.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pack rows into batches of about ``BATCH_BYTES``."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        binary_values = (
            value for value in row.values() if isinstance(value, bytes | np.ndarray)
        )
        buffered_bytes += 256 + sum(memoryview(value).nbytes for value in binary_values)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the element ``offsets``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
