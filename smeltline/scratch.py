"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there instead of to executor disks, so that losing an executor
loses nothing. Each folder is new, and is removed by the time its application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from smeltline.sources import filesystem
from smeltline.sources.tables import ensure_schema

_PREFIX = "smeltline-"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=_PREFIX))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the active :func:`scratch_scope` or application exits."""
    if scope := _scope.get():
        return scope.enter_context(staging_folder(spark))
    return filesystem.make_temporary_folder(spark, get_scratch_root(spark), _PREFIX)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch folders created in this context, including by nested calls."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for an empty staging folder that is deleted on exit."""
    return filesystem.temporary_folder(spark, get_scratch_root(spark), _PREFIX)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(df, f"{create_scratch_folder(df.sparkSession)}/rows")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialize` whose output is deleted when the context exits."""
    with staging_folder(spark) as folder:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid.uuid4().hex}")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@dataclass(frozen=True)
class Workspace:
    """An isolated folder and namespace for running a job without affecting production tables."""

    folder: str
    namespace: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        workspace = cls(create_scratch_folder(spark), f"scratch_{uuid.uuid4().hex}")
        ensure_schema(spark, workspace.namespace, workspace.path("tables"))
        return workspace

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"
