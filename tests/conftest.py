import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltline.operators import ordering
from smeltline.scratch import Workspace
from smeltline.session import build_session, changed_settings
from tests.odd_rows import write_with_edge_cases


def pytest_configure() -> None:
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root folder of the test datasets, available at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest datasets, each as a folder of two files: the original rows and edge cases."""
    target_dir = tmp_path_factory.mktemp("data")
    write_with_edge_cases(data_root / "sf0.001", target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def larger_data_dir(data_root: Path) -> str:
    """Datasets with enough rows to measure the quality of a model or an estimate."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """A factory that creates a DataFrame from a schema and row tuples."""

    def create_df(schema: StructType | str, rows: Iterable[tuple]) -> DataFrame:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [dict(zip(struct.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    return Workspace.create(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def small_skew(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable auto-broadcast and forced skew joins, and treat a few thousand rows as skewed."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def small_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the minimum slice size so that keys with a few dozen rows are split across tasks."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
