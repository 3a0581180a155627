"""Source datasets, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from smeltline.schemas import (
    BIGINT,
    BINARY,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    columns,
)
from smeltline.scratch import staging_folder, create_scratch_folder
from smeltline.sources.landing import land_files
from smeltline.streaming.runner import MAX_BYTES_PER_BATCH

CENSUS_YEARS = (2022, 2020, 2015, 2010, 2000, 1990, 1980, 1970)

ORDER_LINE = columns(
    order_details_id=BIGINT, order_id=BIGINT, ordered_at=TIMESTAMP, item_id=BIGINT
)
MENU_ITEM = columns(
    menu_item_id=BIGINT, item_name=STRING, category=STRING, price=DOUBLE
)
MENU_VERSION = columns(
    menu_item_id=BIGINT,
    item_name=STRING,
    price=DOUBLE,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)
CENSUS_ROW = columns(
    source_rank=INT,
    cca3=STRING,
    country_territory=STRING,
    capital=STRING,
    continent=STRING,
    **{f"population_{year}": INT for year in CENSUS_YEARS},
    area_km2=INT,
    density_per_km2=DOUBLE,
    growth_rate=DOUBLE,
    world_population_percentage=DOUBLE,
)
CURRENCIES = ArrayType(columns(code=STRING, name=STRING, symbol=STRING))

# A landing folder archived as a table, one row per file.
FILE_ARCHIVE = columns(file_path=STRING, landed_at=TIMESTAMP, content=STRING)
# A topic archived as a table, one row per message.
MESSAGE_ARCHIVE = columns(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    partition_no=INT,
    msg_offset=BIGINT,
    msg_ts=TIMESTAMP,
    timestamp_type=INT,
)

SCHEMAS = {
    "order_details": ORDER_LINE,
    "order_files": FILE_ARCHIVE,
    "order_messages": MESSAGE_ARCHIVE,
    "priced_messages": MESSAGE_ARCHIVE,
    "menu_items": MENU_ITEM,
    "menu_versions": columns(MENU_VERSION, processed_timestamp=TIMESTAMP),
    "menu_snapshots": columns(
        MENU_ITEM, source_file=STRING, ingestion_timestamp=TIMESTAMP
    ),
    "menu_files": FILE_ARCHIVE,
    "population_rows": CENSUS_ROW,
    "country_records": columns(
        alpha3code=STRING,
        country_name=STRING,
        capital=STRING,
        region=STRING,
        currencies=CURRENCIES,
    ),
    "population_files": FILE_ARCHIVE,
    "country_files": FILE_ARCHIVE,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets, in the order given."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream, starting from its first file."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.schema(SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def extract_to_landing(spark: SparkSession, data_dir: str, name: str) -> str:
    """Extract a file archive into a new scratch folder and return the folder's path."""
    folder = create_scratch_folder(spark)
    land_files(load(spark, data_dir, name), folder)
    return folder


@contextmanager
def landed(spark: SparkSession, data_dir: str, name: str) -> Iterator[str]:
    """Like :func:`extract_to_landing`, but delete the folder when the context exits.

    Callers must write out any data they need from the files before then.
    """
    with staging_folder(spark) as folder:
        land_files(load(spark, data_dir, name), folder)
        yield folder
