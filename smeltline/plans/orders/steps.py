"""Individual steps of the order file jobs, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltline.functions.csv_text import is_non_blank_line
from smeltline.functions.names import quoted
from smeltline.functions.times import utc_date, week_start
from smeltline.operators.columns import cast_columns, offset_ids, with_constants
from smeltline.operators.csv_records import parse_files, get_source_names
from smeltline.operators.ranking import assign_chunks, compute_chunk_sizes
from smeltline.operators.sampling import sample_n
from smeltline.plans.orders import export
from smeltline.plans.orders.queries import ingest_in_single_run, ingest_in_stages
from smeltline.schemas import STRING, columns, get_field_types
from smeltline.scratch import Workspace, create_scratch_folder
from smeltline.sources import readers, tables
from smeltline.sources.datasets import ORDER_LINE, extract_to_landing, load
from smeltline.sources.landing import write_csv_batches
from smeltline.streaming import runner
from smeltline.streaming.csv_ingest import CsvIngestion


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_details")


def lines_with_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its assigned export chunk and batch ID."""
    chunked_df = assign_chunks(_load_orders(spark, data_dir), export.FILE_COUNT)
    return chunked_df.withColumn("batch_id", export.get_chunk_batch_id())


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path and row count of each file an export would write."""
    chunks_df = compute_chunk_sizes(_load_orders(spark, data_dir), export.FILE_COUNT)
    return chunks_df.select(export.get_chunk_path().alias("file_path"), "row_count")


def weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines to CSV partitioned by week and read them back with their folder name."""
    folder = create_scratch_folder(spark)
    week = F.coalesce(
        week_start(utc_date("ordered_at")).cast("string"), F.lit("unknown")
    )
    write_csv_batches(_load_orders(spark, data_dir), folder, week)
    batch_folder = F.substring_index(readers.relative_path(spark, folder), "/", 1)
    return readers.read_csv(spark, folder, ORDER_LINE).withColumn(
        "batch_folder", batch_folder
    )


def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag all order lines with their source and the schema change scenario's discount code."""
    discount_code = export.SCENARIOS["schema_change"].discount_code
    return with_constants(
        _load_orders(spark, data_dir),
        source_file="order_details",
        discount_code=discount_code,
    )


def rekeyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with the reload scenario's ID offset applied."""
    id_offset = export.SCENARIOS["reload"].id_offset
    return offset_ids(_load_orders(spark, data_dir), "order_details_id", id_offset)


def random_lines(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``n`` order lines uniformly from the whole table."""
    return sample_n(_load_orders(spark, data_dir), n, seed)


def discounted_extract(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the re-keyed extract that introduces a new column, without writing it to landing."""
    return export.sample_extract(_load_orders(spark, data_dir), "schema_change", seed)


def landed_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines as strings, then cast them. Values that fail to cast become null."""
    string_schema = columns(**dict.fromkeys(ORDER_LINE.names, STRING))
    raw_df = parse_files(
        load(spark, data_dir, "order_files").select("content"), string_schema
    )
    return cast_columns(raw_df, get_field_types(ORDER_LINE), zero_fractions=True)


def discovered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank lines in each file a stream discovers in the nested landing folders."""
    workspace = Workspace.create(spark)
    folder = extract_to_landing(spark, data_dir, "order_files")
    lines_df = runner.stream_folder(
        spark, folder, columns(value=STRING), "text", lineSep="\n"
    )
    lines_df = readers.with_file_lineage(lines_df, folder, "file_path").filter(
        is_non_blank_line("value")
    )
    runner.write_stream(
        lines_df, workspace.path("checkpoint"), table=workspace.table("lines")
    )
    stored_df = tables.read_table(spark, workspace.table("lines"))
    return stored_df.groupBy("file_path").agg(F.expr("count(*) AS line_count"))


def _profile_columns(ingestion: CsvIngestion) -> DataFrame:
    schema = ingestion.schema()
    profiles = [
        F.struct(
            F.lit(name),
            F.lit(field.dataType.simpleString()),
            F.count(quoted(field.name)),
        )
        for name, field in zip(get_source_names(schema), schema)
    ]
    profile_type = (
        "array<struct<column_name: string, data_type: string, filled_values: bigint>>"
    )
    bronze_df = tables.read_table(ingestion.spark, ingestion.table)
    return bronze_df.agg(F.array(*profiles).cast(profile_type).alias("all")).select(
        F.inline("all")
    )


def inferred_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest without declared types and return each column's inferred type and non-null count."""
    return _profile_columns(ingest_in_single_run(spark, data_dir, declared={}))


def evolved_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze table's columns after schema evolution across several ingestion runs."""
    ingestion, _ = ingest_in_stages(spark, data_dir)
    return _profile_columns(ingestion)
