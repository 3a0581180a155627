"""Deduplicate landed order lines to their latest version and maintain daily totals.

Silver is built either from a stream of lines with ``file_path`` and ``landed_at`` columns (see
:func:`parse_archive_lines`) or from the stored bronze table, which also supports file rollback.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltline.functions.times import utc_date
from smeltline.operators.aggregates import union_all
from smeltline.operators.columns import conform_to_schema, create_empty_df
from smeltline.operators.csv_records import parse_files
from smeltline.operators.joins import enrich, semi_join, anti_join
from smeltline.operators.partitioning import cached
from smeltline.plans.sales.facts import ITEM_JOIN_KEYS
from smeltline.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    columns,
    select_fields,
)
from smeltline.scratch import materialize, passing_tables
from smeltline.sources import tables
from smeltline.sources.datasets import ORDER_LINE
from smeltline.streaming import runner
from smeltline.streaming.batch_tables import BATCH, BatchTable, FoldedTable
from smeltline.streaming.csv_ingest import CsvIngestion
from smeltline.streaming.state_tables import StateTable

SILVER_TABLE = "slv_order_lines"
QUARANTINE_TABLE = "slv_order_lines_quarantine"
DAILY_TOTALS_TABLE = "gld_daily_order_totals"

LINE_SCHEMA = columns(ORDER_LINE, discount_code=STRING)
LANDED_LINE_SCHEMA = columns(LINE_SCHEMA, file_path=STRING, landed_at=TIMESTAMP)
DAILY_TOTAL_SCHEMA = columns(order_date=DATE, line_count=BIGINT, list_value=DOUBLE)
_COUNTED_LINE_SCHEMA = columns(LANDED_LINE_SCHEMA, price=DOUBLE, copies=BIGINT)
_PRICE_COUNT_SCHEMA = columns(order_date=DATE, price=DOUBLE, lines=BIGINT)

_ID_COLUMN = "order_details_id"
_REQUIRED_COLUMNS = (_ID_COLUMN, "order_id", "item_id")
_WITHDRAWN_LINE_SCHEMA = columns(
    select_fields(LINE_SCHEMA, *_REQUIRED_COLUMNS), **{BATCH: BIGINT}
)
# Deduplication keeps the version of each line that sorts highest by these columns.
_PRECEDENCE_COLUMNS = [
    "landed_at",
    "file_path",
    "order_id",
    "item_id",
    "ordered_at",
    "discount_code",
]


def parse_archive_lines(files_df: DataFrame) -> DataFrame:
    """Parse order lines from a batch or streaming file archive."""
    return parse_files(files_df, LINE_SCHEMA).select(*LANDED_LINE_SCHEMA.names)


def select_bronze_lines(bronze_df: DataFrame) -> DataFrame:
    """Conform bronze rows to the landed order line schema."""
    lineage = {"file_path": F.col("_source_path"), "landed_at": F.col("_landed_at")}
    return conform_to_schema(bronze_df.withColumns(lineage), LANDED_LINE_SCHEMA)


def _with_rejection_reason(lines_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming the first missing required field, or null for valid lines."""
    checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in _REQUIRED_COLUMNS
    )
    return lines_df.withColumn("reason", F.expr(f"CASE {checks} END"))


def _get_latest_lines(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest new or existing line per ID, with a cumulative ``copies`` count."""
    payload_columns = [
        name
        for name in lines_df.columns
        if name not in (_ID_COLUMN, *_PRECEDENCE_COLUMNS)
    ]
    return (
        lines_df.withColumn("copies", F.lit(1))
        .unionByName(existing_df)
        .groupBy(_ID_COLUMN)
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS, *payload_columns)).alias("line"),
            F.sum("copies").alias("copies"),
        )
        .select(_ID_COLUMN, "line.*", "copies")
    )


def silver_tables(
    spark: SparkSession, namespace: str, checkpoint: str | None = None
) -> tuple[StateTable, BatchTable]:
    """Return the silver and quarantine tables, creating them if missing."""
    silver_schema = columns(LANDED_LINE_SCHEMA, copies=BIGINT)
    quarantine_schema = columns(LANDED_LINE_SCHEMA, reason=STRING)
    return (
        StateTable.named(
            spark,
            f"{namespace}.{SILVER_TABLE}",
            silver_schema,
            _ID_COLUMN,
            [_ID_COLUMN],
            checkpoint,
        ),
        BatchTable.named(
            spark, f"{namespace}.{QUARANTINE_TABLE}", quarantine_schema, checkpoint
        ),
    )


def _write_batch(
    silver: StateTable,
    quarantine: BatchTable,
    lines_df: DataFrame,
    batch_id: int,
    position: int | None = None,
) -> None:
    # Filter on nulls rather than the derived reason so Parquet can skip pages with only valid lines.
    rejected_df = lines_df.filter(
        " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    )
    quarantine.write(_with_rejection_reason(rejected_df), batch_id)
    valid_df = lines_df.dropna(subset=_REQUIRED_COLUMNS)
    latest_df = _get_latest_lines(
        valid_df, silver.lookup(valid_df, [_ID_COLUMN], before=batch_id)
    )
    silver.write(latest_df, batch_id, position=position)


def build_silver_lines(
    lines_df: DataFrame,
    namespace: str,
    checkpoint: str,
    trigger: str = runner.AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest version of each line into silver and quarantine lines with missing IDs.

    ``copies`` counts the versions seen. Neither table depends on file processing order.
    """
    silver, quarantine = silver_tables(lines_df.sparkSession, namespace, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _write_batch(silver, quarantine, batch_df, batch_id)

    return runner.for_each_batch(lines_df, process_batch, checkpoint, trigger)


def refine_bronze(ingestion: CsvIngestion, namespace: str) -> None:
    """Load newly committed bronze batches using the same rules as :func:`build_silver_lines`.

    Silver stores its read offset together with its rows, so an interrupted run is safe to retry.
    """
    silver, quarantine = silver_tables(ingestion.spark, namespace)
    bronze = ingestion.stored()
    for table in (bronze, quarantine):
        table.finish_deleting()
    last_batch_id, position = silver.last_write()
    start = position or 0
    end = runner.count_committed_batches(ingestion.spark, ingestion.checkpoint)
    if start < end:
        new_df = bronze.read(before=end).filter(F.col(BATCH) >= start)
        _write_batch(
            silver,
            quarantine,
            select_bronze_lines(new_df),
            last_batch_id + 1,
            position=end,
        )


def withdraw_files(
    ingestion: CsvIngestion, namespace: str, path_predicate: Callable[[Column], Column]
) -> None:
    """Roll back files matching ``path_predicate`` from the bronze, silver and quarantine tables.

    Silver ends up as if only the remaining files had been loaded. The ingestion still tracks the
    withdrawn paths, so they are not reingested. Bronze determines what to roll back and is
    modified last, so an interrupted run is safe to retry.
    """
    refine_bronze(ingestion, namespace)
    silver, quarantine = silver_tables(ingestion.spark, namespace)
    bronze, (last_batch_id, position) = ingestion.stored(), silver.last_write()
    if not bronze.read().filter(F.col(BATCH) >= (position or 0)).isEmpty():
        raise ValueError(
            "Finish the last ingestion first: it would bring the files back."
        )

    lines_df = select_bronze_lines(bronze.read()).dropna(subset=_REQUIRED_COLUMNS)
    is_withdrawn = path_predicate(F.col("file_path")).eqNullSafe(True)
    in_selected_file = path_predicate(F.col("_source_path"))
    with passing_tables(ingestion.spark) as write_temp_table:
        withdrawn_df = write_temp_table(
            conform_to_schema(
                bronze.read().filter(in_selected_file), _WITHDRAWN_LINE_SCHEMA
            )
        )
        affected_ids_df = withdrawn_df.dropna(subset=_REQUIRED_COLUMNS).select(
            _ID_COLUMN
        )
        if not affected_ids_df.isEmpty():
            remaining_df = semi_join(
                lines_df.filter(~is_withdrawn), affected_ids_df, [_ID_COLUMN]
            )
            restored_df = write_temp_table(
                _get_latest_lines(
                    remaining_df, create_empty_df(ingestion.spark, silver.schema)
                )
            )
            removed_ids_df = anti_join(
                affected_ids_df.distinct(), restored_df, [_ID_COLUMN]
            )
            silver.write(restored_df, last_batch_id + 1, removed_ids_df, position)
        quarantine.delete(is_withdrawn)
        bronze.delete(in_selected_file, found=withdrawn_df)


def build_rollback_report(withdrawn_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each pre-rollback silver line as kept, restored or removed.

    ``withdrawn_df`` holds the pre-rollback lines from the withdrawn files, and ``after_df`` is
    silver after the rollback. A rollback never adds IDs, so all other lines in it already existed.
    """
    previous_df = withdrawn_df.selectExpr(
        _ID_COLUMN, f"{_ID_COLUMN} AS withdrawn_id", "file_path AS withdrawn_path"
    )
    return enrich(
        after_df, previous_df, [_ID_COLUMN], "full", are_unique=True
    ).selectExpr(
        f"nvl({_ID_COLUMN}, withdrawn_id) AS {_ID_COLUMN}",
        """CASE
            WHEN file_path IS NULL THEN 'removed'
            WHEN withdrawn_path IS NULL THEN 'kept'
            ELSE 'restored'
        END AS action""",
        *LINE_SCHEMA.names[1:],
        "file_path",
        "nvl(copies, 0) AS copies",
        "withdrawn_path",
    )


def maintain_daily_totals(
    lines_df: DataFrame,
    menu: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = runner.AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally maintain each day's line count and total value at menu prices.

    A corrected line retracts its previous version's contribution, even from a different day. The
    state is a line count per day and price, so retractions accumulate no floating-point error.
    """
    spark = lines_df.sparkSession
    line_state = StateTable.named(
        spark,
        f"{table}_lines",
        _COUNTED_LINE_SCHEMA,
        _ID_COLUMN,
        [_ID_COLUMN],
        checkpoint,
    )
    count_state = FoldedTable.named(
        spark, f"{table}_by_price", _PRICE_COUNT_SCHEMA, checkpoint
    )
    tables.ensure_table(spark, table, DAILY_TOTAL_SCHEMA)
    prices_df = menu.select("menu_item_id", "price")

    def to_count_deltas(df: DataFrame, weight: int) -> DataFrame:
        order_date = utc_date("ordered_at").alias("order_date")
        return df.select(order_date, "price", F.lit(weight).alias("lines"))

    def update_counts(
        counts_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        previous_df = materialize(
            line_state.lookup(batch_df, [_ID_COLUMN], before=batch_id)
        )
        latest_df = line_state.write(
            _get_latest_lines(enrich(batch_df, prices_df, ITEM_JOIN_KEYS), previous_df),
            batch_id,
        )
        count_dfs = [
            counts_df,
            to_count_deltas(previous_df, -1),
            to_count_deltas(latest_df, 1),
        ]
        updated_df = (
            union_all(count_dfs)
            .groupBy("order_date", "price")
            .agg(F.expr("sum(lines) AS lines"))
        )
        return updated_df.filter("lines > 0")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            counts_df = count_state.fold(
                lambda state_df: update_counts(state_df, batch_df, batch_id), batch_id
            )
        totals_df = counts_df.groupBy("order_date").agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("coalesce(sum(lines * price), 0) AS list_value"),
        )
        tables.overwrite_table(totals_df, table)

    return runner.for_each_batch(
        lines_df.dropna(subset=_REQUIRED_COLUMNS), process_batch, checkpoint, trigger
    )
