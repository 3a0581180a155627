"""Run the jobs against a storage folder, or any query against a folder of datasets."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltline.lakehouse import Lakehouse
from smeltline.operators.columns import cast_columns
from smeltline.plans.events import publish
from smeltline.plans.orders import export
from smeltline.plans.population.reports import ALL, DATASETS
from smeltline.session import build_session
from smeltline.sources import readers
from smeltline.sources.datasets import MENU_ITEM, ORDER_LINE
from smeltline.sources.topics import FolderTopic, KafkaTopic, Topic
from smeltline.streaming.runner import AVAILABLE_NOW, TRIGGERS

QUERY_DOMAINS = ("population", "menu", "orders", "events", "sales")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


_OPTIONS = {
    "storage": dict(required=True, help="folder of all tables and checkpoints"),
    "prefix": dict(default="", help="prefix of the namespaces, such as dev_"),
    "census": dict(required=True, help="folder of census CSV files"),
    "directory": dict(required=True, help="folder of country JSON responses"),
    "continent": dict(
        default=ALL, help="the dashboard's selection (default: %(default)s)"
    ),
    "dataset": dict(required=True, choices=list(DATASETS)),
    "menu-landing": dict(required=True, help="landing folder of menu CSV files"),
    "files": dict(
        required=True, help="regular expression for whole paths in the landing folder"
    ),
    "landing": dict(required=True, help="landing folder of CSV files"),
    "staging": dict(
        required=True, help="folder that holds the files until all are written"
    ),
    "merged-at": dict(type=_instant, help="ISO time, UTC unless zoned; default: now"),
    "orders": dict(required=True, help="order lines: a .parquet path, or headed CSV"),
    "menu": dict(required=True, help="lookup menu: a .parquet path, or headed CSV"),
    "scenario": dict(choices=list(export.SCENARIOS), default="reload"),
    "lines": dict(type=int, help="publish this many random lines instead of all"),
    "seed": dict(type=int, default=0, help="another seed draws other lines"),
    "id-offset": dict(type=int, default=0, help="added to each order id"),
    "discount-code": dict(help="added to each message"),
    "trigger": dict(choices=TRIGGERS, default=AVAILABLE_NOW),
    "topic-folder": dict(
        help="a folder to use instead of the broker in SMELTLINE_KAFKA_*"
    ),
    "statement": dict(
        required=True, help="such as: SELECT * FROM silver.slv_menu_items"
    ),
    "query": dict(required=True, help="a name that list-queries shows"),
    "data": dict(required=True, help="folder of Parquet datasets"),
}
_STORAGE_OPTIONS = ("storage", "prefix")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions that run on a dataset folder, keyed by ``domain.name``."""
    queries = {}
    for domain in QUERY_DOMAINS:
        module = importlib.import_module(f"smeltline.plans.{domain}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(function).return_annotation is DataFrame:
                queries[f"{domain}.{name}"] = function
    return queries


def _open_lakehouse(spark: SparkSession, args: Arguments) -> Lakehouse:
    return Lakehouse.open(spark, args.storage, args.prefix)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines or menu items, casting known columns and leaving the rest unchanged."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    df = spark.read.parquet(path) if is_parquet else readers.read_csv(spark, path)
    column_types = {
        f.name: f.dataType for f in [*ORDER_LINE, *MENU_ITEM] if f.name in df.columns
    }
    return cast_columns(df, column_types, zero_fractions=True)


def _load_lines_to_publish(spark: SparkSession, args: Arguments) -> DataFrame:
    orders_df = _read(spark, args.orders)
    return (
        orders_df
        if args.lines is None
        else publish.sample_publishable_lines(orders_df, args.lines, args.seed)
    )


def _resolve_topic(args: Arguments) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder)
    if kafka_topic := KafkaTopic.from_environment(os.environ):
        return kafka_topic
    raise SystemExit("Give --topic-folder, or set SMELTLINE_KAFKA_SERVERS and _TOPIC.")


@_register_command(*_STORAGE_OPTIONS)
def setup(spark: SparkSession, args: Arguments) -> None:
    """Create the namespaces and empty target tables for the jobs."""
    _open_lakehouse(spark, args)


@_register_command(*_STORAGE_OPTIONS, "census", "directory")
def load_population(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the population tables, bronze to gold, from landed files."""
    return _open_lakehouse(spark, args).load_population(args.census, args.directory)


@_register_command(*_STORAGE_OPTIONS, "continent")
def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the population dashboard's counters and charts."""
    return _open_lakehouse(spark, args).dashboard(args.continent)


@_register_command(*_STORAGE_OPTIONS, "dataset", "continent")
def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Serve one of the dashboard's datasets from the stored gold table."""
    return _open_lakehouse(spark, args).report(args.dataset, args.continent)


@_register_command(*_STORAGE_OPTIONS, "landing", "merged-at")
def load_menu(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the landed menu and merge it into the price history."""
    return _open_lakehouse(spark, args).load_menu(args.landing, args.merged_at)


@_register_command("orders", "staging", "landing")
def export_orders(spark: SparkSession, args: Arguments) -> None:
    """Export all order lines as CSV batches and deliver the new ones to the landing folder."""
    export.export_batches(
        _read(spark, args.orders), args.staging, source_name=args.orders
    )
    export.land_export(spark, args.staging, args.landing)


@_register_command("orders", "landing", "scenario", "seed")
def land_extract(spark: SparkSession, args: Arguments) -> None:
    """Land a small, re-keyed random sample of the order lines as a new batch."""
    print(
        export.land_extract(
            _read(spark, args.orders), args.landing, args.scenario, args.seed
        )
    )


@_register_command(*_STORAGE_OPTIONS, "landing", "trigger")
def ingest_orders(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append newly landed order files to the bronze table and report per-batch progress."""
    ingest_run = _open_lakehouse(spark, args).ingest_orders(args.landing, args.trigger)
    ingest_run.query.awaitTermination()
    return ingest_run.progress()


@_register_command(*_STORAGE_OPTIONS)
def refine_orders(spark: SparkSession, args: Arguments) -> None:
    """Upsert newly ingested order lines into silver, quarantining invalid rows."""
    _open_lakehouse(spark, args).refine_orders()


@_register_command(*_STORAGE_OPTIONS)
def build_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Price the silver order lines, and rebuild the daily revenue table."""
    return _open_lakehouse(spark, args).build_sales()


@_register_command(*_STORAGE_OPTIONS, "landing", "menu-landing", "merged-at")
def run_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the sales pipeline, from landed order and menu files to the daily revenue table."""
    return _open_lakehouse(spark, args).run_sales(
        args.landing, args.menu_landing, args.merged_at
    )


@_register_command(*_STORAGE_OPTIONS, "files")
def withdraw_files(spark: SparkSession, args: Arguments) -> None:
    """Roll back incorrectly delivered order files from bronze and silver."""
    _open_lakehouse(spark, args).withdraw_order_files(
        lambda path: path.rlike(rf"\A(?:{args.files})\z")
    )


@_register_command("orders", "menu", "lines", "seed", "topic-folder")
def publish_enriched(spark: SparkSession, args: Arguments) -> None:
    """Publish order lines enriched with menu item names and prices."""
    orders_df = _load_lines_to_publish(spark, args)
    menu_df = _read(spark, args.menu)
    _resolve_topic(args).publish(publish.build_enriched_messages(orders_df, menu_df))


@_register_command(
    "orders", "id-offset", "discount-code", "lines", "seed", "topic-folder"
)
def publish_keyed(spark: SparkSession, args: Arguments) -> None:
    """Publish order lines as minimal messages, keyed by order."""
    orders_df = _load_lines_to_publish(spark, args)
    _resolve_topic(args).publish(
        publish.build_keyed_messages(orders_df, args.id_offset, args.discount_code)
    )


@_register_command("orders", "scenario", "seed", "topic-folder")
def publish_extract(spark: SparkSession, args: Arguments) -> None:
    """Publish a small, re-keyed random sample of the order lines."""
    orders_df = _read(spark, args.orders)
    _resolve_topic(args).publish(
        publish.build_extract_messages(orders_df, args.scenario, args.seed)
    )


@_register_command(*_STORAGE_OPTIONS, "topic-folder", "trigger")
def capture_raw(spark: SparkSession, args: Arguments) -> None:
    """Append a topic's new messages, unparsed, to the raw bronze table."""
    _open_lakehouse(spark, args).capture_raw(
        _resolve_topic(args), args.trigger
    ).awaitTermination()


@_register_command(*_STORAGE_OPTIONS, "topic-folder", "trigger")
def capture_typed(spark: SparkSession, args: Arguments) -> None:
    """Append a topic's new enriched messages to the typed bronze table."""
    _open_lakehouse(spark, args).capture_typed(
        _resolve_topic(args), args.trigger
    ).awaitTermination()


@_register_command(*_STORAGE_OPTIONS)
def refine_events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load newly captured raw messages into the silver events table, quarantining invalid ones."""
    events_df, _ = _open_lakehouse(spark, args).refine_events()
    return events_df


@_register_command(*_STORAGE_OPTIONS)
def recover_events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move messages quarantined only for id or timestamp type mismatches to silver."""
    return _open_lakehouse(spark, args).recover_events()


@_register_command(*_STORAGE_OPTIONS, "orders", "topic-folder")
def run_events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish order lines as keyed messages, ingest them into bronze and refine them to silver."""
    events_df, _ = _open_lakehouse(spark, args).run_keyed_events(
        _read(spark, args.orders), _resolve_topic(args)
    )
    return events_df


@_register_command(*_STORAGE_OPTIONS, "statement")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL over the stored tables."""
    _open_lakehouse(spark, args)
    return spark.sql(args.statement)


@_register_command("query", "data")
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one report, audit or job over a folder of datasets, in scratch space."""
    if not (query_fn := get_available_queries().get(args.query)):
        raise SystemExit(f"There is no query {args.query!r}; see list-queries.")
    return query_fn(spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("list-queries", help="Name and describe the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query_fn in get_available_queries().items():
            print(f"{name:45} {inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltline").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    handler, _ = _COMMANDS[args.command]
    if (result_df := handler(spark, args)) is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)
