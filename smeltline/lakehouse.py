"""Orchestrate the jobs over one storage root, where each job reads its upstream job's output."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltline.plans import setup
from smeltline.plans.events import bronze as event_bronze
from smeltline.plans.events import silver as event_silver
from smeltline.plans.events.publish import build_keyed_messages
from smeltline.plans.menu import layers as menu
from smeltline.plans.orders import bronze as order_bronze
from smeltline.plans.orders import silver as order_silver
from smeltline.plans.population import layers as population
from smeltline.plans.population import reports
from smeltline.plans.sales import facts
from smeltline.scratch import passing_tables, create_scratch_folder
from smeltline.session import (
    compact_timestamp_settings,
    small_file_settings,
    run_concurrently,
)
from smeltline.sources import filesystem, tables
from smeltline.sources.datasets import ORDER_LINE
from smeltline.sources.topics import Topic
from smeltline.streaming.csv_files import ignore_data_locality
from smeltline.streaming.csv_ingest import CsvIngestion, IngestRun
from smeltline.streaming.runner import AVAILABLE_NOW


@dataclass(frozen=True)
class Lakehouse:
    """Manage the ``bronze``, ``silver``, ``gold`` and ``population`` namespaces and checkpoints.

    Everything is stored under ``storage``. An optional name ``prefix`` isolates environments.
    """

    spark: SparkSession
    storage: str
    prefix: str = ""

    @classmethod
    def open(cls, spark: SparkSession, storage: str, prefix: str = "") -> "Lakehouse":
        """Create missing namespaces and tables, and register existing ones in the session catalog."""
        lakehouse = cls(spark, filesystem.qualify_path(spark, storage), prefix)
        setup.create_layers(
            spark, lakehouse.bronze, lakehouse.silver, lakehouse.storage
        )
        for namespace in (lakehouse.gold, lakehouse.population):
            tables.ensure_schema(spark, namespace, f"{lakehouse.storage}/{namespace}")
        lakehouse._order_ingestion().register()
        order_silver.silver_tables(spark, lakehouse.silver)
        event_silver.get_or_create_silver_tables(spark, lakehouse.silver)
        return lakehouse

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in scratch space, to run jobs without affecting real tables."""
        return cls.open(
            spark, create_scratch_folder(spark), f"scratch_{uuid.uuid4().hex}_"
        )

    @property
    def bronze(self) -> str:
        return f"{self.prefix}bronze"

    @property
    def silver(self) -> str:
        return f"{self.prefix}silver"

    @property
    def gold(self) -> str:
        return f"{self.prefix}gold"

    @property
    def population(self) -> str:
        return f"{self.prefix}population"

    def checkpoint(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to ``table``."""
        return f"{self.storage}/{self.prefix}checkpoints/{table}"

    def read(self, namespace: str, table: str) -> DataFrame:
        return tables.read_table(self.spark, f"{namespace}.{table}")

    def load_population(self, census_landing: str, country_landing: str) -> DataFrame:
        """Rebuild the population tables from two landing folders, and return the gold table."""
        return population.run_population_job(
            self.spark, census_landing, country_landing, self.population
        )

    def dashboard(self, continent_filter: str = reports.ALL) -> DataFrame:
        """Compute the population dashboard's counters and charts."""
        gold_df = self.read(self.population, population.GOLD_TABLE)
        return reports.dashboard(gold_df, continent_filter)

    def report(self, dataset: str, continent_filter: str = reports.ALL) -> DataFrame:
        """Return a dashboard dataset by its name in ``reports.DATASETS``."""
        gold_table = f"{self.population}.{population.GOLD_TABLE}"
        return reports.serve_dataset(self.spark, gold_table, dataset, continent_filter)

    def load_menu(self, landing: str, merged_at: datetime | None = None) -> DataFrame:
        """Load the landed menu, merge it into the price history, and return the updated history."""
        return menu.run_menu_job(
            self.spark, landing, self.bronze, self.silver, merged_at
        )

    def ingest_orders(
        self,
        landing: str,
        trigger: str = AVAILABLE_NOW,
        arrivals: DataFrame | None = None,
    ) -> IngestRun:
        """Append new order files from ``landing`` to the bronze table.

        ``arrivals`` can override ``landed_at`` per ``file_path``; it defaults to modification time.
        """
        return replace(self._order_ingestion(landing), arrivals=arrivals).run(trigger)

    def _order_ingestion(self, landing: str = "") -> CsvIngestion:
        checkpoint = self.checkpoint(order_bronze.BRONZE_TABLE)
        return order_bronze.create_order_ingestion(
            self.spark, landing, self.bronze, checkpoint
        )

    def refine_orders(self) -> DataFrame:
        """Upsert newly ingested order lines into the silver table and return it."""
        order_silver.refine_bronze(self._order_ingestion(), self.silver)
        return self.read(self.silver, order_silver.SILVER_TABLE)

    def withdraw_order_files(
        self, path_predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Roll back files whose relative path matches the predicate; return the silver table."""
        order_silver.withdraw_files(
            self._order_ingestion(), self.silver, path_predicate
        )
        return self.read(self.silver, order_silver.SILVER_TABLE)

    def build_sales(self) -> DataFrame:
        """Refresh and price the silver order lines; return the daily revenue table."""
        order_lines_df = self.refine_orders().select(*ORDER_LINE.names)
        history_df = menu.read_history(
            self.spark, f"{self.silver}.{menu.HISTORY_TABLE}"
        )
        with passing_tables(self.spark) as materialize_temp:
            menu_items_df = materialize_temp(
                menu.get_latest_updates(self.read(self.bronze, setup.MENU_TABLE))
            )
            priced_df = facts.build_categorised_lines(
                order_lines_df, history_df, menu_items_df, are_distinct=True
            )
            sales_df = tables.overwrite_table(
                priced_df, f"{self.gold}.{facts.SALES_TABLE}"
            )
        revenue_df = facts.compute_category_revenue(sales_df)
        return tables.overwrite_table(revenue_df, f"{self.gold}.{facts.REVENUE_TABLE}")

    def run_sales(
        self,
        order_landing: str,
        menu_landing: str,
        merged_at: datetime | None = None,
        arrivals: DataFrame | None = None,
    ) -> DataFrame:
        """Process landed order and menu files through all layers; return the daily revenue table.

        Orders and menu are only joined in gold, so their bronze and silver loads run concurrently.
        """

        def load_orders() -> None:
            self.ingest_orders(order_landing, arrivals=arrivals)
            self.refine_orders()

        spark = self.spark
        with compact_timestamp_settings(spark):
            with small_file_settings(spark), ignore_data_locality(spark):
                run_concurrently(
                    spark, load_orders, lambda: self.load_menu(menu_landing, merged_at)
                )
            return self.build_sales()

    def capture_raw(self, topic: Topic, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
        """Append a topic's new messages, unparsed, to the raw bronze table."""
        messages_df = topic.subscribe(self.spark)
        checkpoint = self.checkpoint(setup.RAW_EVENTS_TABLE)
        return event_bronze.capture_raw(messages_df, self.bronze, checkpoint, trigger)

    def capture_typed(
        self, topic: Topic, trigger: str = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Append a topic's new enriched messages to the typed bronze table."""
        messages_df = topic.subscribe(self.spark)
        checkpoint = self.checkpoint(event_bronze.TYPED_EVENTS_TABLE)
        return event_bronze.capture_typed(messages_df, self.bronze, checkpoint, trigger)

    def refine_events(self) -> tuple[DataFrame, DataFrame]:
        """Refine the newly captured messages; return the silver events and quarantine tables."""
        raw_table = f"{self.bronze}.{setup.RAW_EVENTS_TABLE}"
        checkpoint = self.checkpoint(event_silver.SILVER_TABLE)
        event_silver.refine_raw_events(self.spark, raw_table, self.silver, checkpoint)
        return (
            self.read(self.silver, event_silver.SILVER_TABLE),
            self.read(self.silver, event_silver.QUARANTINE_TABLE),
        )

    def recover_events(self) -> DataFrame:
        """Move messages quarantined for type mismatches to silver; return each message's outcome."""
        return event_silver.recover_events(self.spark, self.silver)

    def run_keyed_events(
        self, orders_df: DataFrame, topic: Topic
    ) -> tuple[DataFrame, DataFrame]:
        """Publish, ingest and refine order lines; return the silver events and quarantine tables."""
        topic.publish(build_keyed_messages(orders_df))
        self.capture_raw(topic)
        return self.refine_events()
