"""Tables that persist a stream's accumulated state while keeping writes and lookups cheap.

Rows are bucketed by id, so a batch reads only the buckets it touches. Each batch is written to its
own slot partition. Slots are organized into levels for tiered compaction: when a level is full,
its slots are compacted into a single slot on the next level and can be reused. As a result, each
row is rewritten once per level, the slot count grows logarithmically with the batch count, and the
active slots can be derived from the batch id alone.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltline.functions.names import quoted, quote_identifiers
from smeltline.operators.columns import conform_to_schema, create_empty_df
from smeltline.operators.joins import semi_join
from smeltline.schemas import BIGINT, BOOLEAN, INT, columns
from smeltline.sources import filesystem, tables
from smeltline.streaming.batch_tables import BATCH
from smeltline.streaming.runner import check_target_is_new

SLOTS_PER_LEVEL = 16
# Ids increase over time, so bucketing id ranges round-robin keeps each batch in few buckets.
BUCKETS = 64
IDS_PER_RUN = 2**20

_STAMP = "_stamp"


@dataclass(frozen=True)
class StateTable:
    """Streaming state stored in the table ``<name>_slots`` and exposed as the view ``name``.

    Batch ids must be consecutive from 0, and the latest batch may be replayed. The id column must
    not be null. If ``keys`` is set, it must include the id column, and each batch is an upsert that
    replaces all rows for the keys it writes. Otherwise, batches are appended.
    """

    spark: SparkSession
    name: str
    folder: str
    schema: StructType
    id_column: str
    keys: tuple[str, ...] = ()

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        id_column: str,
        keys: Sequence[str] = (),
        checkpoint: str | None = None,
    ) -> "StateTable":
        """Get or create the table. Reject a new ``checkpoint`` if the table already has rows."""
        location = tables.get_default_location(spark, f"{name}_slots")
        table = cls(spark, name, location, schema, id_column, tuple(keys))
        if checkpoint:
            check_target_is_new(spark, checkpoint, location)
        if not tables.table_exists(spark, name):
            partition_columns = ["_slot", "_bucket"]
            tables.register_table(
                spark,
                f"{name}_slots",
                location,
                table._stored_schema,
                partition_columns,
            )
            last_batch_id = max(
                (marker["batch"] for marker in table._stamps().values()), default=0
            )
            slot = last_batch_id % SLOTS_PER_LEVEL
            table._show(
                _get_slots_before(last_batch_id)
                + ([slot] if table._holds(slot, last_batch_id) else [])
            )
        return table

    def last_write(self) -> tuple[int, Any]:
        """Return the last committed batch's id and ``position``, or ``(-1, None)`` if none."""
        markers = [
            marker for slot, marker in self._stamps().items() if slot < SLOTS_PER_LEVEL
        ]
        return max(
            ((marker["batch"], marker["position"]) for marker in markers),
            default=(-1, None),
        )

    def write(
        self,
        rows: DataFrame,
        batch_id: int,
        deleted_keys: DataFrame | None = None,
        position: Any = None,
    ) -> DataFrame:
        """Write ``rows`` as the given batch and return them as read back from storage.

        ``deleted_keys`` lists the keys whose rows should be deleted. ``position`` is stored with
        the batch as JSON, for jobs that track their own source offsets.
        """
        self._merge_full_levels(batch_id)
        changes = conform_to_schema(rows, self.schema).withColumn(
            "_removed", F.lit(False)
        )
        if deleted_keys is not None:
            changes = changes.union(
                conform_to_schema(deleted_keys, self.schema).select("*", F.lit(True))
            )
        slot = batch_id % SLOTS_PER_LEVEL
        if self._holds(slot, batch_id):
            self._show(_get_slots_before(batch_id))
        self._fill(slot, changes.withColumn(BATCH, F.lit(batch_id)), batch_id, position)
        self._show([*_get_slots_before(batch_id), slot])
        return self._visible(self._read([slot]))

    def lookup(
        self, lookup_keys: DataFrame, on: Sequence[str], before: int
    ) -> DataFrame:
        """Semi-join the state prior to batch ``before`` with ``lookup_keys`` on the given keys."""
        self._merge_full_levels(before)
        stored = self._read(_get_slots_before(before))
        if before:
            stored = stored.filter(self._near(lookup_keys))
        return self._visible(self._latest(semi_join(stored, lookup_keys, on)))

    @property
    def _stored_schema(self) -> StructType:
        return columns(
            self.schema, _removed=BOOLEAN, **{BATCH: BIGINT}, _slot=INT, _bucket=INT
        )

    @property
    def _bucket(self) -> str:
        return f"int(pmod({quoted(self.id_column)} div {IDS_PER_RUN}, {BUCKETS})) AS _bucket"

    @property
    def _age(self) -> str:
        return f"rank() OVER (PARTITION BY {quote_identifiers(self.keys)} ORDER BY {BATCH} DESC) AS _age"

    def _latest(self, stored: DataFrame) -> DataFrame:
        return (
            stored.selectExpr("*", self._age).filter("_age = 1")
            if self.keys
            else stored
        )

    def _visible(self, stored: DataFrame) -> DataFrame:
        return stored.filter("NOT _removed").select(*map(quoted, self.schema.names))

    def _near(self, lookup_keys: DataFrame) -> str:
        """Build a predicate that prunes to the lookup ids' buckets and the id range within each."""
        id_column = quoted(self.id_column)
        ranges = lookup_keys.groupBy(F.expr(self._bucket)).agg(
            F.min(id_column), F.max(id_column)
        )
        predicates = [
            f"_bucket = {bucket} AND {id_column} BETWEEN {min_id} AND {max_id}"
            for bucket, min_id, max_id in ranges.collect()
        ]
        return " OR ".join(predicates) or "false"

    def _read(self, slots: Sequence[int]) -> DataFrame:
        if not slots:
            return create_empty_df(self.spark, self._stored_schema)
        stored = tables.read_table(self.spark, f"{self.name}_slots")
        return stored.filter(F.col("_slot").isin(*slots))

    def _merge_full_levels(self, batch_id: int) -> None:
        """Compact full levels to free slots for a batch. Compacted batches are never replayed."""
        if batch_id == 0 or batch_id % SLOTS_PER_LEVEL:
            return
        old_slots = {*_get_slots_before(batch_id - 1), SLOTS_PER_LEVEL - 1}
        new_slots = _get_slots_before(batch_id)
        (target_slot,) = set(new_slots) - old_slots
        if not self._holds(target_slot, batch_id):
            self._fill(
                target_slot,
                self._latest(self._read(sorted(old_slots - set(new_slots)))),
                batch_id,
            )
        self._show(new_slots)

    def _fill(
        self, slot: int, rows: DataFrame, batch_id: int, position: Any = None
    ) -> None:
        """Overwrite a slot that no reader is using, writing its commit marker last."""
        slot_path = f"{self.folder}/_slot={slot}"
        table = tables.quote_identifier(f"{self.name}_slots")

        def list_partition_specs() -> list[str]:
            names = filesystem.list_names(self.spark, slot_path)
            return [
                f"PARTITION (_slot={slot}, {n})"
                for n in names
                if n.startswith("_bucket=")
            ]

        if old_partitions := list_partition_specs():
            self.spark.sql(
                f"ALTER TABLE {table} DROP IF EXISTS {', '.join(old_partitions)}"
            )
        (
            conform_to_schema(rows, StructType(self._stored_schema.fields[:-2]))
            .selectExpr("*", self._bucket)
            .hint("rebalance", "_bucket")
            .sortWithinPartitions("_bucket", quoted(self.id_column))
            .write.option("partitionOverwriteMode", "static")
            .parquet(slot_path, mode="overwrite", partitionBy="_bucket")
        )
        if new_partitions := list_partition_specs():
            self.spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new_partitions)}"
            )
        marker = json.dumps({"batch": batch_id, "position": position})
        filesystem.write_new_text(self.spark, f"{slot_path}/{_STAMP}", marker)

    def _stamp(self, slot: int) -> dict | None:
        text = filesystem.read_text(self.spark, f"{self.folder}/_slot={slot}/{_STAMP}")
        return text and json.loads(text)

    def _holds(self, slot: int, batch_id: int) -> bool:
        return (self._stamp(slot) or {}).get("batch") == batch_id

    def _stamps(self) -> dict[int, dict]:
        names = filesystem.list_names(self.spark, self.folder)
        slots = [
            int(name.removeprefix("_slot="))
            for name in names
            if name.startswith("_slot=")
        ]
        return {slot: marker for slot in slots if (marker := self._stamp(slot))}

    def _show(self, slots: Sequence[int]) -> None:
        """Point the view at ``slots``. Skip ranking for a single slot, as it has no stale rows."""
        rank_expr = self._age if self.keys and len(slots) > 1 else "1 AS _age"
        command = "ALTER" if tables.table_exists(self.spark, self.name) else "CREATE"
        self.spark.sql(f"""
            {command} VIEW {tables.quote_identifier(self.name)} AS
            SELECT {quote_identifiers(self.schema.names)}
            FROM (
                SELECT *, {rank_expr} FROM {tables.quote_identifier(f"{self.name}_slots")}
                WHERE _slot IN ({", ".join(map(str, slots)) or "NULL"}))
            WHERE _age = 1 AND NOT _removed""")


def _get_slots_before(batch_id: int) -> list[int]:
    """Return the slots that contain all batches before ``batch_id``.

    Each digit of the id in base ``SLOTS_PER_LEVEL`` is the number of active slots on that level.
    """
    slots, level_start = [], 0
    while batch_id:
        batch_id, digit = divmod(batch_id, SLOTS_PER_LEVEL)
        slots += range(level_start, level_start + digit)
        level_start += SLOTS_PER_LEVEL
    return slots
