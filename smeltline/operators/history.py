"""Slowly changing dimension (SCD) operations, as pure functions that return an updated history.

A history table has the dimension's columns, followed by ``valid_from`` (inclusive), ``valid_to``
(exclusive, null while open), ``is_current`` and ``_processed_timestamp``. Comparisons are exact
and null-safe, and NaN equals NaN. A stored history may contain duplicates, null keys or multiple
current rows per key. Merging tolerates these issues but does not repair them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.names import quoted, quote_identifiers
from smeltline.functions.times import as_of_or_now
from smeltline.operators.aggregates import latest_per_key, union_all
from smeltline.operators.joins import enrich, anti_join
from smeltline.operators.ordering import Ordering, next_non_null, previous_non_null


@dataclass(frozen=True)
class Dimension:
    """A dimension's business keys, tracked (SCD Type 2) and overwritten (SCD Type 1) columns."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        return self.tracked + self.overwritten

    @property
    def has_key(self) -> str:
        """A SQL predicate checking that all key columns are non-null."""
        return " AND ".join(f"{quoted(key)} IS NOT NULL" for key in self.keys)


def _struct_matches_row(struct_col: str, columns: Sequence[str]) -> str:
    """Build a SQL predicate: ``struct_col`` is non-null and matches the row on ``columns``."""
    conditions = [f"{struct_col}.{quoted(name)} <=> {quoted(name)}" for name in columns]
    return f"({' AND '.join([f'{struct_col} IS NOT NULL', *conditions])})"


def _open_versions(
    updates: DataFrame, dimension: Dimension, as_of: datetime | None
) -> DataFrame:
    return updates.filter(dimension.has_key).select(
        *map(quoted, dimension.keys + dimension.values),
        as_of_or_now(as_of).alias("valid_from"),
        F.expr("timestamp(NULL) AS valid_to"),
        F.expr("true AS is_current"),
        F.expr("true AS is_first"),
    )


def _align_to_history(versions: DataFrame, history: DataFrame) -> DataFrame:
    timestamped = versions.withColumn("_processed_timestamp", F.col("valid_from"))
    return timestamped.selectExpr(*map(quoted, history.columns))


def _revise_current(
    history: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Extend or close each current row, given at most one incoming version per key.

    Closed rows make up most of a history and bypass the join.
    """
    is_open = f"is_current AND {dimension.has_key}"
    update_struct = (
        f"struct({quote_identifiers(dimension.values)}, valid_from, valid_to) AS _new"
    )
    tracked_unchanged = _struct_matches_row("_new", dimension.tracked)
    new_valid_to = f"if({tracked_unchanged}, _new.valid_to, _new.valid_from)"
    assignments = {
        "valid_to": f"coalesce({new_valid_to}, valid_to)",
        "is_current": f"{new_valid_to} IS NULL",
    } | {
        name: f"if({tracked_unchanged}, _new.{quoted(name)}, {quoted(name)})"
        for name in dimension.overwritten
    }
    current = enrich(
        history.filter(is_open),
        incoming.selectExpr(*map(quoted, dimension.keys), update_struct),
        dimension.keys,
    ).selectExpr(
        *(f"{assignments.get(c, quoted(c))} AS {quoted(c)}" for c in history.columns)
    )
    return history.filter(f"({is_open}) IS NOT TRUE").unionByName(current)


def merge_versions(
    history: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge later ``versions``, as produced by :func:`collapse_into_versions`, into a history.

    Each key's first new version extends current rows with matching tracked values and closes
    the rest. The result is equivalent to applying the underlying loads sequentially.
    """
    first = versions.filter("is_first")
    inserts = anti_join(
        first, history.filter("is_current"), dimension.keys + dimension.tracked
    )
    return union_all(
        [
            _revise_current(history, first, dimension),
            _align_to_history(inserts, history),
            _align_to_history(versions.filter("NOT is_first"), history),
        ]
    )


def apply_scd(
    history: DataFrame,
    updates: DataFrame,
    dimension: Dimension,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge one update per key into a history, effective at ``as_of``.

    A change in a tracked column closes the current row and opens a new one at the same timestamp
    (Type 2). Otherwise the overwritten columns are updated in place (Type 1). Keys without an
    update are unchanged, and the operation is idempotent.
    """
    return merge_versions(history, _open_versions(updates, dimension, as_of), dimension)


def close_or_insert(
    history: DataFrame,
    updates: DataFrame,
    dimension: Dimension,
    as_of: datetime | None = None,
) -> DataFrame:
    """Close current rows whose tracked values changed, and insert keys that had no current row.

    Unlike :func:`apply_scd`, this inserts no new version for a closed row and skips Type 1 updates.
    """
    versions = _open_versions(updates, dimension, as_of)
    inserts = anti_join(versions, history.filter("is_current"), dimension.keys)
    updated = _revise_current(
        history, versions, Dimension(dimension.keys, dimension.tracked)
    )
    return updated.unionByName(_align_to_history(inserts, history))


def update_current(
    history: DataFrame, updates: DataFrame, dimension: Dimension, changed_col: str
) -> DataFrame:
    """Apply one Type 1 update per key to current rows, even if tracked columns differ.

    Adds a boolean ``changed_col`` column flagging rows whose overwritten values changed.
    """
    update_struct = f"struct({quote_identifiers(dimension.overwritten)}) AS _new"
    has_changed = (
        f"_new IS NOT NULL AND NOT {_struct_matches_row('_new', dimension.overwritten)}"
    )
    assignments = {
        name: F.expr(f"if(_new IS NULL, {quoted(name)}, _new.{quoted(name)})")
        for name in dimension.overwritten
    }
    current = enrich(
        history.filter("is_current"),
        updates.selectExpr(*map(quoted, dimension.keys), update_struct),
        dimension.keys,
    ).withColumns({changed_col: F.expr(has_changed), **assignments})
    closed = history.filter("is_current IS NOT TRUE").withColumn(
        changed_col, F.lit(False)
    )
    return closed.unionByName(current.drop("_new"))


def collapse_into_versions(
    states: DataFrame, dimension: Dimension, tiebreakers: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive states with equal tracked values into one version.

    ``states`` has the dimension's columns, ``valid_from`` and ``valid_to``. States with the same
    key and ``valid_from`` are deduplicated, keeping the highest by ``tiebreakers``. A version takes
    its overwritten values from the last state in its run and ends when the next run starts; the
    final version keeps its last state's ``valid_to``. ``is_first`` marks each key's first version.
    """
    valid_states = states.filter(dimension.has_key)
    ordering = Ordering.of(
        valid_states, dimension.keys, ["valid_from"], ties_merge=True
    )
    state_expr = f"struct({quote_identifiers(dimension.tracked)}, valid_from)"
    df = latest_per_key(valid_states, [*dimension.keys, "valid_from"], tiebreakers)
    df = ordering.scan(
        df,
        {"_before": previous_non_null(state_expr), "_after": next_non_null(state_expr)},
    )

    run_start = "struct(valid_from, _before IS NULL AS is_first)"
    df = df.selectExpr(
        "*",
        f"if({_struct_matches_row('_before', dimension.tracked)}, NULL, {run_start}) AS _start",
    )
    return (
        ordering.scan(df, {"_earlier_start": previous_non_null("_start")})
        .filter(f"NOT {_struct_matches_row('_after', dimension.tracked)}")
        .selectExpr(
            *map(quoted, dimension.keys),
            "coalesce(_start, _earlier_start).valid_from AS valid_from",
            *map(quoted, dimension.overwritten + dimension.tracked),
            "coalesce(_after.valid_from, valid_to) AS valid_to",
            "_after IS NULL AND valid_to IS NULL AS is_current",
            "coalesce(_start, _earlier_start).is_first AS is_first",
        )
    )


def repair_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild a history without null keys, duplicates, gaps or overlaps.

    Ties on ``valid_from`` are broken by the highest attribute values, then the latest end time.
    """
    states = history.withColumn("_is_open", F.col("valid_to").isNull())
    tiebreakers = [*dimension.values, "_is_open", "valid_to"]
    return collapse_into_versions(states, dimension, tiebreakers).drop("is_first")


def get_versions_as_of(
    history: DataFrame, dimension: Dimension, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each key's version at each timestamp (``as_of``), with a count of ``covering_rows``.

    Overlapping versions are resolved by the latest ``valid_from``, then the highest values.
    """
    return (
        history.filter(dimension.has_key)
        .filter(F.col("valid_from") <= F.lit(max(timestamps)))
        .filter(
            F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(min(timestamps)))
        )
        .withColumn("as_of", F.explode(F.lit(sorted(set(timestamps)))))
        .filter("valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)")
        .groupBy("as_of", *dimension.keys)
        .agg(
            F.expr(
                f"max(struct(valid_from, {quote_identifiers(dimension.values)})) AS _winner"
            ),
            F.expr("count(*) AS covering_rows"),
        )
        .selectExpr(
            "as_of",
            *map(quoted, dimension.keys),
            *(
                f"_winner.{quoted(name)}"
                for name in dimension.overwritten + dimension.tracked
            ),
            "_winner.valid_from",
            "covering_rows",
        )
    )
