"""Temporal joins and sessionization that avoid a Cartesian product within each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.names import quoted, quote_identifiers
from smeltline.functions.times import time_bucket
from smeltline.operators.joins import broadcast_if_small, enrich
from smeltline.operators.ordering import Ordering, previous_non_null
from smeltline.operators.partitioning import get_parallelism
from smeltline.scratch import materialize

MAX_SHORT_HISTORY = 128

# Epoch microseconds offset by _TICK_ORIGIN stay within [0, 2 ** _TICK_BITS) for 70,000 years.
_TICK_BITS = 62
_TICK_ORIGIN = 2 ** (_TICK_BITS - 1)


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    seconds: int,
) -> DataFrame:
    """Left-join on ``keys`` where the left and right ``time_cols`` are at most ``seconds`` apart.

    The join key includes a time bucket of twice the tolerance, so only nearby rows are compared.
    """
    left_time, right_time = time_cols
    bucket_width = 2 * seconds
    bucket_bounds = ", ".join(
        f"floor((unix_seconds({quoted(right_time)}) + {offset}) / {bucket_width})"
        for offset in (-seconds, seconds)
    )
    diff_micros = (
        f"abs(unix_micros({quoted(left_time)}) - unix_micros({quoted(right_time)}))"
    )
    return enrich(
        left.withColumn("_cell", time_bucket(left_time, bucket_width)),
        right.selectExpr("*", f"explode(sequence({bucket_bounds})) AS _cell"),
        [*keys, "_cell"],
        condition=f"{diff_micros} <= {seconds * 1_000_000}",
    ).drop("_cell")


def with_session_start(
    df: DataFrame, ordering: Ordering, gap_seconds: int
) -> DataFrame:
    """Add ``session_start``. A key starts a new session after a gap longer than ``gap_seconds``.

    ``ordering`` must sort each key's rows by timestamp first and must not leave any ties.
    """
    time_col = quoted(ordering.order[0])
    same_session = (
        f"unix_micros({time_col}) - unix_micros(_before) <= {gap_seconds * 1_000_000}"
    )
    with_starts = ordering.scan(
        df, {"_before": previous_non_null(time_col)}
    ).withColumn("_start", F.expr(f"if({same_session}, NULL, {time_col})"))
    return ordering.scan(
        with_starts, {"_earlier_start": previous_non_null("_start")}
    ).selectExpr(
        *map(quoted, df.columns), "coalesce(_start, _earlier_start) AS session_start"
    )


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    max_short_history: int = MAX_SHORT_HISTORY,
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Add each fact's point-in-time ``version``, a struct of ``valid_from`` and ``value_cols``.

    A fact matches its key's version with ``valid_from <= time_col < valid_to``, where a null
    ``valid_to`` is open-ended. Unmatched facts get null. Overlaps are resolved by the latest
    ``valid_from`` and then the greatest ``value_cols``, so facts are never duplicated.

    Keys with few versions use a regular range join. For keys with a long history, that would
    compare every fact with every version, so they use a sort-merge by time instead.

    Choosing the strategy requires a version count per key. If ``versions`` comes from a
    materialized history with about as many intervals per key, pass it as ``derived_from`` to avoid
    computing ``versions`` just for the count. Both strategies give the same result.
    """
    is_valid = (
        f"{quoted(key)} IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
    )
    intervals = versions.filter(is_valid).selectExpr(
        quoted(key),
        "valid_to",
        f"struct(valid_from, {quote_identifiers(value_cols)}) AS version",
    )
    history = intervals if derived_from is None else derived_from.filter(is_valid)
    hot_keys = (
        history.groupBy(key)
        .count()
        .filter(F.col("count") > max_short_history)
        .select(key)
    )
    if hot_keys.isEmpty():
        return _join_by_range(facts, intervals, key, time_col)

    hot_keys = broadcast_if_small(hot_keys)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [enrich(df, hot_keys, [key], how) for df in (facts, intervals)]

    range_joined = _join_by_range(
        *filter_inputs("left_anti"), key, time_col, follows_join=True
    )
    return range_joined.unionByName(
        _join_by_sort_merge(*filter_inputs("left_semi"), key, time_col)
    )


def _join_by_range(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    follows_join: bool = False,
) -> DataFrame:
    """Flatten each key's short history into non-overlapping periods and range-join the facts."""
    periods = (
        intervals.groupBy(key)
        .agg(F.expr("collect_list(struct(version, valid_to)) AS spans"))
        .selectExpr(
            "*",
            "array_sort(array_union(spans.version.valid_from, spans.valid_to)) AS bounds",
        )
        .selectExpr(
            quoted(key),
            """inline(transform(bounds, (since, i) -> struct(
                since AS _since,
                get(bounds, i + 1) AS _until,
                array_max(filter(spans, span -> span.version.valid_from <= since
                    AND (span.valid_to IS NULL OR since < span.valid_to)).version) AS version)))""",
        )
        .filter("version IS NOT NULL")
    )
    in_period = f"_since <= {quoted(time_col)} AND (_until IS NULL OR {quoted(time_col)} < _until)"
    joined = enrich(
        facts, periods, [key], condition=in_period, follows_join=follows_join
    )
    return joined.drop("_since", "_until")


def _join_by_sort_merge(
    facts: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Sort facts and version changes together by time, and forward-fill the version onto facts."""
    changes = _resolve_versions_at_boundaries(history.distinct(), key).selectExpr(
        quoted(key), f"since AS {quoted(time_col)}", "struct(version) AS _change"
    )
    # Changes have a null ``_fact``, so they sort before facts with the same timestamp. The hash
    # also acts as a salt that spreads a skewed timestamp across tasks.
    salted_facts = facts.withColumn("_fact", F.hash(*map(quoted, facts.columns)))
    timeline = materialize(salted_facts.unionByName(changes, allowMissingColumns=True))
    return (
        Ordering.of(timeline, [key], [time_col, "_fact"])
        .scan(timeline, {"_last_change": previous_non_null("_change")}, is_stored=True)
        .filter("_fact IS NOT NULL")
        .select(*map(quoted, facts.columns), "_last_change.version")
    )


def _resolve_versions_at_boundaries(intervals: DataFrame, key: str) -> DataFrame:
    """Return the effective version, if any, at the start and end of each of a key's intervals.

    Time is recursively halved into aligned blocks, as in a segment tree. An interval decomposes
    into at most two blocks per level, and a timestamp falls in exactly one block per level. An
    equi-join on blocks therefore finds the intervals covering a timestamp, regardless of overlap.
    """
    explode_levels = f"explode(sequence(0, {_TICK_BITS - 1})) AS level"
    num_partitions = get_parallelism(intervals.sparkSession)
    latest_per_block = (
        intervals.repartition(num_partitions)
        .selectExpr(
            quoted(key),
            "version",
            f"unix_micros(version.valid_from) + {_TICK_ORIGIN} AS start_tick",
            f"coalesce(unix_micros(valid_to), {_TICK_ORIGIN}) + {_TICK_ORIGIN} AS end_tick",
            explode_levels,
        )
        .selectExpr(
            "*",
            "-shiftright(-start_tick, level) AS low",
            "shiftright(end_tick, level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL))) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy(key, "level", "block")
        .agg(F.expr("max(version) AS version"))
    )
    boundary_blocks = (
        intervals.selectExpr(
            quoted(key), "explode(array(version.valid_from, valid_to)) AS since"
        )
        .filter("since IS NOT NULL")
        .distinct()
        .repartition(num_partitions, key, "since")
        .selectExpr("*", explode_levels)
        .selectExpr(
            "*", f"shiftright(unix_micros(since) + {_TICK_ORIGIN}, level) AS block"
        )
    )
    return (
        enrich(boundary_blocks, latest_per_block.hint("merge"), [key, "level", "block"])
        .filter("version IS NOT NULL OR level = 0")
        .groupBy(key, "since")
        .agg(F.expr("max(version) AS version"))
    )
