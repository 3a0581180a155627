"""Join helpers that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltline.functions.names import quoted
from smeltline.scratch import materialize_and_measure

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Column names shared by both sides, or a mapping from left names to right names.
JoinKeys = Sequence[str] | Mapping[str, str]


def _normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def enrich(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
    condition: str | None = None,
    follows_join: bool = False,
    are_unique: bool = False,
) -> DataFrame:
    """Equi-join ``left`` to ``right``, adding the non-key columns of ``right``.

    Unmatched rows get nulls, and duplicate keys on the right fan out rows. Null keys match only if
    ``match_nulls`` is set. ``condition`` is an additional SQL predicate over both sides.

    Spark broadcasts ``right`` if it is small enough, and otherwise splits skewed keys across
    tasks. Skew join optimization requires a dedicated shuffle on both sides, which is missing when
    ``right`` was just grouped by the join key. Null-safe equality hashes differently from a
    grouping, so using it guarantees that the join gets its own shuffles.

    Consecutive joins on the same keys would also share a shuffle, disabling skew handling for
    both. Set ``follows_join`` on the second join to force a new shuffle.

    Set ``are_unique`` if the join keys are unique on both sides. There is then no skew, so a side
    that was just grouped by the key is not reshuffled unless ``match_nulls`` is set.
    """
    key_map = _normalize_join_keys(on)
    aliases = {
        name: f"_join_key_{index}" for index, name in enumerate(key_map.values())
    }
    right = right.withColumnsRenamed(aliases)
    if not match_nulls:
        right = right.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    operator = "=" if are_unique and not match_nulls else "<=>"
    predicates = [
        f"{quoted(name)} {operator} {aliases[other]}" for name, other in key_map.items()
    ]
    if follows_join:
        # Equal keys have equal hashes, so this predicate only affects partitioning.
        name, other = next(iter(key_map.items()))
        cast_key = (
            f"try_cast({aliases[other]} AS {left.schema[name].dataType.simpleString()})"
        )
        predicates.append(f"hash({quoted(name)}) = hash({cast_key})")
    if condition:
        predicates.append(f"({condition})")
    return left.join(right, F.expr(" AND ".join(predicates)), how).drop(
        *aliases.values()
    )


def _distinct_keys(df: DataFrame, on: JoinKeys) -> DataFrame:
    return df.selectExpr(*map(quoted, _normalize_join_keys(on).values())).distinct()


def semi_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality."""
    return enrich(left, _distinct_keys(right, on), on, "left_semi", match_nulls=True)


def anti_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    return enrich(left, _distinct_keys(right, on), on, "left_anti", match_nulls=True)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is at most ``max_bytes``.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other
    side of a join before switching to a broadcast. Larger results are returned without the hint.
    """
    result, size = materialize_and_measure(
        df, F.expr("sum(octet_length(to_json(struct(*))))")
    )
    return F.broadcast(result) if (size or 0) <= max_bytes else result
