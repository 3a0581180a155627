import random

import pytest

from smeltline.operators.ordering import Ordering
from smeltline.operators.temporal import (
    join_as_of,
    join_within_tolerance,
    with_session_start,
)
from tests.building import at
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("max_short_history", [1_000, 10])
def test_as_of_join_matches_python_reference(frame, small_slices, max_short_history):
    rng = random.Random(4)
    versions = [
        (2, at(-30_000), None, 0),
        (3, at(seconds=500), None, 1),
        (1, at(1), None, 2),
    ]
    for key in [1] * 300 + [2] * 40 + [3, 3, 4, None]:
        start = rng.randrange(1_000)
        duration = rng.choice([-1, 0, 1, 2, 3, 20])
        versions.append(
            (key, at(seconds=start), at(seconds=start + duration), rng.randrange(3))
        )
    timestamps = [
        None,
        at(2),
        at(-20_000),
        *(at(seconds=n / 2) for n in range(-4, 2_100)),
    ]
    facts = [(key, ts) for key in (1, 2, 3, 5, None) for ts in timestamps]

    def get_version_as_of(key, ts):
        valid_versions = [
            (valid_from, price)
            for version_key, valid_from, valid_to, price in versions
            if key
            and ts
            and version_key == key
            and valid_from <= ts
            and (valid_to is None or ts < valid_to)
        ]
        return max(valid_versions, default=(None, None))

    joined_df = join_as_of(
        frame("key int, at timestamp", facts),
        frame("key int, valid_from timestamp, valid_to timestamp, price int", versions),
        "key",
        "at",
        ["price"],
        max_short_history,
    )
    expected = [(*fact, *get_version_as_of(*fact)) for fact in facts]
    assert_same_rows(joined_df.select("key", "at", "version.*"), expected)


@pytest.fixture(scope="module")
def moments():
    rng = random.Random(5)
    keys = [1, 1, 2, None]
    return [
        (rng.choice(keys), at(seconds=rng.randrange(1_500) / 2)) for _ in range(400)
    ]


def test_join_within_tolerance_emits_each_pair_once(frame, moments):
    left, right = moments[:200], moments[200:]

    def find_matches(key, ts):
        return [
            t
            for right_key, t in right
            if key and right_key == key and abs(t - ts).total_seconds() <= 5
        ]

    joined_df = join_within_tolerance(
        frame("key int, a timestamp", left),
        frame("key int, b timestamp", right),
        ["key"],
        ("a", "b"),
        seconds=5,
    )
    assert_same_rows(
        joined_df, [(*row, t) for row in left for t in find_matches(*row) or [None]]
    )


def test_inactivity_gap_starts_new_session(frame, moments, small_slices):
    distinct_events = dict.fromkeys(moments)
    expected = []
    open_sessions = {}
    for key, ts in sorted(distinct_events, key=lambda row: row[1]):
        start_ts, last_ts = open_sessions.get(key, (ts, ts))
        open_sessions[key] = (
            ts if (ts - last_ts).total_seconds() > 5 else start_ts,
            ts,
        )
        expected.append((key, ts, open_sessions[key][0]))
    df = frame("key int, at timestamp", distinct_events)
    assert_same_rows(
        with_session_start(df, Ordering.of(df, ["key"], ["at"]), 5), expected
    )
