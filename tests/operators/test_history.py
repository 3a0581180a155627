import random

import pytest

from smeltline.operators import history
from smeltline.plans.menu.layers import HISTORY_SCHEMA, MENU_DIMENSION
from tests.building import at
from tests.comparing import assert_same_rows, collect_rows

UPDATE_SCHEMA = "menu_item_id bigint, item_name string, price double"
NAN = float("nan")


def version(name, price, start_day, end_day=None, item=1):
    return (
        item,
        name,
        price,
        at(start_day),
        end_day and at(end_day),
        end_day is None,
        at(start_day),
    )


MERGE_CASES = {
    "new item": ([], ("Tea", 2.0), [version("Tea", 2.0, 5)]),
    "no change": ([version("Tea", 2.0, 1)], ("Tea", 2.0), [version("Tea", 2.0, 1)]),
    "new name": ([version("Tea", 2.0, 1)], (None, 2.0), [version(None, 2.0, 1)]),
    "new price and name": (
        [version("Tea", 2.0, 1)],
        ("Chai", 3.0),
        [version("Tea", 2.0, 1, 5), version("Chai", 3.0, 5)],
    ),
    "price becomes null": (
        [version("Tea", 2.0, 1)],
        ("Tea", None),
        [version("Tea", 2.0, 1, 5), version("Tea", None, 5)],
    ),
    "still not a number": (
        [version("Tea", NAN, 1)],
        ("Tea", NAN),
        [version("Tea", NAN, 1)],
    ),
    "only closed rows": (
        [version("Tea", 2.0, 1, 2)],
        ("Chai", 2.0),
        [version("Tea", 2.0, 1, 2), version("Chai", 2.0, 5)],
    ),
    "two current rows": (
        [version("Tea", 2.0, 1), version("Tea", None, 2)],
        ("Chai", None),
        [version("Tea", 2.0, 1, 5), version("Chai", None, 2)],
    ),
}


@pytest.mark.parametrize(
    ("stored", "update", "expected"), MERGE_CASES.values(), ids=MERGE_CASES
)
def test_scd_merge(frame, stored, update, expected):
    unaffected_rows = [
        version("Other", 1.0, 1, item=2),
        version("No id", 1.0, 1, item=None),
    ]
    updates_df = frame(UPDATE_SCHEMA, [(1, *update), (None, "No id", 9.0)])
    merged_df = history.apply_scd(
        frame(HISTORY_SCHEMA, stored + unaffected_rows),
        updates_df,
        MENU_DIMENSION,
        at(5),
    )
    assert_same_rows(merged_df, expected + unaffected_rows)


def reference_merge(versions, loads):
    for item_id, name, price, load_time, _ in loads:
        updated_in_place = False
        for index, (
            key,
            old_name,
            old_price,
            valid_from,
            _,
            is_current,
            row_timestamp,
        ) in enumerate(versions):
            if key == item_id and is_current and old_price == price:
                versions[index], updated_in_place = (
                    key,
                    name,
                    price,
                    valid_from,
                    None,
                    True,
                    row_timestamp,
                ), True
            elif key == item_id and is_current:
                versions[index] = (
                    key,
                    old_name,
                    old_price,
                    valid_from,
                    load_time,
                    False,
                    row_timestamp,
                )
        if not updated_in_place:
            versions.append((item_id, name, price, load_time, None, True, load_time))
    return versions


def test_batch_merge_matches_sequential_merges(frame, small_slices):
    rng = random.Random(3)
    stored = [
        version("Old", rng.choice([1.0, None]), 0, item=item_id)
        for item_id in range(0, 30, 2)
    ]
    loads = [
        (
            item_id,
            rng.choice(["Tea", None]),
            rng.choice([1.0] * 5 + [2.0, None]),
            at(day),
            None,
        )
        for day in range(1, 400)
        for item_id in {0, rng.randrange(30)}
    ]
    loads_df = frame(
        f"{UPDATE_SCHEMA}, valid_from timestamp, valid_to timestamp", loads
    )
    versions_df = history.collapse_into_versions(loads_df, MENU_DIMENSION, ["price"])
    merged_df = history.merge_versions(
        frame(HISTORY_SCHEMA, stored), versions_df, MENU_DIMENSION
    )
    assert_same_rows(merged_df, reference_merge(stored, loads))


def test_scd_supports_composite_key_and_multiple_tracked_columns(frame):
    dimension = history.Dimension(keys=("shop", "item"), tracked=("size", "price"))
    update_schema = "shop int, item int, size string, price double"
    validity_schema = "valid_from timestamp, valid_to timestamp, is_current boolean"
    stored = [(shop, 1, "S", 2.0, at(), None, True) for shop in (1, 2)]
    updates_df = frame(update_schema, [(1, 1, "S", 2.0), (2, 1, "L", 2.0)])
    merged_df = history.apply_scd(
        frame(f"{update_schema}, {validity_schema}", stored),
        updates_df,
        dimension,
        at(1),
    )
    assert sorted(collect_rows(merged_df.select("shop", "size", "is_current"))) == [
        (1, "S", True),
        (2, "L", True),
        (2, "S", False),
    ]
