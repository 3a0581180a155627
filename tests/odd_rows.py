"""Synthetic edge-case rows, many of them malformed, that are appended to the source datasets."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import at, make_event

BOM = "\N{BYTE ORDER MARK}"
NAN = float("nan")
# The smallest positive integer that a double cannot represent exactly.
LARGE_ID = 2**53 + 1
ITEM_ID = 7_000_000_001

_HEADER = "order_details_id,order_id,ordered_at,item_id"
_ORDER_FILES = {
    "odd/empty.csv": "",
    "odd/blank.csv": f"{BOM}\r\n  \n",
    "odd/header_only.csv": f"{_HEADER},never_filled\n\n",
    "odd/late header.csv": f"{BOM}\n\r\n{_HEADER}\r\n{LARGE_ID}.0,{LARGE_ID},2025-03-01 10:00:00,{ITEM_ID}.0",
    "odd/50%+[é]/reordered.csv": f"item_id,order_id,order_details_id\n{ITEM_ID},5,900001\n,5,900002\n",
    "odd/twice/a.csv": f"{_HEADER}\n900001,6,2025-03-02 23:30:00-02:00,1001\n",
    "odd/twice/b.csv": f"{_HEADER}\n900001,6,2025-03-02 23:30:00-02:00,1001\n",
    "odd/ragged.csv": f"{_HEADER}\n900003,7\n900004,7,,1001,surplus\n{_HEADER}\n,,,\n",
    "odd/mistyped.csv": f"{_HEADER}\n900005,7.5,2025-02-30 10:00:00,n/a\n{2**64}, 8,2025,+1001\n",
    "odd/quoted.csv": f'{_HEADER},discount_code\n"900006",8,,1001," A, ""B"" "\n'
    '900007,8,,1001,""\n',
    "odd/order_details.csv": f"{_HEADER}\n{LARGE_ID},1,,1001\n900001,1,,1001\n900008,1,,1001\n,1,,1\n",
    "odd/names.csv": "order_id,Order_Id,a.b c,order_id,_source_file\n9,10,1.5,11,x\n",
}

_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[" + make_event(1, 1001, at()) + b"]",
    make_event(1, 1001, at())[:-1],
    make_event(1, 1001, at()) + b" and more",
    make_event(1, 1001, at()) + b"," + make_event(2, 1001, at()),
    make_event(1, 1001, at()).replace(b'"', b"'"),
    make_event("7", 1001, at()),
    make_event(7, 7.0, at()),
    make_event(True, 1001, at()),
    make_event(2**63, 1001, at()),
    make_event({"item_id": 1}, [1001], at()),
    make_event(7, 1001, 1740787200),
    make_event(7, 1001, "2025-02-30T10:00:00Z"),
    make_event(7, 1001, "2025-03-01T10:00:00"),
    make_event(LARGE_ID, ITEM_ID, at(hours=10), price=4, discount_code=""),
    make_event(
        LARGE_ID, ITEM_ID, "2025-03-01T12:00:00+02:00", price=4.0, discount_code=" Ünï "
    ),
    make_event(LARGE_ID, ITEM_ID, "2025-03-01t10:30:00z", price="4", discount_code=10),
    make_event(
        LARGE_ID, ITEM_ID, at(hours=11, microseconds=1), item_name='A "b"\n', price=1e2
    ),
    make_event(
        -3,
        ITEM_ID,
        at(-20),
        item_name=None,
        price=None,
        extra={"order_id": 1, "list": []},
    ),
    b'\n{ "event_timestamp" : "2025-03-01T10:00:05Z", "item_id" : 1001, "Order_Id" : 1 }\n',
    make_event(1, 1001, at()) + b'],"x":[1',
    make_event(1, 1001, at()) + b'],"complete":true} junk',
    make_event(1, 1001, at()) + b'},"x":{"y":1',
    make_event(8, 1001, at(), discount_code="?").replace(b'"?"', b'{"a":1,"a":2}'),
    make_event(
        str(LARGE_ID), f"00{ITEM_ID}", at(hours=10), discount_code="OF THE COPY"
    ),
    make_event(-9.0, 1e3, 0, discount_code="MENDED"),
    make_event(float(2**53), 1001, at()),
    make_event(7.5, 1001, at()),
    make_event(" 7", "-7", at()),
    make_event(7, 1001, 10**10),
    make_event(7, 1001, 1740787200.0),
    make_event(7, 1001, "1740787200"),
]
_MESSAGES = [
    (None, payload, "odd", 0, 2**40 + index**2, at(hours=13, microseconds=index % 2), 1)
    for index, payload in enumerate(_PAYLOADS)
]


def _make_census_row(
    code: str | None, name: str | None, continent: str | None, population: int | None
) -> tuple:
    return (
        1,
        code,
        name,
        "Seat",
        continent,
        population,
        5,
        None,
        0,
        4,
        3,
        2,
        1,
        0,
        1.5,
        1.01,
        0.0,
    )


def _make_archive_rows(files: dict[str, str]) -> list[tuple]:
    return [(path, at(2), content) for path, content in files.items()]


EDGE_CASE_ROWS = {
    "order_details": [
        *[(LARGE_ID, LARGE_ID, at(hours=10), ITEM_ID)] * 3,
        (LARGE_ID, LARGE_ID, at(1), ITEM_ID),
        (LARGE_ID, LARGE_ID, at(2, microseconds=-1), ITEM_ID),
        (LARGE_ID + 1, LARGE_ID, at(2), ITEM_ID),
        (LARGE_ID + 2, LARGE_ID, None, ITEM_ID + 1),
        (-1, -1, None, None),
        (-2, -1, at(-21_000), 1001),
    ],
    "order_files": _make_archive_rows(_ORDER_FILES),
    "order_messages": _MESSAGES,
    "priced_messages": _MESSAGES,
    "menu_items": [
        (ITEM_ID, ' "Ünï", \\ 🍜\t', " grill", 0.1),
        (ITEM_ID + 1, None, None, NAN),
    ],
    "menu_versions": [
        *[(ITEM_ID, "first", 1.0, at(), at(2), False, at())] * 2,
        (ITEM_ID, "inside", 2.0, at(1), at(1, hours=1), False, at()),
        (ITEM_ID, None, None, at(1), at(1, hours=2), False, at()),
        (ITEM_ID, "backwards", 3.0, at(4), at(3), False, at()),
        (ITEM_ID, "current", 4.0, at(5), None, True, at()),
        (ITEM_ID, "also current", None, at(6), None, True, at()),
        (ITEM_ID + 1, "not a number", NAN, at(), None, True, at()),
        (ITEM_ID + 2, "closed", 1.0, at(), at(hours=12), False, at()),
        (None, "no id", 1.0, at(), None, True, at()),
    ],
    "menu_snapshots": [
        (ITEM_ID, "renamed", "Grill", 4.0, "a.csv", at(43)),
        (ITEM_ID, "loses", "Grill", 9.0, "a.csv", at(44)),
        (ITEM_ID, None, None, None, "b.csv", at(44)),
        (ITEM_ID + 1, "still not a number", None, NAN, "a.csv", at(44)),
        (ITEM_ID + 2, "back", "Grill", 1.0, "a.csv", at(44)),
        (None, "no id", None, 1.0, "a.csv", at(43, hours=12)),
    ],
    "menu_files": _make_archive_rows(
        {
            "odd/empty.csv": "",
            "odd/a b+%.csv": f'{BOM}\nid\r\n{ITEM_ID}," A, ""b"" ",,$9.5\r\n'
            "\r\n1001.0,x\r\n+5,x,y,1e1,z",
        }
    ),
    "population_rows": [
        _make_census_row(" ODDONE", "Oddland ", "All", 2**31 - 1),
        _make_census_row("ODDONE ", "Oddland", "All", 2**31 - 1),
        _make_census_row("ODDTWO", "Oddland", "\tBorlune", 2**31 - 1),
        _make_census_row("ODDTWO", "Évenland", "", None),
        _make_census_row("", "", None, -(2**31)),
        _make_census_row(None, "Nameless", "Nowhere", 1),
        (None,) * 17,
    ],
    "country_records": [
        ("ODDONE", "Oddland", "Seat", "North", []),
        (
            "ODDONE",
            "Oddland",
            "Seat",
            "North",
            [None, {"code": "ODD"}, {"code": "ODD"}],
        ),
        ("ODDONE", "Oddland", "Other seat", None, [{"code": "ODD"}]),
        ("oddtwo", None, None, None, None),
        (None,) * 5,
    ],
    "population_files": _make_archive_rows(
        {
            "odd/census.csv": f'any header\n1250.5, ODDFIL ,"Odd, Land",,Borlune,{2**31},many,-5\n'
        }
    ),
    "country_files": _make_archive_rows(
        {
            "odd/empty.json": "",
            "odd/no_records.json": "[ ]",
            "odd/object.json": '{"alpha3Code": "ODDFIL"}',
            "odd/cut.json": '[{"alpha3Code": "ODDFIL"}, {"alpha3',
            "odd/two.json": '[{"alpha3Code": "ODDFIL"}] [{"alpha3Code": "ODDFIL"}]',
            "odd/reopened.json": '[{"alpha3Code": "ODDFIL"}]],"x":[1',
            "odd/sparse.json": '[{}, {"alpha3Code": "ODDFIL", "Name": 1, "name": "\\u00d6dd",'
            ' "currencies": [null, {"code": "ODD", "rate": 2}]}]',
        }
    ),
}


def write_with_edge_cases(source: Path, target: Path) -> None:
    """Copy each dataset in ``source`` to a directory under ``target`` and add a file of edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_file = source / f"{name}.parquet"
        dataset_dir = target / f"{name}.parquet"
        dataset_dir.mkdir()
        shutil.copyfile(source_file, dataset_dir / "supplied.parquet")
        schema = pq.read_schema(source_file)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), dataset_dir / "odd.parquet"
        )
