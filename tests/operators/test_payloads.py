import json
import random

import pytest
from pyspark.sql.types import ArrayType

from smeltline.operators.payloads import explode_json_fields, parse_json
from smeltline.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, columns
from tests.comparing import assert_same_rows

SCHEMA = columns(id=BIGINT, name=STRING, price=DOUBLE, paid=BOOLEAN)
VALID_VALUES = {
    "id": ["7", "0", "-12", str(2**63 - 1)],
    "name": ['"Tea"', '""', '" é$1 "', '"a\\"b\\n"', '"{"', json.dumps("é🍜/\\")],
    "price": ["7.50", "3", "1e2", "0.1"],
    "paid": ["true", "false"],
}
MISTYPED_VALUES = [
    "null",
    '"7"',
    "7.0",
    str(2**63),
    "[1]",
    '{"id": 1}',
    '{"a": 1, "a": 2}',
]
MALFORMED_VALUES = ["007", "1.", "NaN", "'a'", '"\t"', r'"\x"', r'"\u12"']
# Suffixes that could close and reopen a JSON document wrapping the payload.
INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"values":[{}',
    '],"digest":""} junk',
    ',"x":1',
    '},"x":{"y":1',
    ",{}",
]


def generate_payload(rng: random.Random) -> str:
    """Generate a JSON payload that is usually valid but sometimes reordered, mistyped or malformed."""
    names = [name for name in VALID_VALUES if rng.random() < 0.8]
    if rng.random() < 0.2:
        rng.shuffle(names)
    members = [
        f'"{name}":{rng.choice(["", " ", " ", "  "])}'
        + rng.choice(
            MISTYPED_VALUES + MALFORMED_VALUES
            if rng.random() < 0.15
            else VALID_VALUES[name]
        )
        for name in names
    ]
    text = "{" + rng.choice([",", ", "]).join(members) + "}"
    corrupted = [
        text[:-1],
        text + "}",
        text[:-1] + ",}",
        text.replace(",", " ", 1),
        f"[{text}]",
    ]
    corrupted += [text + suffix for suffix in INJECTION_SUFFIXES]
    return rng.choice(corrupted) if rng.random() < 0.2 else text


def reference_parse(text: str) -> tuple:
    try:
        fields = json.loads(text, parse_constant=int)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return False, None, None, None, None

    def get_typed_field(name: str, *allowed_types: type) -> object:
        return fields[name] if type(fields.get(name)) in allowed_types else None

    record_id = get_typed_field("id", int)
    price = get_typed_field("price", int, float)
    return (
        True,
        None if record_id is None or record_id >= 2**63 else record_id,
        get_typed_field("name", str),
        None if price is None else float(price),
        get_typed_field("paid", bool),
    )


def test_parse_json_matches_python_reference(frame):
    rng = random.Random(1)
    payloads = [generate_payload(rng) for _ in range(5_000)]
    parsed_df = parse_json(
        frame("text string", [(text,) for text in payloads]), "text", SCHEMA
    )
    assert_same_rows(parsed_df, [(text, *reference_parse(text)) for text in payloads])


def test_lenient_text_preserves_raw_values_in_string_fields(frame):
    values = {
        "7.50": "7.50",
        "1E+2": "1E+2",
        "true": "true",
        "[1]": "[1]",
        "null": None,
    }
    payloads_df = frame(
        "text string", [(f'{{"price": "1", "name": {value}}}',) for value in values]
    )
    parsed_df = parse_json(payloads_df, "text", SCHEMA, lenient_text=True)
    assert_same_rows(
        parsed_df.select("name", "price"), [(text, None) for text in values.values()]
    )


def test_parse_json_rejects_nested_types(frame):
    with pytest.raises(TypeError, match="array<string>"):
        parse_json(frame("text string", []), "text", columns(tags=ArrayType(STRING)))


def test_explode_json_fields_returns_names_and_types(frame):
    payloads = [
        '{"a": "7", "A": 7, "": 7.0, "b\\"": 1e2, "c": {"a": 1}, "d": [], "e": false, "f": null}',
        f'{{"long": {10**40}, "twice": 1, "twice": 2, "s": "true"}}',
        '{"cut": 1',
        "[]",
        None,
    ]
    fields_df = explode_json_fields(
        frame("text string", [(text,) for text in payloads]), "text"
    )
    fields_by_type = {
        "string": ["a", "s"],
        "integer": ["A", "long", "twice"],
        "float": ["", 'b"'],
        "object": ["c"],
        "array": ["d"],
        "boolean": ["e"],
        "null": ["f"],
    }
    assert_same_rows(
        fields_df,
        [
            (name, json_type)
            for json_type, names in fields_by_type.items()
            for name in names
        ],
    )
