"""Strict JSON: whole documents only, and values that keep their JSON type."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from smeltline.functions.names import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"(-?[0-9][0-9.eE+-]*+)"

# Per kind of field: the pattern of its plain values, and the JSON types that count.
# A string keeps its opening quote, which tells an empty string from an absent one.
_FIELD_KINDS = {
    IntegralType: (r"(-?(?:0|[1-9][0-9]{0,17}+))", ["integer"]),
    FractionalType: (
        r"(-?(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?)",
        ["integer", "float"],
    ),
    StringType: (
        r'("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+)"',
        ["string"],
    ),
    BooleanType: ("(true|false)", ["boolean"]),
}


def _get_field_kind(data_type: DataType) -> tuple[str, list[str]]:
    for kind, description in _FIELD_KINDS.items():
        if isinstance(data_type, kind):
            return description
    raise TypeError(
        f"A field must be a number, text or boolean, not {data_type.simpleString()}."
    )


def tokenize_flat_object(text: Column, schema: StructType) -> Column:
    """Cut a plain JSON object into ``{`` and one token per field. Other text gives empty tokens.

    An object is plain if it has only fields of ``schema``, in that order, each null or of its
    type. A sender's usual messages are, and one pattern reads them faster than a parser does.
    """
    members = "".join(
        rf"(?:{re.escape(json.dumps(field.name))}: ?(?:{_get_field_kind(field.dataType)[0]}|null)"
        r'(?:, ?(?=")|(?=\})))?'
        for field in schema
    )
    tokens = "\n".join(f"${group}" for group in range(1, len(schema) + 2))
    return F.split(
        F.regexp_replace(text, rf"\A(?:(\{{){members}\}}\z|(?s:.*))", tokens), "\n"
    )


def cast_field_token(tokens: str, index: int, data_type: DataType) -> Column:
    """The value of the field at ``index`` of a :func:`split_plain_object`; null if it has none."""
    token = f"{quoted(tokens)}[{index + 1}]"
    if isinstance(data_type, StringType):
        unescaped = f"""string(try_parse_json(concat({token}, '"')))"""
        value = rf"if(contains({token}, '\\'), {unescaped}, substr({token}, 2))"
    else:
        value = f"try_cast({token} AS {data_type.simpleString()})"
    return F.expr(f"if({token} = '', NULL, {value})")


def parse_document(text: Column, data_type: str) -> Column:
    """JSON text as ``data_type``; null unless it is exactly one complete value of that type.

    ``from_json`` stops after the first value and overlooks what follows it. The text is therefore
    set in a frame, once in an array and once in an object, so that a surplus bracket of either
    kind breaks one of the two. The frame ends in the text's digest, which the text cannot hold, so
    it cannot end the frame early either.
    """
    frame_type = f"values array<{data_type}>, digest string, damage string"

    def parse(body: Column, digest: Column) -> Column:
        parts = ['{"values":[', body, '],"again":', body, ',"digest":"', digest, '"}']
        frames = F.filter(
            F.array(
                F.from_json(
                    F.concat(*map(F.lit, parts)), frame_type, _STRICT_JSON_OPTIONS
                )
            ),
            lambda frame: (frame["digest"] == digest) & frame["damage"].isNull(),
        )
        return F.get(F.get(frames, 0)["values"], 0)

    return F.get(
        F.transform(F.array(text), lambda body: parse(body, F.sha2(body, 256))), 0
    )


def extract_raw_fields(text: Column, names: Sequence[str]) -> Column:
    """Top-level fields as text. A number keeps its spelling, so 7.50 is not shortened to 7.5."""
    numbers_quoted = F.regexp_replace(
        text, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$1$2"'
    )
    return F.from_json(
        numbers_quoted, ", ".join(f"{quoted(name)} string" for name in names)
    )


def mark_strings(text: Column) -> Column:
    """JSON text in which every key and string starts with ``s``.

    Read as a map of strings, such a document still tells the string "7" from the number 7.
    """
    return F.regexp_replace(text, _STRING_TOKEN, '"s$1"')


def get_marked_value_type(column: str) -> Column:
    """The JSON type of a value read from text that went through :func:`mark_strings`."""
    value = quoted(column)
    return F.expr(f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, 's') THEN 'string'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        WHEN {value} RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'float'
    END""")


def unmark_value(column: str) -> Column:
    """Such a value without the marks: a string's content, or else JSON text."""
    value = F.col(quoted(column))
    unmarked = F.regexp_replace(value, f'"s{_STRING_TOKEN[1:]}', '"$1"')
    return F.when(value.startswith("s"), F.substr(value, F.lit(2))).otherwise(unmarked)


def cast_marked_value(column: str, data_type: DataType) -> Column:
    """Such a value if JSON wrote it as that type, else null: ``"7"`` and 7.0 are not 7."""
    _, json_types = _get_field_kind(data_type)
    text = F.substr(
        F.col(quoted(column)), F.lit(2 if isinstance(data_type, StringType) else 1)
    )
    return F.when(
        get_marked_value_type(column).isin(json_types), text.try_cast(data_type)
    )


def finite_or_null(column: str) -> Column:
    """A double, or null in place of NaN and the infinities, which JSON cannot express."""
    number = quoted(column)
    return F.expr(f"if(abs({number}) < double('Infinity'), {number}, NULL)")


def encode_json(fields: Sequence[Column | str], keep_nulls: bool) -> Column:
    """The fields as one JSON object in UTF-8 bytes. Null fields are left out unless kept."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*fields), options).cast("binary")
