"""Parse JSON payloads into columns, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from smeltline.functions import json_text
from smeltline.functions.names import quoted
from smeltline.operators.columns import select_once


def _decode_utf8(column: str) -> Column:
    return F.try_validate_utf8(F.col(quoted(column)).cast("string"))


def parse_json(
    df: DataFrame, column: str, schema: StructType, lenient_text: bool = False
) -> DataFrame:
    """Add the top-level fields of ``schema`` from a column of JSON text or UTF-8 bytes.

    Also adds ``is_object``, which is true if the payload is a single complete JSON object.
    Otherwise all fields are null. A missing field or a type mismatch nulls only that field. With
    ``lenient_text``, string fields accept a value of any type as its raw text.
    """
    text = _decode_utf8(column)
    ddl = ", ".join(f"{quoted('s' + name)}: string" for name in schema.names)
    lenient_fields = [
        f.name for f in schema if lenient_text and isinstance(f.dataType, StringType)
    ]
    # Fall back to the full parser only for payloads that the flat-object tokenizer cannot handle.
    fallback_text = F.when(F.expr("_tokens[0] = ''"), text)
    parsed_columns = {
        "_object": json_text.parse_document(
            json_text.mark_strings(fallback_text), f"struct<{ddl}>"
        )
    }
    if lenient_fields:
        parsed_columns["_written"] = json_text.extract_raw_fields(
            fallback_text, lenient_fields
        )
    parsed_df = (
        df.withColumn("_tokens", json_text.tokenize_flat_object(text, schema))
        .withColumns(parsed_columns)
        .withColumns({name: F.col("_object")[f"s{name}"] for name in schema.names})
    )

    def cast_field(index: int, field: StructField) -> Column:
        candidates = [
            json_text.cast_field_token("_tokens", index, field.dataType),
            json_text.cast_marked_value(field.name, field.dataType),
        ]
        if field.name in lenient_fields:
            is_number = json_text.get_marked_value_type(field.name).isin(
                "integer", "float"
            )
            unmarked = json_text.unmark_value(field.name)
            candidates.append(
                F.when(is_number, F.col("_written")[field.name]).otherwise(unmarked)
            )
        return F.coalesce(*candidates).alias(field.name)

    is_object = F.expr("_tokens[0] <=> '{' OR _object IS NOT NULL AS is_object")
    fields = [cast_field(index, field) for index, field in enumerate(schema)]
    return select_once(parsed_df, [is_object, *fields], keep=df.columns)


def explode_json_fields(df: DataFrame, column: str) -> DataFrame:
    """Explode a JSON column into one row per top-level ``field_name``, with its ``json_type``.

    Payloads that are not a single complete JSON object produce no rows. For duplicate keys, the
    first value is used.
    """
    other_columns = [name for name in df.columns if name != column]
    marked_text = json_text.mark_strings(_decode_utf8(column))
    parsed_map = json_text.parse_document(marked_text, "map<string, string>")
    parsed_df = select_once(df, [parsed_map.alias("_object")], other_columns)
    return (
        parsed_df.selectExpr("*", "explode(array_distinct(map_keys(_object))) AS _key")
        .selectExpr("*", "_object[_key] AS _value")
        .select(
            *map(quoted, other_columns),
            F.expr("substr(_key, 2) AS field_name"),
            json_text.get_marked_value_type("_value").alias("json_type"),
        )
    )
