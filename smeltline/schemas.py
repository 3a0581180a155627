"""Helpers for declaring schemas concisely without an active SparkSession."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from ``base_schemas``, appending a nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def get_field_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema}
