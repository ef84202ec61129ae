"""Rows in whatever format a caller names, without loss.

Formats that hold every type (``TYPED``) take columns as they are.  JSON has no
bytes, timestamps or maps with null values, and ORC moves fractions of seconds
before 1970 by a second.  In these (``PACKED``) such values travel as base64 text,
whole microseconds and lists of entries.  All other formats, such as text files or
a message bus, carry each row as one line of that JSON in a column ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, LongType, MapType, StringType, StructField, StructType, TimestampType

TYPED = ("parquet", "avro")
PACKED = ("json", "orc")
_LINE = StructType([StructField("value", StringType())])


def _packed(column: Column, kind: DataType) -> Column:
    if isinstance(kind, BinaryType):
        return F.base64(column)
    if isinstance(kind, TimestampType):
        return F.unix_micros(column)
    return F.map_entries(column) if isinstance(kind, MapType) else column


def _unpacked(column: Column, kind: DataType) -> Column:
    if isinstance(kind, BinaryType):
        return F.unbase64(column)
    if isinstance(kind, TimestampType):
        return F.timestamp_micros(column)
    return F.map_from_entries(column) if isinstance(kind, MapType) else column


def _packed_schema(schema: StructType) -> StructType:
    def packed(kind: DataType) -> DataType:
        if isinstance(kind, BinaryType):
            return StringType()
        if isinstance(kind, TimestampType):
            return LongType()
        if isinstance(kind, MapType):
            return ArrayType(StructType([StructField("key", kind.keyType), StructField("value", kind.valueType)]))
        return kind

    return StructType([StructField(f.name, packed(f.dataType)) for f in schema])


def stored_schema(schema: StructType, file_format: str) -> StructType:
    """The columns that rows of ``schema`` have in files of this format."""
    if file_format in TYPED:
        return schema
    return _packed_schema(schema) if file_format in PACKED else _LINE


def to_stored(rows: DataFrame, file_format: str) -> DataFrame:
    """Rows as they are written in this format."""
    if file_format in TYPED:
        return rows
    packed = rows.select(*[_packed(F.col(f.name), f.dataType).alias(f.name) for f in rows.schema])
    if file_format in PACKED:
        return packed
    return packed.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))


def from_stored(stored: DataFrame, schema: StructType, file_format: str) -> DataFrame:
    """The rows again, given what a reader of this format returns."""
    if file_format in TYPED:
        return stored.select(*schema.names)
    if file_format not in PACKED:
        stored = stored.select(F.from_json(F.col("value").cast("string"), _packed_schema(schema)).alias("row")).select("row.*")
    return stored.select(*[_unpacked(F.col(f.name), f.dataType).alias(f.name) for f in schema])
