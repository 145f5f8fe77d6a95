"""Lossless CSV reading and writing.

Files have a header row. Booleans are encoded as ``t`` and ``f``, nulls as empty fields, empty
strings as ``""`` and arrays as JSON. Commas, quotes, line breaks and leading or trailing
whitespace are preserved.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, to_json, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

# The reader maps empty fields to this sentinel and the sentinel to null. The default nullValue, "",
# would also turn quoted empty strings into null. A random value cannot collide with real data.
_NULL_MARKER = uuid.uuid4().hex


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new directory ``path``, one file per task."""
    df.select([_encode_column(field) for field in df.schema]).write.options(
        **_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with ``schema``, failing on a mismatched header or a malformed value."""
    storage_schema = StructType(
        [StructField(field.name, _get_storage_type(field)) for field in schema]
    )
    reader = spark.read.schema(storage_schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST"
    )
    return reader.csv(path).select([_decode_column(field) for field in schema])


def _get_storage_type(field: StructField) -> DataType:
    is_encoded = isinstance(field.dataType, (BooleanType, ArrayType))
    return StringType() if is_encoded else field.dataType


def _encode_column(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, BooleanType):
        return when(value, "t").when(~value, "f").alias(field.name)
    if isinstance(field.dataType, ArrayType):
        return to_json(value).alias(field.name)
    return value


def _decode_column(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, ArrayType):
        return from_json(value, field.dataType, {"mode": "FAILFAST"}).alias(field.name)
    return value.cast(field.dataType)
