"""Readers and writers for the supported file formats. Schemas are explicit, never inferred."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.schema import (
    DATE,
    LEDGER_TABLES,
    MONTH_PARTITION,
    TIMESTAMP,
    Field,
    Table,
)
from hearthbook.sources.csv import TIMESTAMP_FORMAT, read_csv, write_csv
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.versions import get_current_version

FILE_FORMATS = ("parquet", "orc", "json", "csv")

_FORMAT_OPTIONS = {"json": {"timestampNTZFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST"}}


def get_table_path(data_dir: str, table: Table, file_format: str = "parquet") -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table.name}.{file_format}"


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the files at ``path`` with ``schema``."""
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.options(**_FORMAT_OPTIONS.get(file_format, {})).load(
        path, file_format, schema
    )


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to ``path``, which must not exist yet."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.options(**_FORMAT_OPTIONS.get(file_format, {})).save(path, file_format)


def read_table(
    spark: SparkSession, data_dir: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema."""
    return read_files(
        spark, get_table_path(data_dir, table, file_format), table.schema, file_format
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files of ``table`` as a stream, in arrival order."""
    if table in LEDGER_TABLES and (version := get_current_version(spark, data_dir)):
        raise ValueError(
            f"a stream can follow only one version of a ledger: {data_dir}/{version}"
        )
    reader = spark.readStream
    path = get_table_path(data_dir, table)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if any(
        name.startswith(f"{MONTH_PARTITION}=")
        for name in HadoopDirectory(spark, path).names()
    ):
        partitioned_reader = reader.schema(table.schema.add(MONTH_PARTITION, DATE))
        return partitioned_reader.parquet(path).drop(MONTH_PARTITION)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.schema(table.schema).parquet(f"{data_dir}/{{{table.name}.parquet}}")


def conform_to_schema(
    df: DataFrame, table: Table, load_time: Column | None = None
) -> DataFrame:
    """Select and cast ``df`` to the table's schema, filling missing columns with their defaults.

    Missing timestamp columns are set to ``load_time``, which defaults to the current time. Nulls
    in existing columns are preserved.
    """

    def resolve_column(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name)
        if field.required:
            raise ValueError(f"{table.name} needs the column {field.name}")
        if field.type == TIMESTAMP:
            return localtimestamp() if load_time is None else load_time
        return lit(field.default)

    return df.select(
        [
            resolve_column(field).cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
