"""Range-partitioned Parquet files with min/max key bounds, so that lookups can skip files."""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date
from pyspark.sql.types import DateType

from hearthbook.functions.search import binary_search_floor

MAX_FILE_ROWS_KEY = "spark.hearthbook.maxFileRows"
DEFAULT_MAX_FILE_ROWS = 2_000_000

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class RangePartition(NamedTuple):
    """A file or directory with the inclusive bounds of its first key column."""

    name: str
    low: int = _LOWEST
    high: int = _HIGHEST

    @property
    def is_bounded(self) -> bool:
        return (self.low, self.high) != (_LOWEST, _HIGHEST)


def write_range_partitions(
    df: DataFrame, root: str, name: str, key: Sequence[str]
) -> list[RangePartition]:
    """Write ``df`` to the new directory ``root/name`` in key ranges of roughly equal row counts.

    The first key column must be an integer or date column. Returns one entry per file.
    """
    spark, path = df.sparkSession, f"{root}/{name}"
    max_rows = spark.conf.get(MAX_FILE_ROWS_KEY, str(DEFAULT_MAX_FILE_ROWS))
    partitioned_df = df.repartitionByRange(*key).sortWithinPartitions(*key)
    partitioned_df.write.option("maxRecordsPerFile", max_rows).parquet(path)
    by_file = spark.read.schema(df.schema).parquet(path).groupBy("_metadata.file_name")
    bounds = by_file.agg(
        F.min(_to_numeric_key(df, key[0])), F.max(_to_numeric_key(df, key[0]))
    )
    return [
        RangePartition(f"{name}/{file}", low, high)
        for file, low, high in bounds.collect()
    ]


def prune_partitions(
    partitions: Sequence[RangePartition], keys_df: DataFrame, column: str
) -> list[RangePartition]:
    """Return the partitions whose bounds may contain a value of ``column`` in ``keys_df``.

    Values are bucketed by the partitions' lower bounds and only each bucket's minimum is
    collected to the driver, so this scales to any number of keys.
    """
    lower_bounds = sorted({partition.low for partition in partitions})
    if sum(partition.is_bounded for partition in partitions) <= 1:
        return list(partitions)
    numeric_key = _to_numeric_key(keys_df, column)
    buckets = keys_df.groupBy(binary_search_floor(lower_bounds, numeric_key)).agg(
        F.min(numeric_key)
    )
    min_keys = sorted(min_key for _, min_key in buckets.collect())
    return [
        p
        for p in partitions
        if bisect_left(min_keys, p.low) < bisect_left(min_keys, p.high + 1)
    ]


def _to_numeric_key(df: DataFrame, column: str) -> Column:
    is_date = isinstance(df.schema[column].dataType, DateType)
    return coalesce(unix_date(column) if is_date else col(column), lit(_LOWEST))
