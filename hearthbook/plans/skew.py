"""Data skew utilities: hot key detection and repartitioning ahead of expensive steps."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from weakref import proxy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, xxhash64

MAX_GROUP_ROWS_SETTING = "spark.hearthbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Maximum number of hot keys to collect, raised to the shuffle partition count if that is higher.
# Any key past the cutoff therefore has fewer rows than an average partition.
MAX_HOT_KEYS = 1_000

_HOT_KEY_CACHE_SIZE = 64

# Expected sample size for a key at the row limit; enough to estimate its count to about 10%.
_SAMPLE_ROWS_AT_LIMIT = 100


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single key may send to one task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions, ahead of a high fan-out step.

    Spark sizes tasks by their input, so it would otherwise give one task millions of small rows
    that each expand into hundreds.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def repartition_and_sort(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each partition by ``order``, then repartition by ``key``; no-op if ``order`` is empty.

    Sorting first keeps similar rows adjacent in the shuffle files, where they compress far better.
    """
    if not order:
        return rows
    # The optimizer eliminates a sort that does not affect the result, unless a generator follows.
    sort_barrier = explode(array(lit(0)))
    return repartition_by_key(
        rows.sortWithinPartitions(*order)
        .withColumn("_once", sort_barrier)
        .drop("_once"),
        *key,
    )


def key_hash(*key: Column | str) -> Column:
    """Return the hash that ``find_hot_keys`` uses to identify a key."""
    return xxhash64(*key)


def find_hot_keys(census: DataFrame) -> dict[int, int]:
    """Return estimated row counts by ``key_hash`` for the keys above the row limit, largest first.

    ``census`` must contain only the key columns. Triggers a Spark job unless a result is cached
    for the same plan over the same table read. The result only affects how work is distributed
    across tasks, never the output rows.
    """
    spark = census.sparkSession
    # The output attributes include expression IDs, which change each time a table is opened.
    plan_identity = (
        census.semanticHash(),
        census._jdf.queryExecution().analyzed().output().toString(),
    )
    max_keys = max(MAX_HOT_KEYS, get_shuffle_partitions(spark))
    return _count_hot_keys(
        _DataFrameCacheKey(plan_identity, proxy(census)),
        get_max_group_rows(spark),
        max_keys,
    )


@dataclass(frozen=True)
class _DataFrameCacheKey:
    """Cache key that references a DataFrame weakly, so its checkpoints can still be cleaned up."""

    identity: tuple[int, str]
    rows: DataFrame = field(compare=False)


@lru_cache(_HOT_KEY_CACHE_SIZE)
def _count_hot_keys(
    census: _DataFrameCacheKey, limit: int, most_keys: int
) -> dict[int, int]:
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    key_counts = (
        census.rows.sample(fraction, seed=0)
        .groupBy(key_hash(*census.rows.columns))
        .count()
    )
    hot_keys = key_counts.filter(col("count") > limit * fraction).orderBy(desc("count"))
    return {key: round(count / fraction) for key, count in hot_keys.take(most_keys)}
