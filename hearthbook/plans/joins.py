"""Skew-aware joins that broadcast only inputs known to be small and salt hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from hearthbook.plans.sizes import is_broadcastable
from hearthbook.plans.skew import (
    repartition_and_sort,
    find_hot_keys,
    key_hash,
    get_max_group_rows,
    get_shuffle_partitions,
)

# Maximum number of keys to collect and push down as a scan filter.
MAX_PUSHDOWN_KEYS = 1_000

# Using more salts than partitions keeps partitions balanced when several salts hash to the same one.
_SALTS_PER_PARTITION = 4

_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
    census: DataFrame | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows``, which may be skewed on any key, to ``other``, which has few rows per key.

    ``other`` is broadcast if its sources are small, so it must not have many more rows than they
    do. If both sides are large, they are shuffled: rows with a hot key are salted by their
    ``spread_by`` column, and the matching rows of ``other`` are replicated for every salt. Hot keys
    are detected in ``rows``, or in ``census`` if given as a cheaper table to scan. Pass
    ``spread_by=None`` if ``rows`` is already aggregated enough that no key can be hot.

    If ``rows`` is shuffled, ``repartition_and_sort`` orders it by ``cluster_by``.

    By default, Spark estimates any join or aggregate as huge and may broadcast ``rows`` instead.
    It also cannot split a hot key when one side is aggregated by that key.
    """
    if is_broadcastable(other):
        return rows.join(broadcast(other), list(on), how)
    if is_broadcastable(rows):
        return rows.join(other, list(on), how)
    return salted_join(
        rows, other, on, how, spread_by=spread_by, census=census, cluster_by=cluster_by
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None,
    census: DataFrame | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``lookup_join``, but always use a sort-merge join with hot keys salted."""
    hot_keys = (
        find_hot_keys((rows if census is None else census).select(*on))
        if spread_by
        else {}
    )
    if not hot_keys:
        return repartition_and_sort(rows, on, cluster_by).join(
            other.hint("merge"), list(on), how
        )
    num_salts = _salt_count(rows, on, hot_keys)
    salted_df = rows.withColumn(_SALT_COLUMN, pmod(F.hash(spread_by), num_salts))
    replicated_df = other.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    join_keys = [*on, _SALT_COLUMN]
    return (
        repartition_and_sort(salted_df, join_keys, cluster_by)
        .join(replicated_df.hint("merge"), join_keys, how)
        .drop(_SALT_COLUMN)
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, using null-safe equality.

    If the first key column has few distinct values, they are also pushed down to the scan of a
    large table, which can then skip most of its files and pages.
    """
    if is_broadcastable(keys_df) and not is_broadcastable(rows):
        first_key = col(keys_df.columns[0])
        values = [
            row[0]
            for row in keys_df.select(first_key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(values) <= MAX_PUSHDOWN_KEYS:
            rows = rows.filter(
                first_key.isNull()
                | first_key.isin([v for v in values if v is not None])
            )
    return _filter_join(rows, keys_df, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``; the complement of ``semi_join``."""
    return _filter_join(rows, keys_df, "left_anti")


def _filter_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliased_keys_df = keys_df.toDF(*[f"_wanted_{name}" for name in keys_df.columns])
    conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return rows.join(
        (
            broadcast(aliased_keys_df)
            if is_broadcastable(keys_df)
            else aliased_keys_df.distinct()
        ),
        conditions,
        how,
    )


def _salt_count(rows: DataFrame, on: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return the number of salts for a row's key: proportional to its size if hot, otherwise 1."""
    spark = rows.sparkSession
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    rows_per_salt = max(get_max_group_rows(spark), max(hot_keys.values()) / max_salts)
    salt_counts = [math.ceil(count / rows_per_salt) for count in hot_keys.values()]
    salt_counts_by_key = map_from_arrays(lit(list(hot_keys)), lit(salt_counts))
    # Equal keys must have the same hash on both sides, even if their types differ.
    hashed_key = key_hash(
        *[col(name).try_cast(rows.schema[name].dataType) for name in on]
    )
    return when(
        hashed_key.isin(list(hot_keys)), salt_counts_by_key[hashed_key]
    ).otherwise(1)
