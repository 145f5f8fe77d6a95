"""Sort-based nearest-amount joins that avoid a Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc,
    col,
    collect_set,
    date_add,
    desc,
    explode,
    floor,
    sequence,
    struct,
    unix_date,
)

from hearthbook.plans.joins import lookup_join, salted_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.running import (
    Span,
    running_max,
    running_min,
    with_running_aggregates,
)
from hearthbook.plans.sizes import is_broadcastable


def join_nearest_amount(
    probe_df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    probe_id_col: str,
    look_below: bool = True,
) -> DataFrame:
    """Join each probe row to at most two candidates with the same ``key`` and nearest ``amount``.

    The matches are the smallest candidate at or above the probe's amount and, with ``look_below``,
    the largest at or below it. ``candidates_df`` must have one row per key and amount. The result
    has the probe columns and ``offer``, a struct of the candidate's ``amount`` and other columns.

    Each key's probes and candidates are sorted together and the last candidate is forward-filled,
    so the cost grows with the sum of their row counts rather than the product.
    """
    candidate = col("offer")
    payload_cols = [
        name for name in candidates_df.columns if name not in (*key, "amount")
    ]
    packed_df = candidates_df.select(
        *key, "amount", struct("amount", *payload_cols).alias("offer")
    )
    combined_df = checkpoint(
        probe_df.dropna(subset=key).unionByName(packed_df, allowMissingColumns=True)
    )

    passes = {"above": (desc("amount"), running_min)}
    if look_below:
        passes["below"] = (asc("amount"), running_max)
    filled_df = combined_df
    for name, (amount_order, agg_func) in passes.items():
        # Candidates sort before probes with the same amount in either sort direction.
        order = [amount_order, candidate.isNull(), probe_id_col]
        measure = agg_func(candidate, Span.THROUGH)
        filled_df = with_running_aggregates(
            filled_df, key, order, {name: measure}, census=combined_df.select(*key)
        )
    matches = array_distinct(array_compact(array(*passes)))
    return filled_df.filter(candidate.isNull()).select(
        *probe_df.columns, explode(matches).alias("offer")
    )


def join_nearest_amount_by_day(
    probe_df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    probe_id_col: str,
    days: tuple[int, int],
    look_below: bool = True,
) -> DataFrame:
    """Apply ``join_nearest_amount`` to each ``day`` in a range around the probe's own ``day``.

    ``days`` holds the inclusive start and end offsets from the probe's day. ``candidates_df`` must
    have one row per key, day and amount.
    """
    candidates_df = checkpoint(candidates_df.withColumn("searched_day", col("day")))
    expanded_df = _expand_candidate_days(
        probe_df, candidates_df, key, probe_id_col, days
    )
    matched_df = join_nearest_amount(
        expanded_df, candidates_df, [*key, "searched_day"], probe_id_col, look_below
    )
    return matched_df.drop("searched_day")


def _expand_candidate_days(
    probe_df: DataFrame,
    candidates_df: DataFrame,
    key: Sequence[str],
    probe_id_col: str,
    days: tuple[int, int],
) -> DataFrame:
    """Return one row per probe and ``searched_day`` in its range on which its key has candidates."""
    start_day, end_day = (date_add("day", offset) for offset in days)

    # Bins are as wide as the date range, so each probe overlaps at most two of them.
    def to_bin(day: Column) -> Column:
        return floor(unix_date(day) / (days[1] - days[0] + 1))

    candidate_days_df = candidates_df.groupBy(
        *key, to_bin(col("day")).alias("block")
    ).agg(collect_set("day").alias("offer_days"))
    binned_probe_df = probe_df.withColumn(
        "block", explode(sequence(to_bin(start_day), to_bin(end_day)))
    )
    # A small source can expand to millions of probes, so only the candidate days may be broadcast.
    join_func = lookup_join if is_broadcastable(candidate_days_df) else salted_join
    return (
        join_func(
            binned_probe_df, candidate_days_df, [*key, "block"], spread_by=probe_id_col
        )
        .select(*probe_df.columns, explode("offer_days").alias("searched_day"))
        .filter(col("searched_day").between(start_day, end_day))
    )
