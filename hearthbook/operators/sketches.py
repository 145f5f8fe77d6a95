"""Approximate aggregations across all households, each using a single scan and bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from hearthbook.functions.transactions import is_debit, transaction_month
from hearthbook.ledger import Ledger
from hearthbook.operators.distributions import PERCENTILES
from hearthbook.operators.merchants import get_merchant_debits
from hearthbook.operators.totals import with_category

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Pre-merge frequency sketches in this many groups so no task receives every partition's sketch.
_MERGE_GROUPS = 512

# A frequency sketch undercounts by at most this factor * row count / number of tracked items.
_FREQUENCY_ERROR_FACTOR = 3.5


def approx_amount_percentiles(ledger: Ledger, rank_error: float = 0.001) -> DataFrame:
    """Estimate debit percentiles per category name, each within ``rank_error`` of its true rank."""
    debits = ledger.transactions.filter(is_debit())
    accuracy = math.ceil(1 / rank_error)
    estimates = percentile_approx("amount", list(PERCENTILES.values()), accuracy)
    return (
        with_category(
            debits, ledger.categories, "category_name", spread_by="transaction_id"
        )
        .groupBy("category_name")
        .agg(
            count("*").alias("debit_count"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def approx_monthly_reach(ledger: Ledger) -> DataFrame:
    """Estimate distinct household, account and merchant counts per month and overall.

    The overall row has a null month and merges the monthly sketches to avoid a second scan.
    """
    source_cols = {
        "household_count": "household_id",
        "account_count": "account_id",
        "merchant_count": "merchant",
    }
    # Hash the values first: HLL sketches ignore empty strings, which are valid merchant names.
    hashes = {name: when(isnotnull(c), xxhash64(c)) for name, c in source_cols.items()}
    monthly_sketches = ledger.transactions.groupBy(transaction_month()).agg(
        count("*").alias("transaction_count"),
        *[
            hll_sketch_agg(hashes[name], _DISTINCT_SKETCH_BITS).alias(name)
            for name in source_cols
        ],
    )
    return monthly_sketches.rollup("month").agg(
        F.sum("transaction_count").alias("transaction_count"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in source_cols],
    )


def approx_frequent_merchants(
    ledger: Ledger, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find merchants that account for at least ``min_share`` of all debits with a merchant.

    Estimated shares are within ``error`` of the true share. Every merchant at or above
    ``min_share`` is returned, and none with a share below ``min_share - 2 * error``.
    """
    if not 0 < error < min_share <= 1:
        raise ValueError("expected 0 < error < min_share <= 1")
    max_items = lit(math.ceil(_FREQUENCY_ERROR_FACTOR / error))
    cutoff = min_share - error
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("merchant"), max_items
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    top_k = call_function("approx_top_k_estimate", merged_sketch, max_items)
    return (
        get_merchant_debits(ledger)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("debits"))
        # Merging zero sketches fails, so group by a constant to return no rows for empty input.
        .groupBy(lit("all").alias("scope"))
        .agg(top_k.alias("leaders"), F.sum("debits").alias("total_debits"))
        .select(inline("leaders").alias("merchant", "estimated_count"), "total_debits")
        .filter(col("estimated_count") >= col("total_debits") * cutoff)
    )
