"""Exact debit percentiles and household spending ranks within peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, zeroifnull

from hearthbook.functions.transactions import in_expense_category, is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import monthly_category_spend, with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.quantiles import compute_quantiles, compute_value_ranks

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def amount_percentiles(ledger: Ledger) -> DataFrame:
    """Compute the exact, interpolated quartiles and 95th percentile of debits per category."""
    debits = ledger.transactions.filter(is_debit() & col("category_id").isNotNull())
    group_cols = ["category_id"]
    quantiles = compute_quantiles(
        compute_value_ranks(debits, group_cols, "amount"),
        group_cols,
        "amount",
        PERCENTILES,
    )
    return with_category(
        quantiles, ledger.categories, "household_id", "category_name"
    ).select(
        "category_id",
        "household_id",
        "category_name",
        col("group_size").alias("debit_count"),
        *PERCENTILES,
    )


def peer_spending_rank(ledger: Ledger) -> DataFrame:
    """Rank each household's monthly expenses per category name against its peers.

    Peers are all households with spending in the same month and category name.
    ``peer_percentile`` is the fraction of the other peers that spent strictly less.
    """
    categories = ledger.categories.filter(in_expense_category())
    spend = checkpoint(monthly_category_spend(ledger.transactions, categories))
    peer_keys = ["month", "category_name"]
    ranks = checkpoint(compute_value_ranks(spend, peer_keys, "monthly_spend"))
    medians = compute_quantiles(
        ranks, peer_keys, "monthly_spend", {"peer_median": 0.5}
    ).drop("group_size")
    peer_stats = lookup_join(ranks, medians, peer_keys, spread_by="monthly_spend")
    ranked_spend = lookup_join(
        spend, peer_stats, [*peer_keys, "monthly_spend"], spread_by="household_id"
    )
    percent_rank = try_divide("rows_below", col("group_size") - 1)
    return ranked_spend.select(
        "household_id",
        *peer_keys,
        "monthly_spend",
        col("group_size").alias("peer_count"),
        "peer_median",
        zeroifnull(percent_rank).alias("peer_percentile"),
    )
