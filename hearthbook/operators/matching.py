"""Matching of related transactions: transfers to credits, and refunds to purchases.

Each row is matched independently, so several rows may share the same match. Both operators prune
the candidates before joining, to avoid pairing each row with every possible match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence

from hearthbook.functions.transactions import in_expense_category, is_credit, is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.nearest import join_nearest_amount_by_day
from hearthbook.plans.ranking import first_per_group, top_per_group


def transfer_matching(ledger: Ledger, max_days: int = 3) -> DataFrame:
    """Match each transfer to the earliest equal credit on another of the household's accounts.

    The credit must be dated at most ``max_days`` later. Same-day ties are broken by lowest id.
    """
    account_transactions = ledger.transactions.filter(col("account_id").isNotNull())
    join_keys = ["household_id", "amount", "credit_date"]
    first_credit_per_account = (
        account_transactions.filter(is_credit())
        .withColumnsRenamed(
            {"transaction_date": "credit_date", "account_id": "to_account_id"}
        )
        .groupBy(*join_keys, "to_account_id")
        .agg(F.min("transaction_id").alias("credit_id"))
    )
    # A transfer excludes only its own account, so the top two accounts per key are sufficient.
    candidate_credits = top_per_group(
        first_credit_per_account, join_keys, ["credit_id"], 2
    )

    transfer_cols = [
        "transaction_id",
        "household_id",
        "account_id",
        "transaction_date",
        "amount",
    ]
    transfers = account_transactions.filter(
        col("transaction_type") == "transfer"
    ).select(transfer_cols)
    exploded_transfers = transfers.withColumn(
        "days_in_transit", explode(sequence(lit(0), lit(max_days), lit(1)))
    ).withColumn("credit_date", date_add("transaction_date", "days_in_transit"))
    candidate_matches = lookup_join(
        exploded_transfers, candidate_credits, join_keys, spread_by="transaction_id"
    ).filter(col("to_account_id") != col("account_id"))
    best_matches = first_per_group(
        candidate_matches, ["transaction_id"], ["days_in_transit", "credit_id"]
    ).select("transaction_id", "credit_id", "to_account_id", "days_in_transit")
    return transfers.join(best_matches, "transaction_id", "left")


def refund_matching(ledger: Ledger, max_days: int = 90) -> DataFrame:
    """Match each refund to the purchase it most likely reverses.

    A refund is a positive credit in an expense category. Candidate purchases are debits with the
    same account and merchant, at most ``max_days`` earlier. The smallest purchase that covers the
    refund is selected, with ties broken by latest date, then highest id.
    """
    join_keys = ["account_id", "merchant"]
    day = col("transaction_date").alias("day")
    credits = ledger.transactions.filter(is_credit() & (col("amount") > 0))
    expense_categories = ledger.categories.filter(in_expense_category())
    refunds = checkpoint(
        with_category(credits, expense_categories, spread_by="transaction_id").select(
            "transaction_id", "household_id", "amount", day, *join_keys
        )
    )
    debits = ledger.transactions.filter(is_debit())
    purchases = (
        lookup_join(
            debits,
            refunds.select(join_keys).distinct(),
            join_keys,
            spread_by="transaction_id",
        )
        .groupBy(*join_keys, day, "amount")
        .agg(F.max("transaction_id").alias("offer_id"))
    )
    candidate_matches = join_nearest_amount_by_day(
        refunds,
        purchases,
        join_keys,
        "transaction_id",
        days=(-max_days, 0),
        look_below=False,
    ).select(
        "transaction_id",
        col("offer.offer_id").alias("purchase_id"),
        col("offer.amount").alias("purchase_amount"),
        datediff("day", "offer.day").alias("days_to_refund"),
    )
    best_matches = first_per_group(
        candidate_matches, ["transaction_id"], ["purchase_amount", "days_to_refund"]
    )
    return refunds.drop("day", *join_keys).join(best_matches, "transaction_id", "left")
