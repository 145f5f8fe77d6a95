"""Spending analysis by merchant. Merchant names are matched exactly unless noted otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
)

from hearthbook.functions.dates import MONTHS_PER_YEAR, add_months
from hearthbook.functions.moments import stddev_from_moments, aggregate_moments
from hearthbook.functions.money import difference, mean, ratio, sum_or_zero
from hearthbook.functions.text import lower_case
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.plans.ranking import top_per_group
from hearthbook.schema import MONEY


def get_merchant_debits(ledger: Ledger) -> DataFrame:
    """Return debits with a non-null merchant, including empty strings."""
    return ledger.transactions.filter(is_debit() & col("merchant").isNotNull())


def top_merchants(ledger: Ledger, min_count: int = 3, limit: int = 20) -> DataFrame:
    """Return each household's top merchants by spend, requiring at least ``min_count`` debits."""
    frequent_merchants = (
        get_merchant_debits(ledger)
        .groupBy("household_id", "merchant")
        .agg(
            count("*").alias("transaction_count"),
            sum_or_zero("amount").alias("total_spent"),
        )
        .filter(col("transaction_count") >= min_count)
    )
    ranked_merchants = top_per_group(
        frequent_merchants, ["household_id"], [desc("total_spent"), "merchant"], limit
    )
    avg_amount = ratio(col("total_spent"), col("transaction_count")).cast(MONEY)
    return ranked_merchants.select(
        "household_id",
        "merchant",
        "position",
        "transaction_count",
        "total_spent",
        avg_amount.alias("avg_transaction"),
    )


def merchant_analysis(ledger: Ledger, min_count: int = 2) -> DataFrame:
    """Compute spending totals, variability and frequency per household and merchant."""
    transaction_count = col("transaction_count")
    return (
        get_merchant_debits(ledger)
        .groupBy("household_id", "merchant")
        .agg(
            count("*").alias("transaction_count"),
            sum_or_zero("amount").alias("total_spent"),
            mean(F.sum("amount"), count("*")).alias("avg_transaction"),
            F.min("transaction_date").alias("first_transaction"),
            F.max("transaction_date").alias("last_transaction"),
            stddev_from_moments(aggregate_moments("amount")).alias("amount_stddev"),
        )
        .filter(transaction_count >= min_count)
        .withColumn("days_active", datediff("last_transaction", "first_transaction"))
        .withColumn(
            "avg_days_between", try_divide("days_active", transaction_count - 1)
        )
    )


def spending_change_drivers(
    ledger: Ledger, start_date: date, end_date: date, limit: int = 10
) -> DataFrame:
    """Return each household's merchants with the largest year-over-year change in spending.

    ``frequency_effect`` is the change in debit count times the prior average amount, or the entire
    change for a new merchant. ``price_effect`` is the remainder. Both date bounds are inclusive,
    and debits with a null merchant form their own group.
    """
    prior_start, prior_end = (
        add_months(day, -MONTHS_PER_YEAR) for day in (start_date, end_date)
    )
    is_current = col("transaction_date").between(start_date, end_date)
    is_prior = col("transaction_date").between(prior_start, prior_end)
    spend_changes = (
        ledger.transactions_between(prior_start, end_date)
        .filter(is_debit() & (is_current | is_prior))
        .groupBy("household_id", "merchant")
        .agg(
            sum_or_zero("amount", where=is_current).alias("spend"),
            sum_or_zero("amount", where=is_prior).alias("prior_spend"),
            count_if(is_current).alias("debit_count"),
            count_if(is_prior).alias("prior_count"),
        )
        .withColumn("spend_change", difference("spend", "prior_spend"))
        .filter(col("spend_change") != 0)
    )
    sort_order = [F.abs("spend_change").desc(), asc_nulls_last("merchant")]
    count_change = col("debit_count") - col("prior_count")
    frequency_effect = ratio(count_change * col("prior_spend"), col("prior_count"))
    return (
        top_per_group(spend_changes, ["household_id"], sort_order, limit)
        .select("household_id", "position", *spend_changes.columns[1:])
        .withColumn("frequency_effect", coalesce(frequency_effect, "spend_change"))
        .withColumn("price_effect", difference("spend_change", "frequency_effect"))
    )


def merchant_key(merchant: Column | str) -> Column:
    """Lowercase the name, collapse whitespace and strip a trailing store number like `` #12``."""
    normalized = trim(regexp_replace(lower_case(merchant), r"\s+", " "))
    return regexp_replace(normalized, r" #[0-9]+\z", "")


def merchant_name_groups(ledger: Ledger) -> DataFrame:
    """Sum all households' spending per ``merchant_key``, labelled by its most common spelling."""
    merchant_totals = (
        get_merchant_debits(ledger)
        .groupBy("merchant", "household_id")
        .agg(count("*").alias("debits"), sum_or_zero("amount").alias("amount"))
        .withColumn("merchant_key", merchant_key("merchant"))
    )
    # One row per spelling and one per household, so that both can be counted in a single pass.
    subtotals = merchant_totals.groupingSets(
        [["merchant_key", "merchant"], ["merchant_key", "household_id"]],
        "merchant_key",
        "merchant",
        "household_id",
    ).agg(F.sum("debits").alias("debits"), sum_or_zero("amount").alias("amount"))
    is_spelling_row = col("merchant").isNotNull()
    most_common_spelling = F.min(
        when(is_spelling_row, struct(-col("debits"), "merchant"))
    )
    return (
        subtotals.groupBy("merchant_key")
        .agg(
            most_common_spelling["merchant"].alias("display_name"),
            count("merchant").alias("spelling_count"),
            count("household_id").alias("household_count"),
            F.sum(when(is_spelling_row, col("debits"))).alias("transaction_count"),
            sum_or_zero("amount", where=is_spelling_row).alias("total_spent"),
        )
        .filter(col("merchant_key") != "")
    )
