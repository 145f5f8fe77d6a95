"""Ledger-level and household-level summaries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from hearthbook.functions.money import coalesce_zero, percent, sum_or_zero
from hearthbook.ledger import Ledger
from hearthbook.operators.budgets import budget_variance
from hearthbook.operators.totals import compute_savings


def transaction_summary_aggs() -> list[Column]:
    """Return aggregate expressions for the transaction count and the first and last date."""
    return [
        count("*").alias("transaction_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    ]


def ledger_summary(ledger: Ledger) -> DataFrame:
    """Return transaction count and date range per household, plus a grand total with a null id."""
    household_totals = ledger.transactions.groupBy("household_id").agg(
        *transaction_summary_aggs()
    )
    # A rollup would omit the grand total row when there are no transactions.
    grand_total = household_totals.agg(
        zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return household_totals.unionByName(grand_total, allowMissingColumns=True)


def household_overview(ledger: Ledger, as_of: date, months: int = 12) -> DataFrame:
    """Build one dashboard row per household: balances, debts, savings, budget health and goals.

    Savings cover the last ``months`` complete months and budgets cover the month of ``as_of``.
    Every table is aggregated to one row per household before it is joined.
    """
    is_active = col("is_active")
    accounts = ledger.accounts.groupBy("household_id").agg(
        sum_or_zero("current_balance", where=is_active).alias("account_total")
    )
    debts = ledger.debts.groupBy("household_id").agg(
        sum_or_zero("current_balance", where=is_active).alias("debt_total")
    )
    savings = compute_savings(
        ledger.transactions_in_complete_months(as_of, months), ledger.categories
    )
    budgets = (
        budget_variance(ledger, as_of)
        .groupBy("household_id")
        .agg(
            count("*").alias("budget_count"),
            count_if(col("variance") >= 0).alias("budgets_within"),
        )
    )
    goals = (
        ledger.goals.filter(is_active)
        .groupBy("household_id")
        .agg(
            percent(sum_or_zero("current_amount"), sum_or_zero("target_amount")).alias(
                "goal_pct"
            )
        )
    )
    overview = accounts
    for metrics_df in (debts, savings, budgets, goals):
        overview = overview.join(metrics_df, "household_id", "left")
    return overview.select(
        "household_id",
        "account_total",
        coalesce_zero("debt_total").alias("debt_total"),
        coalesce_zero("total_income").alias("income"),
        coalesce_zero("total_expenses").alias("expenses"),
        "savings_rate_pct",
        zeroifnull("budget_count").alias("budget_count"),
        zeroifnull("budgets_within").alias("budgets_within"),
        "goal_pct",
    )
