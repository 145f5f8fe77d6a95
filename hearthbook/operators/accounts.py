"""Account activity and balances. No currency conversion is applied."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from hearthbook.functions.dates import month_start, calendar_months_between
from hearthbook.functions.money import coalesce_zero, sum_or_zero
from hearthbook.functions.transactions import signed_amount, transaction_month
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import daily_account_flows
from hearthbook.plans.joins import lookup_join
from hearthbook.schema import TOTAL


def account_balances(ledger: Ledger) -> DataFrame:
    """Return each account's stored balance, net flow, transaction count and last transaction date.

    ``total_transactions`` is the net flow amount, not a count. Accounts with no transactions have
    a net flow and count of 0 and a null date.
    """
    activity = ledger.transactions.groupBy("account_id").agg(
        F.sum(signed_amount()).alias("net_flow"),
        count("*").alias("transaction_count"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return ledger.accounts.join(activity, "account_id", "left").select(
        "account_id",
        "household_id",
        "account_name",
        "account_type",
        "current_balance",
        coalesce_zero("net_flow").alias("total_transactions"),
        zeroifnull("transaction_count").alias("transaction_count"),
        "last_transaction_date",
    )


def daily_account_balances(ledger: Ledger, as_of: date) -> DataFrame:
    """Return each account's closing balance for every day with transactions.

    Balances are computed backwards from the stored balance, which is treated as the closing balance
    on ``as_of``. Transactions are pre-aggregated, so the window processes one row per day
    regardless of transaction volume.
    """
    later_days_window = (
        Window.partitionBy("account_id")
        .orderBy(desc("transaction_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_flows = daily_account_flows(
        ledger.transactions_between(None, as_of)
    ).withColumn("later_flow", coalesce_zero(F.sum("net_flow").over(later_days_window)))
    return daily_flows.join(ledger.accounts, "account_id").select(
        "account_id",
        "household_id",
        col("transaction_date").alias("balance_date"),
        "net_flow",
        (col("current_balance") - col("later_flow"))
        .cast(TOTAL)
        .alias("closing_balance"),
    )


def monthly_household_balances(ledger: Ledger, as_of: date) -> DataFrame:
    """Return the total month-end balance of each household's active accounts.

    The series is gap-filled from the month of the first transaction to the month of ``as_of``,
    where it equals the sum of the stored balances. Accounts with a null balance are excluded.
    """
    accounts = ledger.accounts.filter(col("is_active") & isnotnull("current_balance"))
    monthly_flows = (
        ledger.transactions_between(None, as_of)
        .groupBy("account_id", transaction_month())
        .agg(F.sum(signed_amount()).alias("flow"))
    )
    account_households = accounts.select("account_id", "household_id")
    current_month = lit(month_start(as_of))
    stored_balances = accounts.select(
        "household_id", current_month.alias("month"), "current_balance"
    )
    month_desc_window = Window.partitionBy("household_id").orderBy(desc("month"))
    opening_balance = F.sum(col("stored") - col("flow")).over(month_desc_window)
    gap_months = zeroifnull(
        calendar_months_between("month", lag("month").over(month_desc_window)) - 1
    )
    return (
        lookup_join(monthly_flows, account_households, ["account_id"], spread_by=None)
        .unionByName(stored_balances, allowMissingColumns=True)
        .groupBy("household_id", "month")
        .agg(
            sum_or_zero("flow").alias("flow"),
            sum_or_zero("current_balance").alias("stored"),
        )
        .withColumns(
            {"closing_balance": opening_balance + col("flow"), "quiet": gap_months}
        )
        .withColumn("ahead", explode(sequence(lit(0), "quiet")))
        .select(
            "household_id",
            add_months("month", "ahead").alias("month"),
            coalesce_zero(when(col("ahead") == 0, col("flow"))).alias("net_flow"),
            col("closing_balance").cast(TOTAL),
        )
    )
