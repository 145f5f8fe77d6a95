"""Live table entry points: each processes new input in a data folder and returns the result.

Reuse the same ``output`` to resume. If it is omitted, the table is built from scratch in a
temporary path under the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.ledger import DEFAULT_AS_OF, Ledger
from hearthbook.schema import CHANGES, TRANSACTIONS
from hearthbook.session import make_temp_path
from hearthbook.sources.tables import read_table, stream_table
from hearthbook.sources.versions import get_current_version
from hearthbook.streaming.alerts import LiveAnomalyFlags, LiveBudgetAlerts
from hearthbook.streaming.balances import LiveAccountBalances
from hearthbook.streaming.history import LiveTransactionHistory
from hearthbook.streaming.spending import LiveMonthlySpending, MonthlyCategoryTotals


def incremental_monthly_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh and return monthly category totals, applying the change log in daily batches."""
    output = output or make_temp_path(spark, "monthly-totals")
    totals = MonthlyCategoryTotals(Ledger.read(spark, folder), output)
    return totals.refresh_daily(read_table(spark, folder, CHANGES))


def stream_monthly_spending(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return monthly spending per category name, streamed from incoming transaction files."""
    output = output or make_temp_path(spark, "live-spending")
    if version := get_current_version(spark, folder):
        # Each version is a full snapshot, so it needs its own output to avoid double-counting.
        folder = f"{folder}/{version}"
        output = f"{output}/{version}"
    spending = LiveMonthlySpending(Ledger.read(spark, folder), output)
    return spending.catch_up(stream_table(spark, folder, TRANSACTIONS))


def stream_account_balances(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each account's net flow and balance after applying the change stream."""
    output = output or make_temp_path(spark, "live-balances")
    balances = LiveAccountBalances(Ledger.read(spark, folder), output)
    return balances.catch_up(stream_table(spark, folder, CHANGES))


def stream_budget_alerts(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return budget alerts for the ``as_of`` month after applying the change stream."""
    output = output or make_temp_path(spark, "live-alerts")
    alerts = LiveBudgetAlerts(Ledger.read(spark, folder), as_of, output)
    return alerts.catch_up(stream_table(spark, folder, CHANGES))


def stream_anomaly_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the debits in the change stream that are anomalous for their category."""
    output = output or make_temp_path(spark, "live-anomalies")
    flags = LiveAnomalyFlags(Ledger.read(spark, folder), output)
    return flags.catch_up(stream_table(spark, folder, CHANGES))


def stream_transaction_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the version history of every transaction in the change stream."""
    history = LiveTransactionHistory(
        spark, output or make_temp_path(spark, "live-history")
    )
    return history.catch_up(stream_table(spark, folder, CHANGES))
