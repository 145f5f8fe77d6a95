"""Account balances maintained incrementally from the change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, zeroifnull

from hearthbook.functions.money import coalesce_zero
from hearthbook.functions.transactions import signed_amount
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import daily_account_flows
from hearthbook.sources.stored import StoredTable
from hearthbook.streaming.journal import ChangeJournal
from hearthbook.streaming.live import INITIAL_LABEL, LiveTable, apply_deltas

_FLOW_MEASURES_DDL = "net_flow decimal(22,2), transaction_count bigint"


class LiveAccountBalances(LiveTable):
    """Net flow, transaction count, last transaction date and ``live_balance`` per account.

    The live balance is the stored balance plus the change in net flow. Flows are also stored per
    day, so the last transaction date can be recomputed when the latest transaction is deleted.
    """

    def __init__(self, ledger: Ledger, folder: str):
        super().__init__(folder)
        self._ledger = ledger
        self._journal = ChangeJournal(ledger.spark, f"{folder}/journal")
        self._days = StoredTable(
            ledger.spark,
            f"{folder}/daily_flows",
            f"account_id bigint, transaction_date date, {_FLOW_MEASURES_DDL}",
            ["account_id", "transaction_date"],
        )
        self._balances = StoredTable(
            ledger.spark,
            f"{folder}/balances",
            f"account_id bigint, household_id bigint, {_FLOW_MEASURES_DDL}, last_transaction_date date, "
            "live_balance decimal(22,2)",
            ["account_id"],
        )

    def prepare(self) -> None:
        self._journal.seed(self._ledger.transactions)
        self._days.replace(
            daily_account_flows(self._ledger.transactions), INITIAL_LABEL
        )
        accounts = self._ledger.accounts.withColumnRenamed(
            "current_balance", "live_balance"
        )
        self._balances.replace(
            _join_account_activity(accounts, self._days.read()), INITIAL_LABEL
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self._journal.record(batch, label)
        deltas = (
            self._journal.movements(label)
            .filter(isnotnull("account_id"))
            .withColumns(
                {"net_flow": signed_amount(), "transaction_count": col("weight")}
            )
        )
        apply_deltas(self._days, deltas, label, "transaction_count")

        affected_ids = deltas.select("account_id")
        accounts = self._balances.read_matching(affected_ids).select(
            "account_id",
            "household_id",
            (col("live_balance") - col("net_flow")).alias("balance_before_flows"),
        )
        updated = _join_account_activity(
            accounts, self._days.read_matching(affected_ids)
        )
        live_balance = col("balance_before_flows") + col("net_flow")
        self._balances.upsert(updated.withColumn("live_balance", live_balance), label)

    def read(self) -> DataFrame:
        return self._balances.read()


def _join_account_activity(accounts: DataFrame, daily_flows: DataFrame) -> DataFrame:
    activity = daily_flows.groupBy("account_id").agg(
        F.sum("net_flow").alias("net_flow"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    return accounts.join(activity, "account_id", "left").withColumns(
        {
            "net_flow": coalesce_zero("net_flow"),
            "transaction_count": zeroifnull("transaction_count"),
        }
    )
