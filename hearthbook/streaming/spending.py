"""Monthly spending totals maintained incrementally from new transactions or the change log."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, to_date, xxhash64

from hearthbook.functions.transactions import is_debit, transaction_month
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import monthly_category_spend
from hearthbook.plans.lineage import checkpoint
from hearthbook.schema import TIMESTAMP
from hearthbook.sources.stored import StoredTable
from hearthbook.streaming.journal import ChangeJournal
from hearthbook.streaming.live import (
    BATCH_POSITION_COL,
    INITIAL_LABEL,
    LiveTable,
    apply_deltas,
)

_SPENDING_MEASURES_DDL = "monthly_spend decimal(22,2), transaction_count bigint"


class LiveMonthlySpending(LiveTable):
    """Debit totals per household, month and category name, from a stream of new transactions.

    A backdated transaction counts toward its own month, no matter how late it arrives.
    """

    def __init__(self, ledger: Ledger, folder: str):
        super().__init__(folder)
        self._categories = ledger.categories
        self._totals = StoredTable(
            ledger.spark,
            f"{folder}/totals",
            f"household_id bigint, month date, category_name string, {_SPENDING_MEASURES_DDL}",
            ["month", "household_id", "category_name"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        deltas = checkpoint(monthly_category_spend(batch, self._categories))
        apply_deltas(self._totals, deltas, label, "transaction_count")

    def read(self) -> DataFrame:
        return self._totals.read()


class MonthlyCategoryTotals(LiveTable):
    """Debit totals per household, month and category id, with the change log applied."""

    def __init__(self, ledger: Ledger, folder: str):
        super().__init__(folder)
        self._transactions = ledger.transactions
        self._journal = ChangeJournal(ledger.spark, f"{folder}/journal")
        self._totals = StoredTable(
            ledger.spark,
            f"{folder}/totals",
            f"household_id bigint, month date, category_id bigint, {_SPENDING_MEASURES_DDL}",
            ["month", "household_id", "category_id"],
        )

    def prepare(self) -> None:
        self._journal.seed(self._transactions)
        self._totals.replace(
            _aggregate_monthly_debits(self._transactions.withColumn("weight", lit(1))),
            INITIAL_LABEL,
        )

    def apply(self, batch: DataFrame, label: str, *extra_labels: str) -> None:
        """Apply one batch, or several if given ``extra_labels`` and a ``BATCH_POSITION_COL``."""
        self._journal.record(batch, label, *extra_labels)
        self._follow_journal()

    def read(self) -> DataFrame:
        return self._totals.read()

    def refresh_daily(self, changes: DataFrame) -> DataFrame:
        """Apply the change log in one batch per ``changed_at`` day and return the totals.

        A batch is identified by its day and a checksum of its change ids. Batches already applied
        are skipped. If a day's checksum differs, it is reprocessed and only new changes take effect.

        All pending days share one journal lookup and one totals lookup, but each day is still
        committed separately.
        """
        self.prepare()
        self._follow_journal()
        checksum = F.sum(xxhash64("change_id").cast("decimal(28,0)"))
        applied_labels = set(self._journal.table.labels())
        daily_checksums = sorted(
            changes.groupBy(to_date("changed_at")).agg(checksum).collect()
        )
        labels = {day: f"{day}_{day_checksum}" for day, day_checksum in daily_checksums}
        if pending := {
            day: label for day, label in labels.items() if label not in applied_labels
        }:
            self.apply(_assign_daily_batches(changes, list(pending)), *pending.values())
        return self.read()

    def _follow_journal(self) -> None:
        if labels := self._journal.table.labels_missing_from(self._totals):
            batch_deltas = [
                self._journal.movements(label).withColumn(
                    BATCH_POSITION_COL, lit(position)
                )
                for position, label in enumerate(labels)
            ]
            deltas = checkpoint(
                _aggregate_monthly_debits(
                    reduce(DataFrame.union, batch_deltas), BATCH_POSITION_COL
                )
            )
            apply_deltas(self._totals, deltas, labels, "transaction_count")


def _assign_daily_batches(changes: DataFrame, days: list[date]) -> DataFrame:
    """Filter changes to ``days`` (ascending) and add each day's index as ``BATCH_POSITION_COL``."""
    changed_at = col("changed_at")
    start, end = (
        lit(day).cast(TIMESTAMP) for day in (days[0], days[-1] + timedelta(days=1))
    )
    return (
        changes.filter((changed_at >= start) & (changed_at < end))
        .withColumn(
            BATCH_POSITION_COL, array_position(lit(days), to_date(changed_at)) - 1
        )
        .filter(col(BATCH_POSITION_COL) >= 0)
    )


def _aggregate_monthly_debits(
    weighted_transactions: DataFrame, *extra_keys: str
) -> DataFrame:
    return (
        weighted_transactions.filter(is_debit())
        .groupBy("household_id", transaction_month(), "category_id", *extra_keys)
        .agg(
            F.sum("amount").alias("monthly_spend"),
            F.sum("weight").alias("transaction_count"),
        )
    )
