"""Budget alerts and anomaly flags maintained incrementally from the change log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from hearthbook.functions.dates import truncate_to_month, month_start
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.anomalies import (
    DEFAULT_THRESHOLD,
    compute_category_baselines,
    find_outliers,
)
from hearthbook.operators.budgets import get_tracked_budgets, with_alerts, with_usage
from hearthbook.operators.totals import category_spend
from hearthbook.plans.joins import anti_join, lookup_join
from hearthbook.sources.stored import StoredTable
from hearthbook.streaming.journal import ChangeJournal
from hearthbook.streaming.live import INITIAL_LABEL, LiveTable, apply_deltas


class LiveBudgetAlerts(LiveTable):
    """Active budget alerts for the month of ``as_of``, upserted or deleted as spending changes."""

    def __init__(self, ledger: Ledger, as_of: date, folder: str):
        super().__init__(folder)
        self._ledger, self._as_of = ledger, as_of
        self._budgets = get_tracked_budgets(ledger)
        self._journal = ChangeJournal(ledger.spark, f"{folder}/journal")
        self._spend = StoredTable(
            ledger.spark,
            f"{folder}/spend",
            "category_id bigint, actual_spend decimal(22,2), num_transactions bigint",
            ["category_id"],
        )
        self._alerts = StoredTable(
            ledger.spark,
            f"{folder}/alerts",
            "budget_id bigint, household_id bigint, actual_spend decimal(22,2), "
            "pct_used decimal(22,1), alert_type string, severity string",
            ["budget_id"],
        )

    def prepare(self) -> None:
        label = f"{INITIAL_LABEL}-{self._as_of:%Y-%m}"
        if self._spend.labels()[:1] not in ([], [label]):
            raise ValueError(f"{self.folder} holds the alerts of another month")
        debits = self._ledger.transactions_in_month(self._as_of).filter(is_debit())
        self._spend.replace(category_spend(debits), label)
        self._journal.seed(debits)
        budget_status = with_alerts(with_usage(self._budgets, self._spend.read()))
        self._alerts.replace(budget_status.filter(isnotnull("alert_type")), label)

    def apply(self, batch: DataFrame, label: str) -> None:
        self._journal.record(batch, label)
        in_month = truncate_to_month("transaction_date") == month_start(self._as_of)
        deltas = (
            self._journal.movements(label)
            .filter(is_debit() & in_month & isnotnull("category_id"))
            .withColumnsRenamed(
                {"amount": "actual_spend", "weight": "num_transactions"}
            )
        )
        apply_deltas(self._spend, deltas, label, "num_transactions")

        affected_categories = deltas.select("category_id").distinct()
        budgets = lookup_join(
            self._budgets, affected_categories, ["category_id"], spread_by="budget_id"
        )
        budget_status = with_alerts(
            with_usage(budgets, self._spend.read_matching(affected_categories))
        )
        self._alerts.upsert(budget_status, label, remove=isnull("alert_type"))

    def read(self) -> DataFrame:
        return self._alerts.read()


class LiveAnomalyFlags(LiveTable):
    """Inserted debits that are outliers for their category, deduplicated by ``change_id``.

    Baselines are computed from the ledger on the first run and persisted, so a change gets the
    same score regardless of when it arrives.
    """

    def __init__(
        self, ledger: Ledger, folder: str, threshold: float = DEFAULT_THRESHOLD
    ):
        super().__init__(folder)
        self._threshold = threshold
        self._history = compute_category_baselines(
            ledger.transactions.filter(is_debit())
        )
        self._baselines = StoredTable(
            ledger.spark, f"{folder}/baselines", self._history.schema, ["category_id"]
        )
        self._flags = StoredTable(
            ledger.spark,
            f"{folder}/flags",
            "change_id bigint, transaction_id bigint, household_id bigint, category_id bigint, "
            "amount decimal(12,2), category_avg double, z_score double",
            ["change_id"],
        )

    def prepare(self) -> None:
        self._baselines.replace(self._history, INITIAL_LABEL)

    def apply(self, batch: DataFrame, label: str) -> None:
        inserted_debits = batch.filter((col("change_type") == "insert") & is_debit())
        deduplicated_debits = inserted_debits.select(
            "change_id", "transaction_id", "household_id", "category_id", "amount"
        ).distinct()
        baselines = self._baselines.read_matching(inserted_debits.select("category_id"))
        outliers = find_outliers(
            deduplicated_debits, baselines, self._threshold, row_id="change_id"
        )
        existing_flags = self._flags.read_matching(inserted_debits.select("change_id"))
        self._flags.append(
            anti_join(outliers, existing_flags.select("change_id")), label
        )

    def read(self) -> DataFrame:
        return self._flags.read()
