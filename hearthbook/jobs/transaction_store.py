"""Transaction storage that supports merging change logs and appending statement lines."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, zeroifnull

from hearthbook.operators.changes import get_latest_changes
from hearthbook.plans.lineage import checkpoint
from hearthbook.schema import FLAG, ID, TRANSACTIONS
from hearthbook.sources.stored import StoredTable


class IdConflictError(ValueError):
    """Raised when a change log uses an id that has already been issued to another transaction."""


class TransactionStore:
    """Transactions stored in ``folder``. Write cost scales with batch size, not table size.

    A deleted transaction is kept as a tombstone, so a late-arriving older change cannot restore
    it and its id is never reused.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = TRANSACTIONS.schema.add("last_change_id", ID)
        schema = schema.add("is_deleted", FLAG).add("is_issued", FLAG)
        self.table = StoredTable(
            spark, f"{folder}/transactions", schema, ["transaction_id"]
        )

    def seed(self, transactions: DataFrame) -> None:
        """Load the initial transactions. Does nothing if the store has already been written to."""
        if not self.table.labels():
            self.table.replace(
                _with_initial_cdc_state(transactions, is_issued=False), "seed"
            )

    def read(self) -> DataFrame:
        """Return the non-deleted transactions, each with its ``last_change_id``, if any."""
        return (
            self.table.read().filter(~col("is_deleted")).drop("is_deleted", "is_issued")
        )

    def highest_id(self) -> int:
        """Return the highest transaction id ever stored, or 0 if the store is empty."""
        return self.table.read().agg(zeroifnull(F.max("transaction_id"))).first()[0]

    def append(self, transactions: DataFrame, label: str) -> None:
        """Append transactions with new ids, unless a write with this label is already committed."""
        self.table.append(_with_initial_cdc_state(transactions, is_issued=True), label)

    def merge(self, changes: DataFrame) -> None:
        """Apply a change log as one atomic upsert, ignoring stale changes.

        Raises ``IdConflictError`` without writing if a change conflicts with an id from ``append``.
        """
        matches = self.table.read_matching(changes.select("transaction_id"))
        current_state = checkpoint(
            matches.select(
                "transaction_id", "household_id", "last_change_id", "is_issued"
            )
        )
        check_id_conflicts(changes, current_state.filter("is_issued"))
        newer_changes = (
            get_latest_changes(changes)
            .join(current_state.drop("household_id"), "transaction_id", "left")
            .filter(
                isnull("last_change_id") | (col("change_id") > col("last_change_id"))
            )
            .withColumn("last_change_id", col("change_id"))
        )
        self.table.upsert(newer_changes, f"merge-{uuid.uuid4().hex}")


def check_id_conflicts(changes: DataFrame, issued_ids: DataFrame) -> None:
    """Raise ``IdConflictError`` if a change uses one of ``issued_ids`` for a different transaction.

    This covers any insert, and any change from another household, whose insert may arrive late.
    """
    owners = issued_ids.select("transaction_id", col("household_id").alias("owner"))
    is_conflict = (col("change_type") == "insert") | (
        col("household_id") != col("owner")
    )
    conflicts = changes.join(owners, "transaction_id").filter(is_conflict)
    conflict_count, min_id = conflicts.agg(count("*"), F.min("transaction_id")).first()
    if conflict_count:
        raise IdConflictError(
            f"{conflict_count} changes would overwrite transactions that the store numbered itself, from id "
            f"{min_id} on. Nothing was applied. Merge a change log before importing, or take both "
            "in together with weekly_intake."
        )


def _with_initial_cdc_state(transactions: DataFrame, is_issued: bool) -> DataFrame:
    state = {"last_change_id": None, "is_deleted": False, "is_issued": is_issued}
    return transactions.withColumns({name: lit(value) for name, value in state.items()})
