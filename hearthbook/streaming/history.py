"""Audit history of transaction versions (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, struct, zeroifnull

from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.running import (
    Span,
    running_count,
    running_min,
    with_running_aggregates,
)
from hearthbook.sources.stored import StoredTable
from hearthbook.streaming.live import LiveTable

_HISTORY_SCHEMA = (
    "change_id bigint, transaction_id bigint, household_id bigint, version_no int, "
    "change_type string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean, "
    "account_id bigint, category_id bigint, transaction_date date, amount decimal(12,2)"
)
_DERIVED_COLUMNS = ("version_no", "valid_to", "is_current")


class LiveTransactionHistory(LiveTable):
    """One version per change, valid from that change until the transaction's next change.

    A late-arriving change can fall between stored versions, so each batch renumbers all versions
    of the affected transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        key = ["transaction_id", "change_id"]
        self._versions = StoredTable(spark, f"{folder}/versions", _HISTORY_SCHEMA, key)

    def apply(self, batch: DataFrame, label: str) -> None:
        stored = self._versions.read_matching(batch.select("transaction_id")).drop(
            *_DERIVED_COLUMNS
        )
        incoming = batch.withColumnRenamed("changed_at", "valid_from").select(
            stored.columns
        )
        self._versions.upsert(
            _versions(checkpoint(incoming.unionByName(stored).distinct())), label
        )

    def read(self) -> DataFrame:
        return self._versions.read()


def _versions(changes: DataFrame) -> DataFrame:
    with_aggregates = with_running_aggregates(
        changes,
        group=["transaction_id"],
        order=[desc("change_id")],
        measures={
            "changes": running_count(Span.WHOLE),
            "later": running_count(Span.BEFORE),
            "next": running_min(struct("change_id", "valid_from"), Span.BEFORE),
        },
    )
    return with_aggregates.withColumns(
        {
            "version_no": col("changes") - zeroifnull("later"),
            "valid_to": col("next.valid_from"),
            "is_current": isnull("next") & (col("change_type") != "delete"),
        }
    )
