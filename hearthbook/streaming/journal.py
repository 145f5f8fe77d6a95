"""Convert a change log with late, duplicate and out-of-order events into exact deltas."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hearthbook.operators.changes import get_latest_changes
from hearthbook.schema import ID, TRANSACTIONS
from hearthbook.sources.stored import StoredTable
from hearthbook.streaming.live import BATCH_POSITION_COL, INITIAL_LABEL, upsert_batches

# Transaction columns that the aggregates depend on.
TRACKED_COLUMNS = (
    "household_id",
    "account_id",
    "category_id",
    "transaction_date",
    "amount",
    "transaction_type",
)


class ChangeJournal:
    """Each transaction's latest change, if any, with its ``before`` and ``after`` row images.

    The journal is range-partitioned by transaction id, so a batch reads only the affected ranges
    and never scans the ledger. Duplicate and stale changes are ignored, so aggregates derived from
    the journal never double-count.
    """

    def __init__(self, spark: SparkSession, path: str):
        image_schema = StructType(
            [TRANSACTIONS.schema[name] for name in TRACKED_COLUMNS]
        )
        schema = StructType().add("transaction_id", ID).add("change_id", ID)
        self.table = StoredTable(
            spark,
            path,
            schema.add("before", image_schema).add("after", image_schema),
            ["transaction_id"],
        )

    def seed(self, transactions: DataFrame) -> None:
        """Load the initial ``transactions`` snapshot. Rows no aggregate uses may be omitted."""
        if self.table.labels()[:1] not in ([], [INITIAL_LABEL]):
            raise ValueError(
                "the journal was begun without its ledger; start in a new folder"
            )
        seed_columns = {
            "change_id": lit(None),
            "before": lit(None),
            "after": _build_row_image(),
        }
        self.table.replace(transactions.withColumns(seed_columns), INITIAL_LABEL)

    def record(self, changes: DataFrame, *labels: str) -> None:
        """Record the effect of ``changes`` on the journal's current transaction state.

        With multiple labels, each change must have a ``BATCH_POSITION_COL`` value. The batches are
        recorded as if applied sequentially, but share a single journal lookup.
        """
        batch_cols = [BATCH_POSITION_COL] if len(labels) > 1 else []
        after = when(~col("is_deleted"), _build_row_image()).alias("after")
        incoming = get_latest_changes(changes, *batch_cols).select(
            "transaction_id", "change_id", after, *batch_cols
        )
        stored = self.table.read_matching(
            changes.select("transaction_id"), sifted=bool(batch_cols)
        )
        recorded = stored.select(
            "transaction_id",
            col("change_id").alias("recorded"),
            col("after").alias("before"),
        )
        entries = (
            _build_multi_batch_entries(incoming, recorded)
            if batch_cols
            else _build_entries(incoming, recorded)
        )
        upsert_batches(self.table, entries, labels)

    def movements(self, label: str) -> DataFrame:
        """Return the rows a batch retracted (``weight`` -1) and added (``weight`` 1).

        ``amount`` is already multiplied by the weight.
        """
        weighted_images = [
            col(image_col).withField("weight", lit(weight))
            for image_col, weight in (("before", -1), ("after", 1))
        ]
        return (
            self.table.rows_written(label)
            .filter(~col("before").eqNullSafe(col("after")))
            .select(inline(array_compact(array(weighted_images))))
            .withColumn("amount", col("amount") * col("weight"))
        )


def _build_entries(incoming: DataFrame, recorded: DataFrame) -> DataFrame:
    joined = incoming.join(recorded, "transaction_id", "left")
    return joined.filter(_is_newer("change_id", "recorded"))


def _build_multi_batch_entries(incoming: DataFrame, recorded: DataFrame) -> DataFrame:
    """Like ``_build_entries``, but each batch builds on the state left by earlier batches."""
    batch_window = Window.partitionBy("transaction_id").orderBy(BATCH_POSITION_COL)
    max_prior_id = F.max("change_id").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_change = lag(struct("change_id", "after")).over(batch_window)
    # Match the join's null semantics: a change with a null transaction id has no predecessor.
    has_id = isnotnull("transaction_id")
    newer_changes = (
        incoming.withColumn("highest", when(has_id, max_prior_id))
        .filter(_is_newer("change_id", "highest"))
        .withColumn("previous", when(has_id, previous_change))
    )
    is_previous_newer = isnotnull("previous") & _is_newer(
        "previous.change_id", "recorded"
    )
    before = when(is_previous_newer, col("previous.after")).otherwise(col("before"))
    return _build_entries(newer_changes, recorded).withColumn("before", before)


def _is_newer(change_id_col: str, baseline_col: str) -> Column:
    return isnull(baseline_col) | (col(change_id_col) > col(baseline_col))


def _build_row_image() -> Column:
    return struct(*TRACKED_COLUMNS)
