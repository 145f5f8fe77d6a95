"""Base class and helpers for live tables: initialization, batch updates and streaming."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from hearthbook.plans.lineage import spilled
from hearthbook.sources.stored import StoredTable

INITIAL_LABEL = "initial"

# When multiple batches are processed together, this column holds the index of each row's label.
BATCH_POSITION_COL = "batch_position"


class LiveTable(ABC):
    """An incrementally maintained result, stored in ``folder`` with the state needed to resume."""

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self) -> None:
        """Write the table's initial state, unless a previous run already has."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply a batch idempotently. Retrying a label only completes its unfinished work."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the stream every ``interval``, or if None, process available data and stop."""
        self.prepare()
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            stream.writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.follow(stream).awaitTermination()
        return self.read()


def upsert_batches(
    table: StoredTable,
    df: DataFrame,
    labels: Sequence[str],
    remove: Column | None = None,
) -> None:
    """Compute ``df`` once, then upsert each ``BATCH_POSITION_COL`` batch in order under its label."""
    if len(labels) == 1:
        table.upsert(df, labels[0], remove)
        return
    # Rebalance so that tasks don't each re-sort their rows and write a small file per batch.
    rebalanced = df.select(*table.schema.names, BATCH_POSITION_COL).hint(
        "rebalance", BATCH_POSITION_COL
    )
    with spilled(rebalanced, BATCH_POSITION_COL) as materialized:
        for position, label in enumerate(labels):
            table.upsert(
                materialized.filter(col(BATCH_POSITION_COL) == position), label, remove
            )


def apply_deltas(
    totals: StoredTable, deltas: DataFrame, label: str | Sequence[str], count_col: str
) -> None:
    """Add signed ``deltas`` to the totals by key, deleting rows whose ``count_col`` reaches 0.

    With multiple labels, ``deltas`` must have one row per key and ``BATCH_POSITION_COL``. The
    stored totals are then looked up once for all batches.
    """
    labels = [label] if isinstance(label, str) else label
    measures = [name for name in totals.schema.names if name not in totals.key]
    affected = totals.read_matching(deltas.select(totals.key), sifted=len(labels) > 1)
    if len(labels) == 1:
        updated = (
            affected.unionByName(deltas.select(totals.schema.names))
            .groupBy(totals.key)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )
    else:
        increments = affected.withColumn(BATCH_POSITION_COL, lit(-1)).unionByName(
            deltas
        )
        updated = _compute_running_totals(
            increments, totals.key, measures, count_col
        ).filter(col(BATCH_POSITION_COL) >= 0)
    upsert_batches(totals, updated, labels, remove=col(count_col) == 0)


def _compute_running_totals(
    increments: DataFrame, key: Sequence[str], measures: Sequence[str], count_col: str
) -> DataFrame:
    """Return each key's totals after each batch. A deleted total restarts from null, not 0."""
    key_window = Window.partitionBy(*key).orderBy(BATCH_POSITION_COL)
    since_reset_window = Window.partitionBy(*key, "_beginnings").orderBy(
        BATCH_POSITION_COL
    )
    return (
        increments.withColumn(
            "_begins", F.sum(count_col).over(key_window) == col(count_col)
        )
        .withColumn("_beginnings", count_if("_begins").over(key_window))
        .withColumns({name: F.sum(name).over(since_reset_window) for name in measures})
    )
