"""Batch-level checks on uploaded statement lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    nullif,
    struct,
    to_json,
    xxhash64,
)

from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.schema import STATEMENT_LINES

# Columns that may differ when a batch is resent.
_DELIVERY_COLUMNS = ("line_id", "batch_id", "statement_date")


def resent_batches(lines_df: DataFrame) -> DataFrame:
    """Return the batches that were delivered in full more than once.

    ``times_sent`` counts deliveries with the same line ids, which an import ignores. A batch with
    an ``original_batch_id`` duplicates that earlier batch under new ids and would be booked twice.

    Batches are compared by line count and two sums of 64-bit line hashes. Sums are
    order-independent and do not require a single task to process the whole batch.
    """
    content_cols = [
        name for name in STATEMENT_LINES.columns if name not in _DELIVERY_COLUMNS
    ]
    content_json = to_json(struct(content_cols))
    hashes = {
        f"hash_{n}": xxhash64(lit(n), content_json).cast("decimal(20,0)")
        for n in range(2)
    }
    batches_df = checkpoint(
        lines_df.withColumns(hashes)
        .groupBy("line_id", "batch_id", "household_id", *hashes)
        .count()
        .groupBy("batch_id", "household_id")
        .agg(
            count("*").alias("line_count"),
            F.min("count").alias("times_sent"),
            *[F.sum(name).alias(name) for name in hashes],
        )
    )
    fingerprint_cols = ["household_id", "line_count", *hashes]
    first_batches_df = batches_df.groupBy(fingerprint_cols).agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return (
        lookup_join(
            batches_df, first_batches_df, fingerprint_cols, spread_by="batch_id"
        )
        .withColumn("original_batch_id", nullif("first_batch_id", "batch_id"))
        .filter((col("times_sent") > 1) | isnotnull("original_batch_id"))
        .select(
            "batch_id", "household_id", "line_count", "times_sent", "original_batch_id"
        )
    )
