"""Ingest the three weekly feeds into one stored ledger, using a single transaction id sequence.

The change log is merged first and keeps its ids. The sequence continues after the highest id ever
used by the ledger or any change, and assigns ids to the accepted statement lines and then to the
new households' transactions.

Each week is written as a new version of the store, together with the outcome of every line and
record so far and the origin of every transaction that came from a feed. Readers therefore never
see a partially written week, and redelivered rows are skipped.
"""

import logging
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    width_bucket,
    zeroifnull,
)

from hearthbook.functions.transactions import transaction_month
from hearthbook.jobs.load import load_ledgers
from hearthbook.jobs.onboarding import remap_ids
from hearthbook.jobs.rebuild import write_ledger
from hearthbook.jobs.statement_import import to_transactions, validate_lines
from hearthbook.jobs.transaction_store import check_id_conflicts
from hearthbook.ledger import Ledger
from hearthbook.operators.changes import get_latest_changes
from hearthbook.operators.overview import transaction_summary_aggs
from hearthbook.plans.joins import anti_join, lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import assign_ids
from hearthbook.plans.sieve import split_by_bloom_filter
from hearthbook.plans.skew import get_shuffle_partitions
from hearthbook.schema import (
    LEDGER_TABLES,
    LOAD_RECORDS,
    MONTH_PARTITION,
    STATEMENT_LINES,
    TEXT,
    TRANSACTIONS,
)
from hearthbook.session import run_concurrently, ensure_checkpoint_dir
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.tables import create_literal_df, read_files, write_files
from hearthbook.sources.versions import get_current_version, new_version

log = logging.getLogger(__name__)

_ID_COLUMN = TRANSACTIONS.key

# Metadata stored in each version with the seven ledger tables. Origins include deleted transactions.
_METADATA_SCHEMAS = {
    "origins": f"{_ID_COLUMN} long, household_id long, source string, source_id long, is_issued boolean",
    "deliveries": "source string, source_id long, is_applied boolean",
    "rejected_lines": STATEMENT_LINES.schema.add("reason", TEXT),
    "rejected_records": LOAD_RECORDS.schema.add("status", TEXT).add("reason", TEXT),
}


class _TransactionStats(NamedTuple):
    """A ledger's maximum transaction id, if any, and an expression that buckets household ids."""

    highest_id: int | None
    band: Column


@dataclass(frozen=True)
class Intake:
    """The cumulative state of a store across all weekly runs.

    ``origins`` identifies the source change, line or record of every transaction that differs from
    the initial ledger, and ``deliveries`` lists every feed row applied or rejected so far. Rejected
    lines and records are stored unmodified, with their ``reason``. ``extent`` caches ``summary``
    if it was computed while the transactions were written.
    """

    ledger: Ledger
    origins: DataFrame
    deliveries: DataFrame
    rejected_lines: DataFrame
    rejected_records: DataFrame
    extent: DataFrame | None = None

    def transactions(self) -> DataFrame:
        """Return the stored transactions with their ``source`` and ``source_id``."""
        df = self.ledger.transactions
        origins = self.origins.select(_ID_COLUMN, "source", "source_id")
        # All ids from the first issued one up have an origin and would only saturate the Bloom filter.
        min_issued_id = (
            self.origins.filter("is_issued").agg(F.min(_ID_COLUMN)).first()[0]
        )
        is_older = (
            lit(True) if min_issued_id is None else col(_ID_COLUMN) < min_issued_id
        )
        older_ids = origins.filter(is_older).select(_ID_COLUMN)
        candidates, unmatched = split_by_bloom_filter(
            df.filter(is_older.isNotNull()), older_ids, also=~is_older
        )
        joined = lookup_join(candidates, origins, [_ID_COLUMN], "left", spread_by=None)
        combined = joined.unionByName(unmatched, allowMissingColumns=True)
        return combined.withColumn("source", coalesce("source", lit("ledger")))

    def feed_report(self) -> DataFrame:
        """Count ``applied`` and ``rejected`` rows per feed; superseded changes count as neither."""
        is_applied = col("is_applied")
        return self.deliveries.groupBy("source").agg(
            count_if(is_applied).alias("applied"),
            count_if(~is_applied).alias("rejected"),
        )

    def summary(self) -> DataFrame:
        """Return the row count and date range of the stored transactions."""
        if self.extent is not None:
            return self.extent
        return self.ledger.transactions.agg(*transaction_summary_aggs())


def ingest_weekly_feeds(
    ledger: Ledger,
    changes: DataFrame,
    lines: DataFrame,
    records: DataFrame,
    store_path: str,
) -> Intake:
    """Apply the feeds to the ledger at ``store_path``, or to ``ledger`` if the store is empty.

    Afterwards the store can be read with ``Ledger.read``. If a change conflicts with an id issued
    by the sequence, ``IdConflictError`` is raised and nothing is written.
    """
    spark = ledger.spark
    stored_state = read_ingestion_state(spark, store_path)
    empty_metadata = {
        name: create_literal_df(spark, [], schema)
        for name, schema in _METADATA_SCHEMAS.items()
    }
    previous_state = stored_state or Intake(ledger, **empty_metadata)
    check_id_conflicts(changes, previous_state.origins.filter("is_issued"))
    pending_feeds = [
        checkpoint(_filter_newer_changes(changes, previous_state.origins)),
        checkpoint(
            _filter_new_records(lines, "line_id", "import", previous_state.deliveries)
        ),
        checkpoint(
            _filter_new_records(
                records, "record_id", "onboarding", previous_state.deliveries
            )
        ),
    ]
    summary = None
    if stored_state is None or not all(feed.isEmpty() for feed in pending_feeds):
        stats = _compute_transaction_stats(previous_state.ledger.transactions)
        checkpoint_dir = HadoopDirectory(spark, ensure_checkpoint_dir(spark))
        with checkpoint_dir.temporary("loads") as name, new_version(
            spark, store_path
        ) as version_path:
            new_state = _apply_feeds(
                previous_state,
                *pending_feeds,
                stats.highest_id,
                f"{checkpoint_dir.path}/{name}",
            )
            summary = _write(new_state, version_path, stats.band)

    current_state = replace(read_ingestion_state(spark, store_path), extent=summary)
    for source, applied_count, rejected_count in current_state.feed_report().collect():
        log.info(
            "Feed %s: %d rows applied, %d rejected",
            source,
            applied_count,
            rejected_count,
        )
    log.info(
        "%s holds %d transactions from %s to %s",
        store_path,
        *current_state.summary().first(),
    )
    return current_state


def read_ingestion_state(spark: SparkSession, store_path: str) -> Intake | None:
    """Read the latest committed version of the store, or return None if there is none."""
    version = get_current_version(spark, store_path)
    if version is None:
        return None
    folder = f"{store_path}/{version}"
    metadata = {
        name: read_files(spark, f"{folder}/{name}", schema)
        for name, schema in _METADATA_SCHEMAS.items()
    }
    return Intake(Ledger.read(spark, folder), **metadata)


def _filter_newer_changes(changes: DataFrame, origins: DataFrame) -> DataFrame:
    is_newer = ~col("source").eqNullSafe("change") | (
        col("change_id") > col("source_id")
    )
    joined = get_latest_changes(changes).join(
        origins.drop("household_id"), _ID_COLUMN, "left"
    )
    return joined.filter(is_newer).withColumn(
        "is_issued", col("is_issued").eqNullSafe(True)
    )


def _filter_new_records(
    feed: DataFrame, key: str, source: str, deliveries: DataFrame
) -> DataFrame:
    processed_ids = deliveries.filter(col("source") == source).select(
        col("source_id").alias(key)
    )
    return anti_join(feed, processed_ids).dropDuplicates([key])


def _compute_transaction_stats(transactions: DataFrame) -> _TransactionStats:
    """Compute the statistics needed for id assignment and writing, in one column-pruned scan.

    The number of household id buckets is the largest month's share of the shuffle partitions.
    """
    monthly_stats = transactions.groupBy(transaction_month()).agg(
        F.max(_ID_COLUMN).alias(_ID_COLUMN),
        F.min("household_id").alias("low"),
        F.max("household_id").alias("high"),
        count("*").alias("size"),
    )
    num_buckets_expr = ceil(
        F.max("size")
        / F.sum("size")
        * get_shuffle_partitions(transactions.sparkSession)
    )
    max_id, min_household_id, max_household_id, num_buckets = monthly_stats.agg(
        F.max(_ID_COLUMN), F.min("low"), F.max("high"), num_buckets_expr
    ).first()
    bucket = width_bucket(
        "household_id", lit(min_household_id), lit(max_household_id), lit(num_buckets)
    )
    return _TransactionStats(max_id, bucket)


def _apply_feeds(
    state: Intake,
    changes: DataFrame,
    lines: DataFrame,
    records: DataFrame,
    max_id: int | None,
    temp_path: str,
) -> Intake:
    ledger = state.ledger
    # Reads and size estimates of a checkpoint cover all columns, so checkpoint the ids separately.
    changed_ids = checkpoint(changes.select(_ID_COLUMN))
    used_ids = _union_all([_ID_COLUMN], state.origins, changed_ids)
    next_id = (
        used_ids.agg(zeroifnull(greatest(F.max(_ID_COLUMN), lit(max_id)))).first()[0]
        + 1
    )

    validated_lines = checkpoint(
        validate_lines(lines, ledger).withColumn("is_applied", isnull("reason"))
    )
    accepted_lines = assign_ids(
        validated_lines.filter("is_applied"), ["line_id"], _ID_COLUMN, next_id
    )
    imported = to_transactions(accepted_lines)

    load_result = load_ledgers(records, temp_path)
    local_ids = load_result.keys.filter(col("table_name") == TRANSACTIONS.name)
    assigned_ids = assign_ids(
        local_ids, ["record_id"], _ID_COLUMN, next_id + accepted_lines.count()
    )
    id_map = assigned_ids.select(
        "household_id", "local_id", col(_ID_COLUMN).alias("ledger_id")
    )
    onboarded = remap_ids(
        load_result.ledger, ledger, {TRANSACTIONS.name: id_map}
    ).ledger

    candidates, unmatched = split_by_bloom_filter(ledger.transactions, changed_ids)
    unchanged = unmatched.union(anti_join(candidates, changed_ids))
    merged = ledger.with_transactions(
        _union_all(
            TRANSACTIONS.columns,
            unchanged,
            changes.filter(~col("is_deleted")),
            imported,
        )
    )
    tables = {
        t.name: merged.table(t).unionByName(onboarded.table(t)) for t in LEDGER_TABLES
    }
    applied_changes = _tag_source(changes, "change", "change_id").withColumn(
        "is_applied", lit(True)
    )
    record_outcomes = load_result.outcome.withColumn(
        "is_applied", col("status") == "loaded"
    )
    metadata_parts = {
        "origins": [
            anti_join(state.origins, changed_ids),
            applied_changes,
            _tag_source(accepted_lines, "import", "line_id").withColumn(
                "is_issued", lit(True)
            ),
            _tag_source(assigned_ids, "onboarding", "record_id").withColumn(
                "is_issued", lit(True)
            ),
        ],
        "deliveries": [
            state.deliveries,
            applied_changes,
            _tag_source(validated_lines, "import", "line_id"),
            _tag_source(record_outcomes, "onboarding", "record_id"),
        ],
        "rejected_lines": [
            state.rejected_lines,
            validated_lines.filter(~col("is_applied")),
        ],
        "rejected_records": [state.rejected_records, load_result.quarantine],
    }
    metadata = {
        name: _union_all(dfs[0].columns, *dfs) for name, dfs in metadata_parts.items()
    }
    return Intake(Ledger.of(ledger.spark, **tables), **metadata)


def _write(state: Intake, folder: str, bucket: Column) -> DataFrame:
    """Write a version and return the row count and date range of its transactions."""
    spark = state.ledger.spark
    observation = Observation()

    def rebalance_and_observe(df: DataFrame) -> DataFrame:
        # Range partitioning would run the merge twice. AQE splits large buckets and coalesces small ones.
        rebalanced = df.withColumn("_band", bucket).hint(
            "rebalance", MONTH_PARTITION, "_band"
        )
        # Observe after the shuffle so that retried tasks are counted only once.
        return rebalanced.drop("_band").observe(
            observation, *transaction_summary_aggs()
        )

    def write_metadata(name: str) -> None:
        write_files(getattr(state, name), f"{folder}/{name}")

    write_ledger(state.ledger, folder, rebalance_and_observe)
    run_concurrently(spark, write_metadata, list(_METADATA_SCHEMAS))
    return create_literal_df(
        spark, [tuple(observation.get.values())], state.summary().schema
    )


def _tag_source(df: DataFrame, source: str, source_id_column: str) -> DataFrame:
    return df.withColumns({"source": lit(source), "source_id": col(source_id_column)})


def _union_all(columns: list[str], *dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select(columns) for df in dfs])
