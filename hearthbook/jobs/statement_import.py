"""Append raw statement lines to the stored transactions.

Each run first atomically records the validation result and id of every new line in a write-ahead
journal, then applies the journal. If a run is interrupted, the next one applies the remaining
entries, so no line is appended twice and ids stay stable.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
)

from hearthbook.functions.parsing import parse_as
from hearthbook.jobs.transaction_store import TransactionStore
from hearthbook.ledger import Ledger
from hearthbook.operators.overview import transaction_summary_aggs
from hearthbook.operators.records import first_violated_rule
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import assign_ids
from hearthbook.schema import ID, STATEMENT_LINES, TEXT, TIMESTAMP, TRANSACTIONS
from hearthbook.sources.stored import StoredTable
from hearthbook.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

# The rejection reason for each column that can fail validation, in validation order.
_REJECT_REASONS = {
    "transaction_date": "date",
    "amount": "amount",
    "transaction_type": "type",
    "merchant": "merchant",
    "is_recurring": "flag",
}


@dataclass(frozen=True)
class ImportResult:
    """The cumulative result of all imports into a store.

    ``outcome`` has one row per line, ``quarantine`` the unmodified rejected lines with their
    ``reason``, and ``summary`` the row count and date range of all stored transactions.
    """

    outcome: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def import_statement_lines(
    lines: DataFrame, ledger: Ledger, store: TransactionStore
) -> ImportResult:
    """Validate new lines, append the valid ones to the store and quarantine the rest.

    Accounts and categories are looked up in ``ledger``. Accepted lines get consecutive ids in line
    order. All lines in a run, and therefore in an upload, become visible atomically.
    """
    spark = lines.sparkSession
    quarantine_schema = STATEMENT_LINES.schema.add("reason", TEXT)
    quarantine = StoredTable(
        spark, f"{store.folder}/import_quarantine", quarantine_schema, ["line_id"]
    )
    entry_schema = STATEMENT_LINES.schema.add("reason", TEXT).add("transaction_id", ID)
    journal = StoredTable(
        spark,
        f"{store.folder}/import_journal",
        entry_schema.add("loaded_at", TIMESTAMP),
        ["line_id"],
    )

    _apply_journal(journal, store, quarantine)
    new_lines = checkpoint(
        lines.distinct().join(journal.read(), "line_id", "left_anti")
    )
    if not new_lines.isEmpty():
        validated = checkpoint(validate_lines(new_lines, ledger))
        accepted = assign_ids(
            validated.filter(_is_accepted()),
            ["line_id"],
            "transaction_id",
            store.highest_id() + 1,
        )
        entries = accepted.unionByName(
            validated.filter(~_is_accepted()), allowMissingColumns=True
        )
        journal.append(
            entries.withColumn("loaded_at", localtimestamp()),
            f"import-{uuid.uuid4().hex}",
        )
        _apply_journal(journal, store, quarantine)

    outcome = journal.read().select(
        "line_id",
        "household_id",
        "reason",
        "transaction_id",
        when(_is_accepted(), _parse_column("transaction_date")).alias(
            "transaction_date"
        ),
        when(_is_accepted(), _parse_column("amount")).alias("amount"),
    )
    summary = checkpoint(store.read().agg(*transaction_summary_aggs()))
    log.info("%s holds %d transactions from %s to %s", store.folder, *summary.first())
    return ImportResult(outcome, quarantine.read(), summary)


def validate_lines(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add a ``reason`` column with each line's first failed check, or null if the line is valid."""
    failures = [
        when(
            first_violated_rule(TRANSACTIONS.field(name), col(name)).isNotNull(), reason
        )
        for name, reason in _REJECT_REASONS.items()
    ]
    joined = lines
    for reason, reference_df in (
        ("account", ledger.accounts),
        ("category", ledger.categories),
    ):
        foreign_key = f"{reason}_id"
        found_column = f"{reason}_found"
        valid_keys = reference_df.select(
            "household_id", foreign_key, lit(True).alias(found_column)
        )
        joined = lookup_join(
            joined,
            valid_keys,
            ["household_id", foreign_key],
            "left",
            spread_by="line_id",
            census=lines,
        )
        failures.append(when(isnotnull(foreign_key) & isnull(found_column), reason))
    return joined.select(*lines.columns, coalesce(*failures).alias("reason"))


def to_transactions(accepted: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Convert accepted lines with a ``transaction_id`` to typed transactions, filling defaults."""
    parsed_columns = {name: _parse_column(name) for name in _REJECT_REASONS}
    return conform_to_schema(
        accepted.withColumns(parsed_columns), TRANSACTIONS, load_time
    )


def _apply_journal(
    journal: StoredTable, store: TransactionStore, quarantine: StoredTable
) -> None:
    """Write each pending journal entry to the store or the quarantine table."""
    for label in journal.labels_missing_from(store.table):
        accepted = journal.rows_written(label).filter(_is_accepted())
        store.append(to_transactions(accepted, col("loaded_at")), label)
    for label in journal.labels_missing_from(quarantine):
        quarantine.append(journal.rows_written(label).filter(~_is_accepted()), label)


def _parse_column(name: str) -> Column:
    return parse_as(col(name), TRANSACTIONS.field(name).type)


def _is_accepted() -> Column:
    return isnull("reason")
