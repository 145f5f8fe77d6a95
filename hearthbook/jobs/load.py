"""Load complete household ledgers from raw insert records.

Parquet does not enforce constraints, so this job does. Every record gets exactly one status:

``unreadable``
    Its table name is not a ledger table, or its payload is not a JSON object.
``invalid``
    A required field is missing, or a value fails its type, size, allowed-values or range check.
``duplicate``
    An earlier valid record of the same household has the same key in the same table.
``dangling``
    It references, directly or transitively, a record that was not loaded for any reason.
``loaded``
    None of the above.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    when,
)

from hearthbook.functions.parsing import parse_as
from hearthbook.jobs.rebuild import write_ledger
from hearthbook.ledger import LOCAL_IDS_MARKER, Ledger
from hearthbook.operators.records import (
    RECORD_COLUMNS,
    payload_id,
    payload_fields,
    payload_violated_rule,
    text_or_default,
    with_parsed_payload,
)
from hearthbook.plans.forest import traverse_to_roots
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint, spilled
from hearthbook.plans.ranking import first_per_group
from hearthbook.schema import (
    CATEGORIES,
    DATE,
    LEDGER_TABLES,
    TIMESTAMP,
    TRANSACTIONS,
    Field,
    Table,
)
from hearthbook.session import run_concurrently
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.tables import read_files, write_files

log = logging.getLogger(__name__)

_REJECTED = "rejected"


@dataclass(frozen=True)
class LoadResult:
    """The tables and reports written by a load.

    ``ledger`` keeps the payload ids, which are unique only within a household. ``outcome`` has
    every record's ``status``, ``keys`` every loaded record's ``local_id``, ``quarantine`` the
    rejected records with ``payload`` and ``reason``, and ``summary`` the row count per table and
    the first and last transaction date.
    """

    ledger: Ledger
    outcome: DataFrame
    keys: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def load_ledgers(records: DataFrame, output: str) -> LoadResult:
    """Validate the records and publish the seven typed tables and the load reports to ``output``.

    The result does not depend on the current time or input order, so reruns give the same tables.
    """
    spark = records.sparkSession
    with (
        spilled(_validate_records(records.distinct()), "destination") as validated,
        HadoopDirectory(spark, output).publishing() as staging,
    ):
        key_violations = checkpoint(
            _find_key_violations(validated.filter(col("destination") != _REJECTED))
        )
        filtered = lookup_join(
            validated, key_violations, ["record_id"], "left_anti", spread_by=None
        )
        tables = {
            table.name: _to_typed_rows(filtered, table) for table in LEDGER_TABLES
        }
        write_ledger(Ledger.of(spark, **tables), staging)
        reports = _build_load_reports(
            validated, key_violations, Ledger.read(spark, staging)
        )
        HadoopDirectory(spark, staging).touch(LOCAL_IDS_MARKER)
        run_concurrently(
            spark,
            lambda name: write_files(reports[name], f"{staging}/load_{name}"),
            list(reports),
        )
    stored_reports = {
        name: read_files(spark, f"{output}/load_{name}", df.schema)
        for name, df in reports.items()
    }
    for name, count, first_date, last_date in stored_reports["summary"].take(
        len(LEDGER_TABLES)
    ):
        log.info(
            "Loaded %d rows into %s%s",
            count,
            name,
            f", {first_date} to {last_date}" if first_date else "",
        )
    return LoadResult(Ledger.read(spark, output, local_ids=True), **stored_reports)


def _build_load_reports(
    validated: DataFrame, key_violations: DataFrame, ledger: Ledger
) -> dict[str, DataFrame]:
    outcomes = lookup_join(
        validated, key_violations, ["record_id"], "left", spread_by=None
    ).withColumns(
        {
            "status": coalesce("status", "key_status", lit("loaded")),
            "reason": coalesce("reason", "key_reason"),
        }
    )
    is_loaded = col("status") == "loaded"
    rejected = outcomes.filter(~is_loaded)
    return {
        "outcome": outcomes.select(*RECORD_COLUMNS, "status"),
        "keys": outcomes.filter(is_loaded).select(
            *RECORD_COLUMNS, col("key").alias("local_id")
        ),
        "quarantine": rejected.select(
            *RECORD_COLUMNS, "payload", "received_at", "status", "reason"
        ),
        "summary": _summarize_ledger(ledger),
    }


def _dispatch_by_table(build_expr: Callable[[Table], Column]) -> Column:
    """Return a column that selects the expression matching each record's ``table_name``."""
    return coalesce(
        *[
            when(col("table_name") == table.name, build_expr(table))
            for table in LEDGER_TABLES
        ]
    )


def _first_validation_error(table: Table) -> Column:
    errors = [
        concat(lit(f"{field.name}: "), payload_violated_rule(field))
        for field in payload_fields(table)
    ]
    return coalesce(*errors)


def _extract_foreign_keys(table: Table) -> Column:
    foreign_keys = [
        struct(lit(field.name), lit(field.references), payload_id(field))
        for field in table.fields
        if field.references
    ]
    return array(foreign_keys).cast(
        "array<struct<column_name:string,id_table:string,id:bigint>>"
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Apply row-level validation and extract each record's ``key`` and ``references``."""
    is_unreadable = col("fields").isNull()
    is_ledger_table = col("table_name").isin([table.name for table in LEDGER_TABLES])
    unreadable_reason = when(is_ledger_table, "payload: not_object").otherwise(
        "table_name: unknown"
    )
    status = when(is_unreadable, "unreadable").when(
        col("reason").isNotNull(), "invalid"
    )
    return (
        with_parsed_payload(records)
        .withColumn(
            "reason",
            when(is_unreadable, unreadable_reason).otherwise(
                _dispatch_by_table(_first_validation_error)
            ),
        )
        .withColumns(
            {
                "status": status,
                "destination": when(status.isNull(), col("table_name")).otherwise(
                    _REJECTED
                ),
                "key": _dispatch_by_table(
                    lambda table: payload_id(table.field(table.key))
                ),
                "references": _dispatch_by_table(_extract_foreign_keys),
            }
        )
    )


def _find_key_violations(valid_records: DataFrame) -> DataFrame:
    """Return the duplicate and dangling records, with ``key_status`` and ``key_reason``."""
    record_keys = valid_records.select(*RECORD_COLUMNS, "key", "references")
    deduplicated = checkpoint(
        first_per_group(
            record_keys, ["household_id", "table_name", "key"], ["record_id"]
        )
    )
    duplicates = record_keys.join(deduplicated, "record_id", "left_anti").select(
        "record_id",
        lit("duplicate").alias("key_status"),
        _dispatch_by_table(lambda table: lit(f"{table.key}: duplicate_key")).alias(
            "key_reason"
        ),
    )
    dangling = (
        _find_dangling_references(deduplicated)
        .groupBy("record_id")
        .agg(concat(F.min("column_name"), lit(": dangling")).alias("key_reason"))
        .withColumn("key_status", lit("dangling"))
    )
    return duplicates.unionByName(dangling)


def _find_dangling_references(records: DataFrame) -> DataFrame:
    """Return the references whose target is missing or is a category with a missing ancestor."""
    join_keys = ["household_id", "id_table", "id"]
    targets = records.select(
        "household_id",
        col("table_name").alias("id_table"),
        col("key").alias("id"),
        lit(True).alias("exists"),
    )
    references = records.select(*RECORD_COLUMNS, "key", inline("references")).dropna(
        subset="id"
    )
    resolved = checkpoint(
        lookup_join(references, targets, join_keys, "left", spread_by="record_id")
    )

    # Only categories both have foreign keys and are referenced. Treating those with a missing
    # parent as roots makes the traversal return exactly the orphaned subtrees.
    def node_key(id_column: str) -> Column:
        return struct("household_id", "id_table", col(id_column).alias("id"))

    edges = resolved.filter(col("table_name") == CATEGORIES.name).select(
        node_key("key").alias("node"),
        when(col("exists"), node_key("id")).alias("parent"),
    )
    orphaned_categories = traverse_to_roots(edges).rooted.select("node.*")
    return resolved.filter(col("exists").isNull()).unionByName(
        lookup_join(
            resolved, orphaned_categories, join_keys, "left_semi", spread_by="record_id"
        )
    )


def _to_typed_rows(records: DataFrame, table: Table) -> DataFrame:
    """Convert one table's records to its schema, using ``received_at`` as the load time."""

    def field_expr(field: Field) -> Column:
        if field in payload_fields(table):
            return parse_as(text_or_default(field), field.type)
        if field.name == "household_id":
            return col("household_id")
        return (
            col("received_at")
            if field.type == TIMESTAMP
            else lit(None).cast(field.type)
        )

    table_records = records.filter(col("destination") == table.name)
    return table_records.select(
        [field_expr(field).alias(field.name) for field in table.fields]
    )


def _summarize_ledger(ledger: Ledger) -> DataFrame:
    def summarize_table(table: Table) -> DataFrame:
        date_col = (
            col("transaction_date") if table is TRANSACTIONS else lit(None).cast(DATE)
        )
        return ledger.table(table).select(
            lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, LEDGER_TABLES))
