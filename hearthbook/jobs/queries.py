"""Entry points that run each job on a data folder and return its output or manifest.

Results are written to ``output``, which defaults to a new subfolder of the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from hearthbook.jobs import exports, intake, load, lookup, onboarding, rebuild, reports
from hearthbook.jobs.datasets import publish
from hearthbook.jobs.statement_import import import_statement_lines
from hearthbook.jobs.transaction_store import TransactionStore
from hearthbook.ledger import DEFAULT_AS_OF, Ledger
from hearthbook.operators import budgets, enrichment
from hearthbook.schema import (
    BUDGET_TEMPLATES,
    BUDGETS,
    CHANGES,
    LOAD_RECORDS,
    STATEMENT_LINES,
)
from hearthbook.session import make_temp_path
from hearthbook.sources.jdbc import JdbcDatabase, get_configured_database
from hearthbook.sources.tables import read_table


def ledger_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the raw insert records into the seven tables and return each record's status."""
    records = read_table(spark, folder, LOAD_RECORDS)
    return load.load_ledgers(records, output or make_temp_path(spark, "load")).outcome


def ledger_onboarding(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the new households, store them with ledger-wide ids and return the id mapping."""
    output = output or make_temp_path(spark, "onboarding")
    load_result = load.load_ledgers(
        read_table(spark, folder, LOAD_RECORDS), f"{output}/loaded"
    )
    remapped = onboarding.remap_ids(load_result.ledger, Ledger.read(spark, folder))
    rebuild.save_ledger(remapped.ledger, f"{output}/ledger")
    return publish(remapped.id_map, output, "id_map")


def ledger_rebuild(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rewrite the ledger partitioned by month, register SQL views and return control totals."""
    return rebuild.rebuild_ledger(
        spark, folder, output or make_temp_path(spark, "ledger")
    )


def transaction_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the statement lines to the stored transactions and return each line's outcome."""
    ledger = Ledger.read(spark, folder)
    lines = read_table(spark, folder, STATEMENT_LINES)
    return import_statement_lines(
        lines, ledger, _create_seeded_store(ledger, output)
    ).outcome


def transaction_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored transactions and return the merged table."""
    store = _create_seeded_store(Ledger.read(spark, folder), output)
    store.merge(read_table(spark, folder, CHANGES))
    return store.read()


def transaction_lookup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the transactions by id and return the stored rows for the ids in the change log."""
    store_path = output or make_temp_path(spark, "lookup")
    lookup.store_by_id(Ledger.read(spark, folder).transactions, store_path)
    return lookup.fetch_transactions(store_path, read_table(spark, folder, CHANGES))


def weekly_intake(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply all three feeds to one stored ledger and return its transactions with their sources."""
    feeds = [
        read_table(spark, folder, table)
        for table in (CHANGES, STATEMENT_LINES, LOAD_RECORDS)
    ]
    store_path = output or make_temp_path(spark, "intake")
    transactions = intake.ingest_weekly_feeds(
        Ledger.read(spark, folder), *feeds, store_path
    ).transactions()
    origin_columns = ["transaction_id", "household_id", "source", "source_id"]
    detail_columns = ["account_id", "category_id", "transaction_date", "amount"]
    return transactions.select(
        *origin_columns, *detail_columns, "merchant", "transaction_type"
    )


def analytics_reports_run(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the five standard reports and return their control totals."""
    output = output or make_temp_path(spark, "reports")
    return reports.run_standard_reports(Ledger.read(spark, folder), as_of, output)


def monthly_report(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish every household's monthly report and return the report lines."""
    output = output or make_temp_path(spark, "monthly-report")
    return reports.publish_monthly_report(Ledger.read(spark, folder), as_of, output)


def dashboard_export(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Export the six dashboard datasets and return the manifest."""
    output = output or make_temp_path(spark, "dashboard")
    return exports.export_dashboard(Ledger.read(spark, folder), as_of, output)


def budget_listing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all budgets with their category names to CSV and return the rows as read back."""
    listing = budgets.budget_listing(Ledger.read(spark, folder)).sortWithinPartitions(
        "budget_id"
    )
    return exports.export_csv(
        listing, BUDGETS.name, output or make_temp_path(spark, "budgets")
    )


def budgets_from_template(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write a new budgets table from the budget templates and return it."""
    templates = read_table(spark, folder, BUDGET_TEMPLATES)
    new_budgets = budgets.budgets_from_template(
        Ledger.read(spark, folder).categories, templates, as_of
    )
    return publish(
        new_budgets,
        output or make_temp_path(spark, "budgets"),
        f"{BUDGETS.name}.parquet",
    )


def coerce_date_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the statement lines with typed date columns and return the conversion report."""
    result = enrichment.coerce_date_columns(read_table(spark, folder, STATEMENT_LINES))
    publish(
        result.table,
        output or make_temp_path(spark, "typed-lines"),
        "typed_statement_lines",
    )
    return result.report


def _create_seeded_store(ledger: Ledger, output: str | None) -> TransactionStore:
    store = TransactionStore(
        ledger.spark, output or make_temp_path(ledger.spark, "transactions")
    )
    store.seed(ledger.transactions)
    return store
