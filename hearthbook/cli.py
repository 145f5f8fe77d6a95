"""The ``hearthbook`` command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hearthbook import schema
from hearthbook.catalog import all_queries
from hearthbook.jobs.database import database_ledger
from hearthbook.jobs.datasets import publish
from hearthbook.jobs.exports import export_dashboard
from hearthbook.jobs.load import load_ledgers
from hearthbook.jobs.lookup import fetch_transactions
from hearthbook.jobs.rebuild import VIEWS, register_views, save_ledger
from hearthbook.jobs.statement_import import import_statement_lines
from hearthbook.jobs.transaction_store import TransactionStore
from hearthbook.ledger import Ledger
from hearthbook.operators.overview import ledger_summary
from hearthbook.session import build_session
from hearthbook.sources.jdbc import get_configured_database
from hearthbook.sources.tables import FILE_FORMATS, create_literal_df, read_table

Handler = Callable[[SparkSession, argparse.Namespace], int | None]

_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <table>.parquet",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day to report on (default: today)",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "format of written files",
    },
    "--start-date": {
        "type": date.fromisoformat,
        "help": "first day of a query's date range",
    },
    "--end-date": {
        "type": date.fromisoformat,
        "help": "last day of a query's date range",
    },
    "--limit": {"type": int, "help": "rows per household of a top list"},
}

_QUERY_PARAMETERS = ("start_date", "end_date", "limit")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthbook").setLevel(logging.INFO)
    spark = build_session(f"hearthbook {args.command}", settings=dict(args.conf))
    try:
        return args.handler(spark, args) or 0
    except (AnalysisException, ValueError) as error:
        message = error.getMessage() if isinstance(error, AnalysisException) else error
        print(f"hearthbook: {message}", file=sys.stderr)
        return 1


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query or job by name. With --output, a query's result is written there as well."""
    query = all_queries()[args.name]
    accepted = inspect.signature(query).parameters
    params = {
        name: vars(args)[name]
        for name in _QUERY_PARAMETERS
        if vars(args)[name] is not None
    }
    if unsupported := [
        name.replace("_", "-") for name in params if name not in accepted
    ]:
        raise ValueError(f"{args.name} takes no --{unsupported[0]}")
    options = {"as_of": args.as_of, "output": args.output, **params}
    result = query(
        spark, args.data, **{k: v for k, v in options.items() if k in accepted}
    )
    if args.output is not None and "output" not in accepted:
        result = publish(result, args.output, args.name, args.format)
    _show(result, args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the ledger's tables and views."""
    referenced_views = [view for view in VIEWS if view in args.statement.lower()]
    register_views(Ledger.read(spark, args.data), referenced_views)
    _show(spark.sql(args.statement), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export the dashboard datasets. The exit status is 1 if any of them fails."""
    ledger = Ledger.read(spark, args.data)
    manifest = export_dashboard(
        ledger, args.as_of, args.output, args.format, args.fallback
    )
    _show(manifest, args)
    return 0 if manifest.filter(col("status") != "ok").isEmpty() else 1


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw insert records into the seven tables and report the row count per table."""
    records = read_table(spark, args.data, schema.LOAD_RECORDS)
    _show(load_ledgers(records, args.output).summary, args)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append statement lines to the transaction store at --output and print a summary."""
    ledger = Ledger.read(spark, args.data)
    store = TransactionStore(spark, args.output)
    store.seed(ledger.transactions)
    lines = read_table(spark, args.data, schema.STATEMENT_LINES)
    _show(import_statement_lines(lines, ledger, store).summary, args)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a ledger snapshot with the store's transactions, including imports and merges."""
    stored_df = (
        TransactionStore(spark, args.store).read().select(schema.TRANSACTIONS.columns)
    )
    _save(Ledger.read(spark, args.data).with_transactions(stored_df), args)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch transactions by id from the store written by 'run transaction_lookup'."""
    ids_df = create_literal_df(
        spark, [(txn_id,) for txn_id in args.ids], "transaction_id bigint"
    )
    _show(fetch_transactions(args.store, ids_df), args)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the ledger from the database at spark.hearthbook.jdbc.url to a data directory."""
    table_names = {schema.TRANSACTIONS.name: args.transactions_table}
    _save(
        database_ledger(
            spark, get_configured_database(spark), args.household_id, table_names
        ),
        args,
    )


def _save(ledger: Ledger, args: argparse.Namespace) -> None:
    summary = ledger_summary(save_ledger(ledger, args.output))
    _show(summary.filter(isnull("household_id")).drop("household_id"), args)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthbook", description="Household ledgers on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and jobs that 'run' knows.")

    def add_command(
        name: str, handler: Handler, *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        command.add_argument("--rows", type=int, default=20, help="rows to print")
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        command.set_defaults(handler=handler, as_of=date.today())
        return command

    run = add_command(
        "run",
        _run,
        "--data",
        "--as-of",
        "--format",
        "--start-date",
        "--end-date",
        "--limit",
    )
    run.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    run.add_argument("--output", help="folder to write to")
    add_command("sql", _sql, "--data").add_argument("statement")
    export = add_command("export", _export, "--data", "--output", "--as-of", "--format")
    export.add_argument(
        "--fallback", help="folder for CSV files if --output cannot be created"
    )
    add_command("load", _load, "--data", "--output")
    add_command("import", _import, "--data", "--output")
    snapshot = add_command("snapshot", _snapshot, "--data", "--output")
    snapshot.add_argument(
        "--store", required=True, help="folder of the stored transactions"
    )
    fetch = add_command("fetch", _fetch)
    fetch.add_argument(
        "--store", required=True, help="folder of the transactions stored by id"
    )
    fetch.add_argument("ids", type=int, nargs="+", metavar="ID")
    extract = add_command("extract", _extract, "--output")
    extract.add_argument(
        "--household-id", type=int, help="for tables without that column"
    )
    extract.add_argument("--transactions-table", default=schema.TRANSACTIONS.name)
    return parser
