"""Helpers for building small test tables from partially specified rows."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from hearthbook import Ledger, schema
from hearthbook.schema import Table
from hearthbook.sources.jdbc import JdbcDatabase

AS_OF = date(2025, 10, 24)

ALL_TABLES = (
    *schema.LEDGER_TABLES,
    schema.CHANGES,
    schema.STATEMENT_LINES,
    schema.LOAD_RECORDS,
    schema.BUDGET_TEMPLATES,
)

_LEDGER_TABLES_BY_ATTR = {
    "transactions": schema.TRANSACTIONS,
    "categories": schema.CATEGORIES,
    "accounts": schema.ACCOUNTS,
    "budgets": schema.BUDGETS,
    "goals": schema.GOALS,
    "debts": schema.DEBTS,
    "recurring": schema.RECURRING,
}

# Defaults for columns a test omits. The primary key defaults to the row's 1-based position.
_DEFAULT_VALUES = {
    "household_id": 1,
    "account_id": 1,
    "category_id": 1,
    "batch_id": 1,
    "transaction_date": "2025-10-10",
    "start_date": "2025-01-01",
    "amount": "10",
    "transaction_type": "debit",
    "category_name": "Food",
    "category_type": "expense",
    "account_name": "Everyday",
    "account_type": "checking",
    "budget_period": "monthly",
    "goal_name": "Goal",
    "debt_name": "Loan",
    "principal_amount": "1000",
    "is_active": True,
    "change_type": "update",
    "changed_at": "2025-10-25 12:00",
    "received_at": "2025-10-25 12:00",
}

_CONVERTERS = {
    DecimalType: lambda value: Decimal(str(value)),
    DateType: lambda value: date.fromisoformat(str(value)),
    TimestampNTZType: lambda value: datetime.fromisoformat(str(value)),
}

Rows = Sequence[Mapping[str, object]]


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build a typed Arrow table with defaults. Decimals, dates and timestamps may be strings."""
    records = []
    for position, row in enumerate(rows, 1):
        assert set(row) <= set(table.columns), f"unknown columns in {row}"
        record = {**_DEFAULT_VALUES, table.key: position, **row}
        for field in table.fields:
            convert = _CONVERTERS.get(type(field.type))
            if convert and record.get(field.name) is not None:
                record[field.name] = convert(record[field.name])
        records.append(record)
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_table_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_ledger(spark: SparkSession, **overrides: Rows) -> Ledger:
    """Build a ledger from the given rows, defaulting to one expense category and one account."""
    rows_by_attr = {"categories": [{}], "accounts": [{}], **overrides}
    tables = {_LEDGER_TABLES_BY_ATTR[attr]: rows for attr, rows in rows_by_attr.items()}
    return Ledger.of(
        spark, **{t.name: make_table_df(spark, t, rows) for t, rows in tables.items()}
    )


def append_parquet_file(folder: Path | str, table: Table, rows: Rows) -> None:
    """Atomically add a Parquet file to a table, so streams never read a partial file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(table_dir / f"part-{part_number:03}.parquet")


def write_data_dir(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write the given tables to a data folder, leaving the rest empty, and return its path."""
    for table in ALL_TABLES:
        append_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def read_records(folder: str, table: Table) -> list[dict]:
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def create_in_memory_database() -> JdbcDatabase:
    """Create an in-memory Derby database inside the Spark JVM."""
    return JdbcDatabase(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def to_decimals(*amounts: object) -> tuple[Decimal | None, ...]:
    return tuple(None if amount is None else Decimal(str(amount)) for amount in amounts)
