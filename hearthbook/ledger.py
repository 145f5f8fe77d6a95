"""Access to the seven ledger tables that all operators read, for any number of households."""

from collections.abc import Callable
from datetime import date
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthbook import schema
from hearthbook.functions.dates import month_end, month_start
from hearthbook.schema import MONTH_PARTITION, Table
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.tables import create_literal_df, read_table
from hearthbook.sources.versions import resolve_current_dir

# Default reporting date for the directory-level queries.
DEFAULT_AS_OF = date(2025, 10, 24)

# Marker file for a directory whose IDs are unique only within each household, as after a load.
LOCAL_IDS_MARKER = "_local_ids"


class Ledger:
    """A snapshot of the ledger tables.

    Each table is opened lazily and its DataFrame is reused, so a job lists the files only once
    and all of its results reflect the same snapshot.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[Table], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._opening = Lock()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        local_ids: bool = False,
    ) -> Self:
        """Read the tables stored as ``<table>.<format>`` in ``path`` or its latest version.

        The analyses join on IDs alone, so household-local IDs would mix up different households.
        A directory with such IDs is rejected unless ``local_ids`` is set.
        """
        path = resolve_current_dir(spark, path)
        if not local_ids and HadoopDirectory(spark, path).exists(LOCAL_IDS_MARKER):
            raise ValueError(
                f"the ids in {path} count within each household; onboard it first"
            )
        return cls(spark, lambda table: read_table(spark, path, table, file_format))

    @classmethod
    def of(cls, spark: SparkSession, **table_dfs: DataFrame) -> Self:
        """Build a ledger from DataFrames keyed by table name. Omitted tables are empty."""
        unknown_tables = set(table_dfs) - {table.name for table in schema.LEDGER_TABLES}
        if unknown_tables:
            raise ValueError(f"not ledger tables: {', '.join(sorted(unknown_tables))}")

        def open_table(table: Table) -> DataFrame:
            if table.name in table_dfs:
                return table_dfs[table.name]
            return create_literal_df(spark, [], table.schema)

        return cls(spark, open_table)

    def with_transactions(self, transactions: DataFrame) -> Self:
        """Return a copy of this ledger with its transactions replaced, e.g. by cleaned ones."""

        def open_table(table: Table) -> DataFrame:
            return transactions if table is schema.TRANSACTIONS else self._open(table)

        return type(self)(self.spark, open_table)

    def table(self, table: Table) -> DataFrame:
        """Return a ledger table's declared columns, without the month partition column."""
        return self._open(table).drop(MONTH_PARTITION)

    @property
    def transactions(self) -> DataFrame:
        return self.table(schema.TRANSACTIONS)

    @property
    def categories(self) -> DataFrame:
        return self.table(schema.CATEGORIES)

    @property
    def accounts(self) -> DataFrame:
        return self.table(schema.ACCOUNTS)

    @property
    def budgets(self) -> DataFrame:
        return self.table(schema.BUDGETS)

    @property
    def goals(self) -> DataFrame:
        return self.table(schema.GOALS)

    @property
    def debts(self) -> DataFrame:
        return self.table(schema.DEBTS)

    @property
    def recurring(self) -> DataFrame:
        return self.table(schema.RECURRING)

    @property
    def households(self) -> DataFrame:
        """The distinct IDs of households with at least one account."""
        return self.accounts.select("household_id").distinct()

    def transactions_between(
        self, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return transactions in an inclusive date range. A bound of ``None`` is unbounded.

        The filters are pushed down to the scan, with partition pruning if the ledger is
        partitioned by month.
        """
        df = self._open(schema.TRANSACTIONS)
        is_partitioned = MONTH_PARTITION in df.columns
        if start_date is not None:
            df = df.filter(col("transaction_date") >= start_date)
            if is_partitioned:
                df = df.filter(col(MONTH_PARTITION) >= month_start(start_date))
        if end_date is not None:
            df = df.filter(col("transaction_date") <= end_date)
            if is_partitioned:
                df = df.filter(col(MONTH_PARTITION) <= end_date)
        return df.drop(MONTH_PARTITION)

    def transactions_in_month(self, day: date) -> DataFrame:
        """Return all transactions in the month of ``day``, including those after ``day``."""
        return self.transactions_between(month_start(day), month_end(day))

    def transactions_in_complete_months(self, day: date, months: int) -> DataFrame:
        """Return transactions from the ``months`` full months before the month of ``day``."""
        return self.transactions_between(month_start(day, -months), month_end(day, -1))

    def _open(self, table: Table) -> DataFrame:
        with self._opening:
            if table.name not in self._opened:
                self._opened[table.name] = self._open_table(table)
            return self._opened[table.name]
