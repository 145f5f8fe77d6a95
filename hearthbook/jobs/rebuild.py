"""Write a ledger partitioned for fast date-range reads and register views for ad hoc SQL."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hearthbook import schema
from hearthbook.functions.dates import truncate_to_month
from hearthbook.functions.money import sum_or_zero
from hearthbook.ledger import Ledger
from hearthbook.operators.accounts import account_balances
from hearthbook.operators.categories import category_hierarchy
from hearthbook.schema import MONTH_PARTITION
from hearthbook.session import run_concurrently
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.tables import get_table_path
from hearthbook.sources.versions import get_current_version

VIEWS = {"category_hierarchy": category_hierarchy, "account_balances": account_balances}

# The id comes last so that even a single category within a month can be split across files.
_LAYOUT_COLUMNS = (MONTH_PARTITION, "household_id", "category_id", "transaction_id")

# The monetary column summed for each table's or view's control total.
_CONTROL_COLUMNS = {
    schema.TRANSACTIONS.name: "amount",
    schema.ACCOUNTS.name: "current_balance",
    schema.BUDGETS.name: "budget_amount",
    schema.GOALS.name: "target_amount",
    schema.DEBTS.name: "current_balance",
    schema.RECURRING.name: "amount",
    "account_balances": "total_transactions",
}


def _repartition_by_range(transactions: DataFrame) -> DataFrame:
    return transactions.repartitionByRange(*_LAYOUT_COLUMNS)


def write_ledger(
    ledger: Ledger,
    folder: str,
    repartition: Callable[[DataFrame], DataFrame] = _repartition_by_range,
) -> None:
    """Write the seven tables to a folder that does not already contain them.

    Transactions are partitioned by month, with evenly sized files regardless of month size. They
    are sorted by household and category, so reading one household also skips most files.

    ``repartition`` distributes the transactions across write tasks after the month column is added.
    The default evaluates them twice, because it first samples the range bounds.
    """

    def write_table(table: schema.Table) -> None:
        df = ledger.table(table)
        path = get_table_path(folder, table)
        if table is not schema.TRANSACTIONS:
            df.write.parquet(path)
            return
        (
            df.withColumn(MONTH_PARTITION, truncate_to_month("transaction_date"))
            .transform(repartition)
            .sortWithinPartitions(*_LAYOUT_COLUMNS)
            .write.partitionBy(MONTH_PARTITION)
            .parquet(path)
        )

    run_concurrently(ledger.spark, write_table, schema.LEDGER_TABLES)


def save_ledger(ledger: Ledger, target: str) -> Ledger:
    """Write the ledger to ``target``, replacing any previous copy, and return the stored ledger."""
    if get_current_version(ledger.spark, target):
        raise ValueError(f"{target} is kept in versions by the weekly intake")
    with HadoopDirectory(ledger.spark, target).publishing() as staging:
        write_ledger(ledger, staging)
    return Ledger.read(ledger.spark, target)


def register_views(ledger: Ledger, views: Collection[str] = tuple(VIEWS)) -> None:
    """Register the seven tables and the selected ``VIEWS`` as temporary views for ``spark.sql``.

    The category hierarchy is computed eagerly, so omit it if it is not needed.
    """
    for table in schema.LEDGER_TABLES:
        ledger.table(table).createOrReplaceTempView(table.name)
    for name in views:
        VIEWS[name](ledger).createOrReplaceTempView(name)


def rebuild_ledger(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the ledger from ``source`` to ``target`` and register the copy as SQL views.

    Returns control totals for each table and view, computed from the registered views.
    """
    register_views(save_ledger(Ledger.read(spark, source), target))
    view_names = [table.name for table in schema.LEDGER_TABLES] + list(VIEWS)
    return reduce(
        DataFrame.unionByName,
        [_compute_control_totals(spark, name) for name in view_names],
    )


def _compute_control_totals(spark: SparkSession, name: str) -> DataFrame:
    total = sum_or_zero(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else lit(0)
    date_col = (
        col("transaction_date") if name == schema.TRANSACTIONS.name else lit(None)
    )
    return spark.table(name).select(
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
        total.cast(schema.TOTAL).alias("total"),
        F.min(date_col.cast(schema.DATE)).alias("first_date"),
        F.max(date_col.cast(schema.DATE)).alias("last_date"),
    )
