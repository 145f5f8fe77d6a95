"""Store transactions range-partitioned by id and look them up by id."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from hearthbook.schema import TRANSACTIONS
from hearthbook.sources.stored import StoredTable


def store_by_id(transactions: DataFrame, store_path: str) -> None:
    """Write the transactions to the lookup table, atomically replacing any previous copy."""
    _get_lookup_table(transactions.sparkSession, store_path).replace(
        transactions, f"copy-{uuid.uuid4().hex}"
    )


def fetch_transactions(store_path: str, ids: DataFrame) -> DataFrame:
    """Look up each distinct ``transaction_id`` in ``ids`` and return its row with a ``found`` flag.

    Only files whose id range includes a requested id are read.
    """
    table = _get_lookup_table(ids.sparkSession, store_path)
    if not table.labels():
        raise ValueError(f"{store_path} holds no transactions stored by id")
    requested_ids = ids.select(col(TRANSACTIONS.key).cast("bigint"))
    matches = table.read_matching(requested_ids).select(lit(True).alias("found"), "*")
    joined = requested_ids.distinct().join(matches, TRANSACTIONS.key, "left")
    return joined.withColumn("found", isnotnull("found"))


def _get_lookup_table(spark: SparkSession, store_path: str) -> StoredTable:
    path = f"{store_path}/transactions_by_id"
    return StoredTable(spark, path, TRANSACTIONS.schema, [TRANSACTIONS.key])
