"""Deduplication of the CDC log, whose records may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from hearthbook.plans.ranking import first_per_group


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change per transaction by ``change_id``, with an ``is_deleted`` flag.

    Any ``extra_keys`` columns are added to the deduplication key.
    """
    latest_df = first_per_group(
        changes, ["transaction_id", *extra_keys], [desc("change_id")]
    )
    return latest_df.withColumn("is_deleted", col("change_type") == "delete")
