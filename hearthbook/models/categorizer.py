"""Predict categories for new and uncategorized debits.

Each debit has one feature key (the ``clue`` column) per feature group, ranging from household and
merchant down to a global fallback. Training computes the most frequent category name and a
confidence for each key. A debit is assigned the category of its highest-confidence key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    explode,
    floor,
    isnull,
    lit,
    log2,
    struct,
    xxhash64,
)

from hearthbook.functions.names import normalize_merchant_name, extract_business_type
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import first_per_group

FEATURE_GROUPS = (
    ("household_id", "name"),
    ("name",),
    ("household_id", "trade"),
    ("trade",),
    ("household_id", "size"),
    ("size",),
    (),
)

# Pseudocount added to each feature key's total, so that rare keys do not outrank frequent ones.
SMOOTHING = 1.0


def category_prediction(ledger: Ledger, cutoff: date) -> DataFrame:
    """Predict a category name and ``confidence`` for every debit outside the training set.

    The training set is the categorized debits before ``cutoff``. ``actual_category`` is passed
    through only for measuring accuracy.
    """
    debits = ledger.transactions.filter(is_debit()).withColumn("size", _amount_bucket())
    train_counts = (
        debits.filter(col("transaction_date") < cutoff)
        .groupBy("household_id", "merchant", "size", "category_id")
        .count()
    )
    feature_stats = _fit_feature_stats(
        with_category(train_counts, ledger.categories, "category_name")
    )

    labels = ledger.categories.select(
        "category_id", col("category_name").alias("actual_category")
    )
    to_score = lookup_join(
        debits, labels, ["category_id"], "left", spread_by="transaction_id"
    ).filter((col("transaction_date") >= cutoff) | isnull("actual_category"))
    debit_cols = ["transaction_id", "household_id", "actual_category"]
    feature_keys = checkpoint(
        _explode_feature_keys(to_score).select(*debit_cols, "clue")
    )
    candidates = lookup_join(
        feature_keys, feature_stats, ["clue"], "left", spread_by="transaction_id"
    )
    by_confidence = [desc_nulls_last("confidence"), "predicted_category"]
    return first_per_group(candidates, ["transaction_id"], by_confidence).select(
        *debit_cols, "predicted_category", "confidence"
    )


def _fit_feature_stats(train_counts: DataFrame) -> DataFrame:
    """Return each feature key's most frequent category and its smoothed relative frequency."""
    top_category = F.min(struct(-col("count"), "category_name"))["category_name"]
    return (
        _explode_feature_keys(train_counts)
        .groupBy("clue", "category_name")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue")
        .agg(
            top_category.alias("predicted_category"),
            (F.max("count") / (F.sum("count") + SMOOTHING)).alias("confidence"),
        )
    )


def _explode_feature_keys(debits: DataFrame) -> DataFrame:
    """Return one row per debit and feature group; ``clue`` hashes the group's index and values."""
    merchant_name = coalesce(normalize_merchant_name("merchant"), lit(""))
    feature_keys = [
        xxhash64(lit(i), *columns) for i, columns in enumerate(FEATURE_GROUPS)
    ]
    return (
        debits.withColumn("name", merchant_name)
        .withColumn("trade", extract_business_type("name"))
        .withColumn("clue", explode(array(feature_keys)))
    )


def _amount_bucket() -> Column:
    """Bucket the absolute amount on a log scale, with each bucket spanning a factor of about 1.4."""
    return floor(2 * log2(F.abs("amount") + 1))
