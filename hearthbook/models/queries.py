"""Entry points that train each model on a data folder and return its scores.

Predictive models train on older rows and score the most recent months as a holdout set, so their
output can be used for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.dates import month_start
from hearthbook.ledger import DEFAULT_AS_OF, Ledger
from hearthbook.models import (
    categorizer,
    overspend,
    recurrence,
    resolution,
    segments,
    unusual,
)
from hearthbook.operators import subscriptions


def category_prediction(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict categories for uncategorized debits and all debits in the last three months."""
    return categorizer.category_prediction(
        Ledger.read(spark, folder), month_start(as_of, -2)
    )


def recurring_prediction(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict recurring charges among unlabelled debits and all debits in the last three months."""
    return recurrence.recurring_prediction(
        Ledger.read(spark, folder), month_start(as_of, -2)
    )


def overspend_prediction(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict each monthly budget's mid-month overspend probability for the last four months."""
    return overspend.overspend_prediction(
        Ledger.read(spark, folder), as_of, month_start(as_of, -3)
    )


def household_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster households into five segments by spending profile."""
    return segments.household_segments(Ledger.read(spark, folder))


def unusual_behaviour_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score transaction anomalies within each household by merchant, account, timing and amount."""
    return unusual.unusual_behaviour_scores(Ledger.read(spark, folder))


def merchant_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw merchant string to its canonical merchant."""
    return resolution.merchant_resolution(Ledger.read(spark, folder))


def resolved_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect monthly subscriptions, including those whose merchant string varies."""
    ledger = resolution.with_resolved_merchants(Ledger.read(spark, folder))
    return subscriptions.detect_subscriptions(ledger)
