"""Detection of outlier amounts and duplicate charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hearthbook.functions.moments import mean_from_moments, aggregate_moments, z_score
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.merchants import get_merchant_debits
from hearthbook.operators.totals import with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.ranking import top_per_group
from hearthbook.schema import MONEY

DEFAULT_THRESHOLD = 2.0


def compute_category_baselines(transactions: DataFrame) -> DataFrame:
    """Compute amount ``stats`` per category, excluding categories with zero variance."""
    return (
        transactions.filter(col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(aggregate_moments("amount").alias("stats"))
        .filter(col("stats.scatter") > 0)
    )


def find_outliers(
    df: DataFrame,
    baselines: DataFrame,
    threshold: float,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Return rows more than ``threshold`` sample standard deviations from their baseline mean.

    Baselines are per category. Adds ``category_avg`` and a signed ``z_score``, both unrounded.
    """
    stats = col("stats")
    return (
        lookup_join(df, baselines, ["category_id"], spread_by=row_id)
        .withColumns(
            {
                "category_avg": mean_from_moments(stats),
                "z_score": z_score(col("amount"), stats),
            }
        )
        .filter(F.abs("z_score") > threshold)
        .drop("stats")
    )


def zscore_anomalies(
    ledger: Ledger, threshold: float = DEFAULT_THRESHOLD, limit: int = 50
) -> DataFrame:
    """Return each household's top outlier debits, scored against all debits in their category."""
    debits = ledger.transactions.filter(is_debit())
    baselines = with_category(
        compute_category_baselines(debits), ledger.categories, "category_name"
    )
    outliers = find_outliers(debits, baselines, threshold)
    sort_order = [F.abs("z_score").desc(), "transaction_id"]
    return top_per_group(outliers, ["household_id"], sort_order, limit).select(
        "transaction_id",
        "household_id",
        "transaction_date",
        "category_name",
        "amount",
        "merchant",
        "category_avg",
        # The first cast removes the square root's floating-point error, which could otherwise
        # round an exact half the wrong way.
        col("z_score").cast("decimal(24,12)").cast(MONEY).alias("z_score"),
    )


def zscore_anomalies_all(
    ledger: Ledger, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all outlier transactions of any type, with their original columns and ``z_score``."""
    df = ledger.transactions
    return find_outliers(df, compute_category_baselines(df), threshold).select(
        *df.columns, "z_score"
    )


def duplicate_charges(ledger: Ledger) -> DataFrame:
    """Return debits with the same account, date, merchant and amount as a debit with a lower ID."""
    charge_key = ["account_id", "transaction_date", "merchant", "amount"]
    debits = get_merchant_debits(ledger).filter(col("account_id").isNotNull())
    duplicate_groups = (
        debits.groupBy(charge_key)
        .agg(
            F.min("transaction_id").alias("original_id"), count("*").alias("group_size")
        )
        .filter(col("group_size") > 1)
    )
    return (
        lookup_join(debits, duplicate_groups, charge_key, spread_by="transaction_id")
        .filter(col("transaction_id") != col("original_id"))
        .select(
            "transaction_id", "household_id", *charge_key, "original_id", "group_size"
        )
    )
