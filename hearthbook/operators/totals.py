"""Aggregations shared by several reports.

Unless the categories are small enough to broadcast, the amounts are shuffled once, by household.
Skewed households are pre-aggregated by category id, reducing billions of rows to a few totals
before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, struct, when

from hearthbook.functions.money import difference, percent, sum_or_zero
from hearthbook.functions.transactions import (
    in_expense_category,
    in_income_category,
    is_debit,
    signed_amount,
    transaction_month,
)
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.sizes import is_broadcastable
from hearthbook.plans.skew import repartition_and_sort, find_hot_keys, key_hash


def with_category(
    df: DataFrame, categories_df: DataFrame, *columns: str, spread_by: str | None = None
) -> DataFrame:
    """Join the given category columns onto each row, dropping rows without a category.

    Unless ``df`` is already aggregated by category, pass its id column as ``spread_by`` for salting.
    """
    lookup_df = categories_df.select("category_id", *columns)
    return lookup_join(df, lookup_df, ["category_id"], spread_by=spread_by)


def monthly_amounts(
    transactions_df: DataFrame, categories_df: DataFrame, *columns: str
) -> DataFrame:
    """Return partial aggregates of each household's monthly ``amount`` and ``transaction_count``.

    Each row includes the given category columns. The caller performs the final sum.
    """
    unit_count = lit(1).cast("long").alias("transaction_count")
    partials_df = transactions_df.select(
        "household_id", transaction_month(), "category_id", "amount", unit_count
    )
    return _add_category_to_partials(
        partials_df, ["amount", "transaction_count"], categories_df, *columns
    )


def monthly_category_spend(
    transactions_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Aggregate debits by household, month and category name, merging same-named categories."""
    return (
        monthly_amounts(
            transactions_df.filter(is_debit()), categories_df, "category_name"
        )
        .groupBy("household_id", "month", "category_name")
        .agg(
            sum_or_zero("amount").alias("monthly_spend"),
            F.sum("transaction_count").alias("transaction_count"),
        )
    )


def category_spend(transactions_df: DataFrame) -> DataFrame:
    """Aggregate debits by category id into ``actual_spend`` and ``num_transactions``."""
    return (
        transactions_df.filter(is_debit() & col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            sum_or_zero("amount").alias("actual_spend"),
            count("*").alias("num_transactions"),
        )
    )


def daily_account_flows(transactions_df: DataFrame) -> DataFrame:
    """Return ``net_flow`` and ``transaction_count`` per account and day with transactions."""
    return (
        transactions_df.filter(col("account_id").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(
            F.sum(signed_amount()).alias("net_flow"),
            count("*").alias("transaction_count"),
        )
    )


def compute_savings(
    transactions_df: DataFrame, categories_df: DataFrame, *period_cols: str
) -> DataFrame:
    """Compute income, expenses, net savings and savings rate by household and ``period_cols``.

    All transactions in income categories count as income. Only debits in expense categories count
    as expenses, so refunds are excluded. The rate is null when income is zero.
    """
    debit_amount = when(is_debit(), col("amount")).alias("debits")
    partials_df = transactions_df.select(
        "household_id", *period_cols, "category_id", "amount", debit_amount
    )
    return (
        _add_category_to_partials(
            partials_df, ["amount", "debits"], categories_df, "category_type"
        )
        .groupBy("household_id", *period_cols)
        .agg(
            sum_or_zero("amount", where=in_income_category()).alias("total_income"),
            sum_or_zero("debits", where=in_expense_category()).alias("total_expenses"),
        )
        .withColumn("net_savings", difference("total_income", "total_expenses"))
        .withColumn(
            "savings_rate_pct", percent(col("net_savings"), col("total_income"))
        )
    )


def _add_category_to_partials(
    partials_df: DataFrame,
    measure_cols: Sequence[str],
    categories_df: DataFrame,
    *columns: str
) -> DataFrame:
    if is_broadcastable(categories_df):
        return with_category(partials_df, categories_df, *columns)
    group_cols = [name for name in partials_df.columns if name not in measure_cols]
    hot_keys = find_hot_keys(partials_df.select("household_id"))
    if not hot_keys:
        return _with_category_by_household(
            partials_df, group_cols, categories_df, columns
        )
    is_hot_key = key_hash("household_id").isin(list(hot_keys))
    non_skewed_df = _with_category_by_household(
        partials_df.filter(~is_hot_key), group_cols, categories_df, columns
    )
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]
    preaggregated_df = (
        partials_df.filter(is_hot_key).groupBy(group_cols).agg(*sum_exprs)
    )
    return non_skewed_df.unionByName(
        with_category(preaggregated_df, categories_df, *columns)
    )


def _with_category_by_household(
    partials_df: DataFrame,
    sort_cols: Sequence[str],
    categories_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Like ``with_category``, but partitioned by household so that sums need no further shuffle.

    A join would repartition by category. Instead, the category attributes are unioned with the
    household's rows and propagated with a window.
    """
    key_cols = ["household_id", "category_id"]
    category_attrs = col("_label")
    partials_df = partials_df.filter(col("category_id").isNotNull())
    lookup_df = with_category(
        partials_df.select(key_cols).distinct(), categories_df, *columns
    ).select(*key_cols, struct(lit(True), *columns).alias("_label"))
    combined_df = partials_df.unionByName(lookup_df, allowMissingColumns=True)
    return (
        repartition_and_sort(combined_df, ["household_id"], [*key_cols, *sort_cols])
        .withColumn(
            "_labels", collect_list(category_attrs).over(Window.partitionBy(key_cols))
        )
        .filter(category_attrs.isNull())
        .withColumn("_label", explode("_labels"))
        .select(
            *partials_df.columns,
            *[category_attrs[name].alias(name) for name in columns]
        )
    )
