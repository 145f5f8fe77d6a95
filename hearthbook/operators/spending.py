"""Household spending reports by category, month, weekday and tag."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    transform,
    trim,
)

from hearthbook.functions.dates import day_of_week, month_start
from hearthbook.functions.money import difference, mean, percent, sum_or_zero
from hearthbook.functions.text import lower_case
from hearthbook.functions.transactions import (
    in_expense_category,
    is_debit,
    transaction_month,
)
from hearthbook.ledger import Ledger
from hearthbook.operators.categories import filter_subcategories, with_parent_name
from hearthbook.operators.totals import (
    monthly_amounts,
    monthly_category_spend,
    with_category,
)
from hearthbook.plans.ranking import top_per_group
from hearthbook.plans.running import (
    Span,
    running_count,
    running_sum,
    with_running_aggregates,
)
from hearthbook.schema import TOTAL


def monthly_spending_trend(ledger: Ledger, window: int = 3) -> DataFrame:
    """Return monthly spending per category name with a moving average and month-over-month change.

    Both metrics use only months that have spending, so empty months are skipped.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    spend = col("monthly_spend")
    month_window = _category_month_window()
    trailing_window = month_window.rowsBetween(1 - window, Window.currentRow)
    return monthly_category_spend(ledger.transactions, ledger.categories).withColumns(
        {
            "three_month_avg": mean(
                F.sum(spend).over(trailing_window), count(spend).over(trailing_window)
            ),
            "mom_change": (spend - lag(spend).over(month_window)).cast(TOTAL),
        }
    )


def next_month_change(ledger: Ledger) -> DataFrame:
    """Compare monthly spending per category name with the next month that has spending."""
    month_window = _category_month_window()
    return (
        monthly_category_spend(ledger.transactions, ledger.categories)
        .drop("transaction_count")
        .withColumn("next_month", lead("month").over(month_window))
        .withColumn("next_spend", lead("monthly_spend").over(month_window))
        .withColumn("next_change", difference("next_spend", "monthly_spend"))
    )


def category_rank(ledger: Ledger) -> DataFrame:
    """Return each category name's spend rank and share per household and month; ties share a rank."""
    spend = col("monthly_spend")
    running_totals_df = with_running_aggregates(
        monthly_category_spend(ledger.transactions, ledger.categories).drop(
            "transaction_count"
        ),
        group=["household_id", "month"],
        order=[spend],
        measures={
            "not_higher": running_count(Span.THROUGH),
            "names": running_count(Span.WHOLE),
            "month_total": running_sum(spend, Span.WHOLE),
        },
        census=ledger.categories.select("household_id"),
    )
    return running_totals_df.select(
        "household_id",
        "month",
        "category_name",
        spend,
        (col("names") - col("not_higher") + 1).cast("int").alias("spend_rank"),
        percent(spend, col("month_total")).alias("share_pct"),
    )


def category_spending(ledger: Ledger) -> DataFrame:
    """Aggregate monthly spending by subcategory and direct parent, excluding root categories."""
    name_cols = ["category_name", "parent_category"]
    debits_df = ledger.transactions.filter(is_debit())
    return (
        monthly_amounts(
            debits_df,
            filter_subcategories(with_parent_name(ledger.categories)),
            *name_cols,
        )
        .groupBy("household_id", "month", *name_cols)
        .agg(
            sum_or_zero("amount").alias("total_spend"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .withColumn(
            "avg_transaction", mean(col("total_spend"), col("transaction_count"))
        )
    )


def essential_spending(ledger: Ledger) -> DataFrame:
    """Split monthly expenses by the category's own ``is_essential`` flag; null is discretionary."""
    debits_df = ledger.transactions.filter(is_debit())
    is_essential = col("is_essential").eqNullSafe(True)
    essential = col("essential_spend")
    discretionary = col("discretionary_spend")
    return (
        monthly_amounts(
            debits_df, ledger.categories.filter(in_expense_category()), "is_essential"
        )
        .groupBy("household_id", "month")
        .agg(
            sum_or_zero("amount", where=is_essential).alias("essential_spend"),
            sum_or_zero("amount", where=~is_essential).alias("discretionary_spend"),
        )
        .withColumn("essential_pct", percent(essential, essential + discretionary))
    )


def recent_spending_trend(ledger: Ledger, as_of: date, months: int = 6) -> DataFrame:
    """Return monthly expenses starting ``months`` months before the ``as_of`` month, with no end date."""
    debits_df = ledger.transactions_between(month_start(as_of, -months), None).filter(
        is_debit()
    )
    return (
        monthly_amounts(debits_df, ledger.categories.filter(in_expense_category()))
        .groupBy("household_id", "month")
        .agg(sum_or_zero("amount").alias("total_spent"))
    )


def top_expenses(ledger: Ledger, as_of: date, limit: int = 10) -> DataFrame:
    """Return each household's largest categorized debits in the month of ``as_of``."""
    debits_df = ledger.transactions_in_month(as_of).filter(is_debit())
    categorized_df = with_category(
        debits_df, ledger.categories, "category_name", spread_by="transaction_id"
    )
    top_df = top_per_group(
        categorized_df, ["household_id"], [desc("amount"), "transaction_id"], limit
    )
    return top_df.select(
        "transaction_id",
        "household_id",
        "position",
        "transaction_date",
        "merchant",
        "category_name",
        "amount",
    )


def spending_heatmap(ledger: Ledger) -> DataFrame:
    """Aggregate all debits by household, month and weekday (Sunday is 0)."""
    weekday = day_of_week("transaction_date").alias("day_of_week")
    return (
        ledger.transactions.filter(is_debit())
        .groupBy("household_id", transaction_month(), weekday)
        .agg(
            sum_or_zero("amount").alias("total_spent"),
            count("*").alias("transaction_count"),
        )
    )


def tag_spending(ledger: Ledger) -> DataFrame:
    """Aggregate debits by household and tag, ignoring case and leading or trailing spaces.

    A debit's full amount is counted once for each of its distinct tags.
    """
    normalized_tags = array_distinct(
        transform("tags", lambda tag: lower_case(trim(tag)))
    )
    return (
        ledger.transactions.filter(is_debit())
        .select("household_id", "amount", explode(normalized_tags).alias("tag"))
        .filter(col("tag") != "")
        .groupBy("household_id", "tag")
        .agg(
            count("*").alias("transaction_count"),
            sum_or_zero("amount").alias("total_spent"),
        )
    )


def _category_month_window() -> WindowSpec:
    """Return a window per household and category name, which has at most one row per month."""
    return Window.partitionBy("household_id", "category_name").orderBy("month")
