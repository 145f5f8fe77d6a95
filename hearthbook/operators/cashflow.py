"""Income, expenses and savings aggregated by month, fiscal quarter and category type."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    lit,
    quarter,
    when,
    year,
)

from hearthbook.functions.dates import MONTHS_PER_YEAR, truncate_to_month
from hearthbook.functions.money import (
    difference,
    mean,
    coalesce_zero,
    percent,
    percent_of_positive,
    sum_or_zero,
)
from hearthbook.functions.transactions import (
    in_expense_category,
    in_income_category,
    is_debit,
    transaction_month,
)
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import monthly_amounts, compute_savings, with_category
from hearthbook.schema import CATEGORY_TYPES


def savings_rate(ledger: Ledger) -> DataFrame:
    """Return income, expenses, net savings and savings rate per month with categorized activity."""
    return compute_savings(
        ledger.transactions.select("*", transaction_month()), ledger.categories, "month"
    )


def fiscal_summary(ledger: Ledger, start_month: int) -> DataFrame:
    """Return savings metrics by fiscal quarter. A fiscal year is named for the year it ends in."""
    if not 1 <= start_month <= MONTHS_PER_YEAR:
        raise ValueError(f"start_month must be from 1 to 12, not {start_month}")
    # Shift dates forward so the fiscal year starts in January and the calendar functions apply.
    shifted_date = add_months("transaction_date", (1 - start_month) % MONTHS_PER_YEAR)
    period_cols = {
        "fiscal_year": year(shifted_date),
        "fiscal_quarter": quarter(shifted_date),
    }
    return compute_savings(
        ledger.transactions.withColumns(period_cols), ledger.categories, *period_cols
    )


def month_kpis(ledger: Ledger, as_of: date) -> DataFrame:
    """Return every household's KPIs for the month of ``as_of``, with zeros if it had no activity.

    Unlike in ``savings_rate``, the rate is 0 unless income is positive.
    """
    monthly_savings = compute_savings(
        ledger.transactions_in_month(as_of), ledger.categories
    )
    return ledger.households.join(monthly_savings, "household_id", "left").select(
        "household_id",
        coalesce_zero("total_income").alias("income"),
        coalesce_zero("total_expenses").alias("expenses"),
        coalesce_zero("net_savings").alias("savings"),
        percent_of_positive(col("net_savings"), col("total_income")).alias(
            "savings_rate"
        ),
    )


def monthly_type_totals(ledger: Ledger) -> DataFrame:
    """Return the sum, count and mean per month and category type, using unsigned stored amounts."""
    return (
        monthly_amounts(ledger.transactions, ledger.categories, "category_type")
        .groupBy("household_id", "month", "category_type")
        .agg(
            sum_or_zero("amount").alias("total_amount"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .withColumn("avg_amount", mean(col("total_amount"), col("transaction_count")))
    )


def monthly_summary_pivot(ledger: Ledger) -> DataFrame:
    """Pivot monthly totals to one column per category type, and add savings and savings rate.

    Debit/credit direction is ignored, so a refund increases ``expense``.
    """
    category_type = col("category_type")
    typed_categories = ledger.categories.filter(category_type.isNotNull())
    return (
        monthly_amounts(ledger.transactions, typed_categories, "category_type")
        .groupBy("household_id", "month")
        .agg(
            *[
                sum_or_zero("amount", where=category_type == name).alias(name)
                for name in sorted(CATEGORY_TYPES)
            ]
        )
        .withColumn("savings", difference("income", "expense"))
        .withColumn("savings_rate", percent(col("savings"), col("income")))
    )


def late_row_restatements(ledger: Ledger) -> DataFrame:
    """Return months whose savings were restated after month-end by late-arriving transactions."""
    created_date = col("created_at").cast("date")
    arrived_late = coalesce(
        truncate_to_month(created_date) > col("transaction_date"), lit(False)
    )
    monthly_totals = ledger.transactions.groupBy(
        "household_id",
        transaction_month(),
        "category_id",
        "transaction_type",
        arrived_late.alias("late"),
    ).agg(
        sum_or_zero("amount").alias("amount"),
        count("*").alias("rows"),
        F.max(datediff(created_date, "transaction_date")).alias("days_late"),
    )
    savings_contribution = when(in_income_category(), col("amount")).when(
        in_expense_category() & is_debit(), -col("amount")
    )
    is_late = col("late")
    return (
        with_category(monthly_totals, ledger.categories, "category_type")
        .withColumn("saved", savings_contribution)
        .filter(col("saved").isNotNull())
        .groupBy("household_id", "month")
        .agg(
            F.sum(when(is_late, col("rows"))).alias("late_count"),
            F.max(when(is_late, col("days_late"))).alias("max_days_late"),
            sum_or_zero("saved", where=~is_late).alias("savings_at_close"),
            sum_or_zero("saved").alias("savings_now"),
        )
        .filter(col("late_count") > 0)
    )
