"""Predict at mid-month which monthly budgets will be exceeded by month end.

Each sample is one budget in one month. Features use only the first half of that month and the
category's earlier months, so historical samples can be backtested without data leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    explode,
    get,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hearthbook.functions.dates import (
    month_end,
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from hearthbook.functions.money import to_cents, sum_or_zero
from hearthbook.functions.transactions import is_debit, transaction_month
from hearthbook.ledger import Ledger
from hearthbook.models.logistic import fit_and_score
from hearthbook.operators.budgets import is_monthly
from hearthbook.plans.joins import lookup_join

MID_MONTH = 15

# Cap on the spend-to-budget ratio; higher values add no signal.
_MAX_BUDGET_RATIO = 2.0


def overspend_prediction(ledger: Ledger, as_of: date, cutoff: date) -> DataFrame:
    """Predict the overspend ``probability`` per budget and month, from ``cutoff`` to ``as_of``.

    The model is trained on the months before the one containing ``cutoff``. ``exceeded`` is the
    actual outcome, or null if the month has not ended.
    """
    features = _build_features()
    label = when(col("month") < month_start(cutoff), col("exceeded"))
    sample_cols = ["budget_id", "household_id", "month", "exceeded"]
    featurized = _build_samples(ledger, as_of).withColumns(features)
    samples = featurized.select(*sample_cols, label.alias("label"), *features)
    return fit_and_score(samples, list(features), "probability").select(
        *sample_cols, "probability"
    )


def _build_samples(ledger: Ledger, as_of: date) -> DataFrame:
    """Build one sample per budget and month.

    ``allowed`` is the budget and ``early`` the first-half spend, both in cents. ``past`` holds the
    category's spend in earlier months.
    """
    is_first_half = dayofmonth("transaction_date") <= MID_MONTH
    histories = (
        ledger.transactions_between(None, month_end(as_of))
        .filter(is_debit())
        .groupBy("category_id", transaction_month())
        .agg(
            to_cents(sum_or_zero("amount", where=is_first_half)).alias("early"),
            to_cents(sum_or_zero("amount", where=~is_first_half)).alias("late"),
        )
        .groupBy("category_id")
        .agg(collect_list(struct("month", "early", "late")).alias("history"))
    )
    budgets = ledger.budgets.filter(
        col("is_active")
        & is_monthly()
        & (col("budget_amount") > 0)
        & isnotnull("category_id")
        & (col("start_date") <= month_end(as_of))
    )
    month_offsets = sequence(lit(0), calendar_months_between("start_date", lit(as_of)))
    month = col("month")
    history = coalesce("history", array())
    spent = col("early") + zeroifnull("current.late")
    return (
        lookup_join(budgets, histories, ["category_id"], "left", spread_by="budget_id")
        .withColumn("allowed", to_cents(col("budget_amount")))
        .withColumn("age", explode(month_offsets))
        .withColumn("month", add_months(truncate_to_month("start_date"), "age"))
        .withColumn("past", F.filter(history, lambda entry: entry["month"] < month))
        .withColumn(
            "current", get(F.filter(history, lambda entry: entry["month"] == month), 0)
        )
        .withColumn("early", zeroifnull("current.early"))
        .withColumn("exceeded", when(last_day(month) <= as_of, spent > col("allowed")))
    )


def _build_features() -> dict[str, Column]:
    history = col("past")
    early_spend = col("early")
    budget = col("allowed")
    # Count months since the category's first debit, as the history omits months with no debits.
    num_months = zeroifnull(
        calendar_months_between(array_min(history["month"]), "month")
    )
    total_late_spend = aggregate(history["late"], lit(0.0), lambda acc, x: acc + x)
    avg_late_spend = coalesce(try_divide(total_late_spend, num_months), early_spend)
    already_over = (early_spend > budget).cast("double")

    def budget_ratio(cents: Column) -> Column:
        return least(greatest(cents / budget, lit(0.0)), lit(_MAX_BUDGET_RATIO))

    def smoothed_rate(overspent_months: Column) -> Column:
        return (size(overspent_months) + 0.25) / (num_months + 1)

    simulated_overspends = F.filter(
        history, lambda entry: early_spend + entry["late"] > budget
    )
    past_overspends = F.filter(
        history, lambda entry: entry["early"] + entry["late"] > budget
    )
    return {
        "already_over": already_over,
        "used": budget_ratio(early_spend),
        "expected": budget_ratio(early_spend + avg_late_spend),
        "over_with_past_second_halves": greatest(
            already_over, smoothed_rate(simulated_overspends)
        ),
        "over_in_past_months": smoothed_rate(past_overspends),
    }
