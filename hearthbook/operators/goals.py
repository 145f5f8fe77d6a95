"""Progress tracking and savings allocation for financial goals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    datediff,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from hearthbook.functions.money import difference, coalesce_zero, percent, ratio
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import compute_savings
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.running import Span, running_sum, with_running_aggregates
from hearthbook.schema import TOTAL

DAYS_PER_SAVING_MONTH = 30


def goal_progress(ledger: Ledger, as_of: date) -> DataFrame:
    """Compute each active goal's progress and the monthly savings needed to reach it on time.

    The savings needed are 0 without a future target date, and negative for an overfunded goal.
    """
    amount_remaining = difference("target_amount", "current_amount")
    days_remaining = datediff("target_date", lit(as_of))
    return ledger.goals.filter("is_active").select(
        "goal_id",
        "household_id",
        "goal_name",
        "goal_type",
        "target_amount",
        "current_amount",
        "target_date",
        "priority",
        amount_remaining.alias("amount_remaining"),
        percent(col("current_amount"), col("target_amount")).alias("pct_complete"),
        days_remaining.alias("days_remaining"),
        when(days_remaining > 0, _monthly_amount(amount_remaining, days_remaining))
        .otherwise(0)
        .alias("monthly_savings_needed"),
    )


def goal_funding(ledger: Ledger, as_of: date, months: int = 6) -> DataFrame:
    """Allocate each household's average monthly surplus to its open goals by priority.

    The surplus is the mean net savings of the last ``months`` complete months. Goals are funded
    in order of priority, then target date. A goal is on track if its monthly need is fully funded.
    """
    amount_remaining = col("target_amount") - zeroifnull("current_amount")
    days_remaining = datediff("target_date", lit(as_of))
    open_goals = ledger.goals.filter(
        col("is_active") & (days_remaining > 0) & (amount_remaining > 0)
    )
    monthly_need = col("monthly_need")
    prioritized_goals = with_running_aggregates(
        open_goals.withColumn(
            "monthly_need", _monthly_amount(amount_remaining, days_remaining)
        ),
        group=["household_id"],
        order=[asc_nulls_last("priority"), "target_date", "goal_id"],
        measures={"needed_ahead": running_sum(monthly_need, Span.BEFORE)},
    )
    savings = compute_savings(
        ledger.transactions_in_complete_months(as_of, months), ledger.categories
    )
    surplus = greatest(ratio(col("net_savings"), lit(months)), lit(0))
    available_surplus = greatest(
        col("monthly_surplus") - coalesce_zero("needed_ahead"), lit(0)
    )
    return (
        lookup_join(
            prioritized_goals,
            savings,
            ["household_id"],
            "left",
            spread_by="goal_id",
            census=open_goals,
        )
        .withColumn("monthly_surplus", surplus)
        .withColumn("allocated", least(monthly_need, available_surplus).cast(TOTAL))
        .withColumn("on_track", col("allocated") == monthly_need)
        .select(
            "goal_id",
            "household_id",
            monthly_need,
            "monthly_surplus",
            "allocated",
            "on_track",
        )
    )


def _monthly_amount(amount: Column, days: Column) -> Column:
    return ratio(amount * DAYS_PER_SAVING_MONTH, days)
