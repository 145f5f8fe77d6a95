"""Schedules, cash flow projections and reconciliation for recurring payments and income."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from hearthbook.functions.dates import (
    month_end,
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from hearthbook.functions.money import coalesce_zero, sum_or_zero
from hearthbook.functions.transactions import in_expense_category, in_income_category
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.nearest import join_nearest_amount_by_day
from hearthbook.plans.ranking import first_per_group
from hearthbook.plans.skew import repartition_by_key
from hearthbook.schema import TOTAL

# Interval between consecutive due dates, by frequency.
STEP_DAYS = {"daily": 1, "weekly": 7, "biweekly": 14}
STEP_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}

CASH_ACCOUNT_TYPES = ("checking", "savings")


def recurring_schedule(ledger: Ledger, until: date) -> DataFrame:
    """Return each active template's due dates from its next occurrence through ``until``."""
    return _expand_due_dates(ledger.recurring, "next_occurrence", until).select(
        "recurring_id",
        "household_id",
        "occurrence_no",
        "due_date",
        "category_id",
        "description",
        "amount",
    )


def cash_flow_projection(ledger: Ledger, as_of: date, months: int = 12) -> DataFrame:
    """Project each household's cash balance for ``months`` months after the month of ``as_of``.

    The projection starts from the balances of active checking and savings accounts and applies
    the recurring income and expenses due in each month.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, not {months}")
    is_cash = col("is_active") & col("account_type").isin(*CASH_ACCOUNT_TYPES)
    horizon = lit([month_start(as_of, offset) for offset in range(1, months + 1)])
    month_spine = (
        ledger.accounts.groupBy("household_id")
        .agg(sum_or_zero("current_balance", where=is_cash).alias("starting_cash"))
        .withColumn("month", explode(horizon))
    )
    templates = with_category(
        ledger.recurring, ledger.categories, "category_type", spread_by="recurring_id"
    )
    monthly_flows = (
        _expand_due_dates(templates, "next_occurrence", month_end(as_of, months))
        .filter(col("due_date") > month_end(as_of))
        .groupBy("household_id", truncate_to_month("due_date").alias("month"))
        .agg(
            sum_or_zero("amount", where=in_income_category()).alias("inflow"),
            sum_or_zero("amount", where=in_expense_category()).alias("outflow"),
        )
    )
    inflow = coalesce_zero("inflow")
    outflow = coalesce_zero("outflow")
    running_net = F.sum(inflow - outflow).over(
        Window.partitionBy("household_id").orderBy("month")
    )
    return month_spine.join(monthly_flows, ["household_id", "month"], "left").select(
        "household_id",
        "month",
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        (col("starting_cash") + running_net).cast(TOTAL).alias("projected_cash"),
    )


def recurring_reconciliation(
    ledger: Ledger, as_of: date, tolerance_days: int = 3
) -> DataFrame:
    """Match each past due date to a transaction and mark it ``paid``, ``changed`` or ``missed``.

    Candidates are transactions in the template's category within ``tolerance_days`` of the due
    date. The closest amount is selected, with ties broken by closest date and then lowest ID.
    """
    templates = ledger.recurring.filter(
        col("is_active") & col("category_id").isNotNull()
    )
    occurrences = _expand_due_dates(templates, "start_date", as_of).select(
        "recurring_id",
        "household_id",
        "category_id",
        "amount",
        col("due_date").alias("day"),
    )
    categories = templates.select("category_id").distinct()
    payments = (
        lookup_join(
            ledger.transactions, categories, ["category_id"], spread_by="transaction_id"
        )
        .groupBy("category_id", col("transaction_date").alias("day"), "amount")
        .agg(F.min("transaction_id").alias("offer_id"))
    )
    day_range = (-tolerance_days, tolerance_days)
    candidates = join_nearest_amount_by_day(
        occurrences, payments, ["category_id"], "recurring_id", day_range
    )
    occurrence_keys = ["recurring_id", "day"]
    amount_diff = col("offer.amount") - col("amount")
    match_order = [
        F.abs(amount_diff),
        F.abs(datediff("offer.day", "day")),
        "offer.offer_id",
    ]
    best_matches = first_per_group(candidates, occurrence_keys, match_order).select(
        *occurrence_keys, "offer"
    )
    return occurrences.join(best_matches, occurrence_keys, "left").select(
        "recurring_id",
        "household_id",
        col("day").alias("due_date"),
        when(amount_diff.isNull(), "missed")
        .when(amount_diff == 0, "paid")
        .otherwise("changed")
        .alias("status"),
        col("offer.offer_id").alias("transaction_id"),
        amount_diff.cast(TOTAL).alias("difference"),
    )


def _expand_due_dates(templates: DataFrame, start_col: str, until: date) -> DataFrame:
    """Expand each active template into one row per ``due_date``.

    Dates run from ``start_col`` through the earlier of ``end_date`` and ``until``. Month offsets
    are relative to the start date, so a schedule on the 31st does not drift after a shorter month.
    """
    last_date = least("end_date", lit(until))
    step_days = _frequency_step(STEP_DAYS)
    step_months = _frequency_step(STEP_MONTHS)
    offsets = when(
        step_days.isNotNull(),
        sequence(lit(0), datediff(last_date, start_col), step_days),
    ).when(
        step_months.isNotNull(),
        sequence(lit(0), calendar_months_between(start_col, last_date), step_months),
    )
    due_date = when(step_days.isNotNull(), date_add(start_col, "elapsed")).otherwise(
        add_months(start_col, "elapsed")
    )
    return (
        repartition_by_key(
            templates.filter(col("is_active") & (col(start_col) <= last_date)),
            "recurring_id",
        )
        .select("*", posexplode(offsets).alias("steps", "elapsed"))
        .withColumns({"occurrence_no": col("steps") + 1, "due_date": due_date})
        .filter(col("due_date") <= last_date)
    )


def _frequency_step(intervals: Mapping[str, int]) -> Column:
    return coalesce(
        *[when(col("frequency") == name, n) for name, n in intervals.items()]
    )
