"""Budget versus actual spending reports.

The current-month reports all cover active subcategory budgets, ignore budget start and end dates,
and do not roll up subcategories. Use ``budget_history`` for a report that respects those dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    format_string,
    least,
    lit,
    month,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from hearthbook.functions.dates import (
    month_end,
    truncate_to_month,
    month_start,
    calendar_months_between,
)
from hearthbook.functions.money import (
    difference,
    coalesce_zero,
    percent,
    percent_of_positive,
    ratio,
    sum_or_zero,
)
from hearthbook.functions.transactions import (
    in_expense_category,
    is_debit,
    transaction_month,
)
from hearthbook.ledger import Ledger
from hearthbook.operators.categories import filter_subcategories
from hearthbook.operators.totals import category_spend, with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.ranking import assign_ids
from hearthbook.plans.running import Span, running_count, with_running_aggregates
from hearthbook.schema import TOTAL

# Alert thresholds in percent used: warning at or above WARNING_PCT, exceeded above EXCEEDED_PCT.
WARNING_PCT = 90
EXCEEDED_PCT = 100

PERIOD_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}

_BUDGET_ID_COLUMNS = ["budget_id", "household_id", "category_name"]


def get_tracked_budgets(ledger: Ledger) -> DataFrame:
    """Return active subcategory budgets with their ``category_name``."""
    active_budgets = ledger.budgets.filter("is_active")
    categories = filter_subcategories(ledger.categories)
    return with_category(
        active_budgets, categories, "category_name", spread_by="budget_id"
    )


def with_spend(budgets: DataFrame, spend: DataFrame) -> DataFrame:
    """Join ``category_spend`` totals to budgets, defaulting to 0, and add ``variance``."""
    return (
        lookup_join(budgets, spend, ["category_id"], "left", spread_by="budget_id")
        .withColumn("actual_spend", coalesce_zero("actual_spend"))
        .withColumn("num_transactions", zeroifnull("num_transactions"))
        .withColumn("variance", difference("budget_amount", "actual_spend"))
    )


def with_usage(budgets: DataFrame, spend: DataFrame) -> DataFrame:
    """Apply ``with_spend`` and add the reported ``pct_used``, which is 0 for budgets <= 0."""
    pct_used = percent_of_positive(col("actual_spend"), col("budget_amount"), scale=1)
    return with_spend(budgets, spend).withColumn("pct_used", pct_used)


def budget_usage(ledger: Ledger, as_of: date) -> DataFrame:
    """Return spend and usage for the tracked budgets in the month of ``as_of``."""
    return with_usage(
        get_tracked_budgets(ledger), category_spend(ledger.transactions_in_month(as_of))
    )


def usage_sort_order() -> list[Column]:
    """Return the sort order for budget reports: highest usage first, then budget ID."""
    return [desc("pct_used"), asc("budget_id")]


def with_alerts(usage: DataFrame) -> DataFrame:
    """Add ``alert_type``, ``severity``, ``overage`` and ``message``; null when there is no alert.

    Thresholds apply to the rounded ``pct_used``, so alerts always match the displayed percentage.
    """
    is_exceeded = col("pct_used") > EXCEEDED_PCT
    is_near_limit = col("pct_used") >= WARNING_PCT
    overage = -col("variance")
    exceeded_message = format_string(
        "%s is $%s over, with $%s spent", "category_name", overage, "actual_spend"
    )
    warning_message = format_string(
        "%s has used %s%% of its budget", "category_name", "pct_used"
    )
    return usage.withColumns(
        {
            "alert_type": when(is_exceeded, "budget_exceeded").when(
                is_near_limit, "budget_warning"
            ),
            "severity": when(is_exceeded, "high").when(is_near_limit, "medium"),
            "overage": when(is_exceeded, overage),
            "message": when(is_exceeded, exceeded_message).when(
                is_near_limit, warning_message
            ),
        }
    )


def budget_variance(ledger: Ledger, as_of: date) -> DataFrame:
    """Compare budgets of any period with spending in the month of ``as_of``.

    ``pct_used`` is null for a zero budget.
    """
    return _compute_variance(ledger, as_of, get_tracked_budgets(ledger)).drop(
        "num_transactions"
    )


def budget_performance(ledger: Ledger, as_of: date) -> DataFrame:
    """Return ``budget_variance`` for monthly budgets only, including the debit count."""
    return _compute_variance(
        ledger, as_of, get_tracked_budgets(ledger).filter(is_monthly())
    )


def report_budget_status(ledger: Ledger, as_of: date) -> DataFrame:
    """Return each household's tracked budgets, ranked in ``position`` by descending usage."""
    report_cols = [
        col("budget_amount").alias("budget"),
        "actual_spend",
        "variance",
        "pct_used",
    ]
    ranked_df = with_running_aggregates(
        budget_usage(ledger, as_of),
        group=["household_id"],
        order=usage_sort_order(),
        measures={"position": running_count(Span.THROUGH)},
        census=ledger.budgets.select("household_id"),
    )
    return ranked_df.select(
        "budget_id",
        "household_id",
        col("position").cast("int"),
        "category_name",
        *report_cols,
    )


def budget_alerts(ledger: Ledger, as_of: date) -> DataFrame:
    """Return an alert for each budget that is over or near its limit in the month of ``as_of``."""
    return (
        with_alerts(budget_usage(ledger, as_of))
        .filter(col("alert_type").isNotNull())
        .select(
            *_BUDGET_ID_COLUMNS,
            "alert_type",
            "severity",
            "actual_spend",
            "pct_used",
            "overage",
            "message",
        )
    )


def budget_forecast(ledger: Ledger, as_of: date) -> DataFrame:
    """Project month-end spend for each monthly budget from the daily run rate up to ``as_of``."""
    month_to_date_spend = category_spend(
        ledger.transactions_between(month_start(as_of), as_of)
    )
    projected_spend = ratio(col("actual_spend") * month_end(as_of).day, lit(as_of.day))
    return (
        with_spend(
            get_tracked_budgets(ledger).filter(is_monthly()), month_to_date_spend
        )
        .select(
            *_BUDGET_ID_COLUMNS,
            "budget_amount",
            col("actual_spend").alias("spent_to_date"),
            projected_spend.alias("projected_spend"),
        )
        .withColumn(
            "projected_variance", difference("budget_amount", "projected_spend")
        )
        .withColumn("will_exceed", col("projected_variance") < 0)
    )


def budget_history(ledger: Ledger, as_of: date) -> DataFrame:
    """Compare each active budget with actual spending in each of its periods up to ``as_of``.

    Only debits between the budget's start and end dates are included. The budget amount is not
    prorated for partial periods.
    """
    months = col("period_months")

    def truncate_to_period(date_col: str) -> Column:
        return add_months(
            truncate_to_month(date_col), -((month(date_col) - 1) % months)
        )

    period_months = coalesce(
        *[
            when(col("budget_period") == name, length)
            for name, length in PERIOD_MONTHS.items()
        ]
    )
    active_budgets = (
        ledger.budgets.filter(col("is_active") & col("category_id").isNotNull())
        .withColumns(
            {"period_months": period_months, "until": least("end_date", lit(as_of))}
        )
        .filter(months.isNotNull() & (col("start_date") <= col("until")))
    )
    offsets = sequence(
        lit(0),
        calendar_months_between(truncate_to_period("start_date"), "until"),
        months,
    )
    budget_periods = active_budgets.withColumn("offset", explode(offsets)).withColumn(
        "period_start", add_months(truncate_to_period("start_date"), "offset")
    )
    # Pre-aggregate to daily category totals to limit join fan-out to one row per budget per day.
    daily_spend = (
        ledger.transactions_between(None, as_of)
        .filter(is_debit())
        .groupBy("category_id", "transaction_date")
        .agg(F.sum("amount").alias("amount"))
    )
    budget_spend = (
        lookup_join(active_budgets, daily_spend, ["category_id"], spread_by="budget_id")
        .filter(col("transaction_date").between(col("start_date"), col("until")))
        .withColumn("period_start", truncate_to_period("transaction_date"))
    )
    cumulative_window = Window.partitionBy("budget_id").orderBy("period_start")
    return (
        budget_periods.unionByName(budget_spend, allowMissingColumns=True)
        .groupBy("budget_id", "household_id", "period_start", "budget_amount")
        .agg(sum_or_zero("amount").alias("actual_spend"))
        .withColumn("variance", difference("budget_amount", "actual_spend"))
        .withColumn(
            "cumulative_variance", F.sum("variance").over(cumulative_window).cast(TOTAL)
        )
    )


def budget_listing(ledger: Ledger) -> DataFrame:
    """Return all budgets that have a category, active or not, with the category name."""
    enriched_df = with_category(
        ledger.budgets, ledger.categories, "category_name", spread_by="budget_id"
    )
    return enriched_df.select(
        *_BUDGET_ID_COLUMNS, "budget_amount", "budget_period", "start_date", "is_active"
    )


def budgets_from_template(
    categories: DataFrame, templates: DataFrame, as_of: date, first_id: int = 1
) -> DataFrame:
    """Create a monthly budget for each subcategory that matches a template by name.

    The budgets start on the first day of the month of ``as_of``.
    """
    matched_df = lookup_join(
        filter_subcategories(categories),
        templates,
        ["category_name"],
        spread_by="category_id",
    )
    new_budgets = matched_df.select("household_id", "category_id", "budget_amount")
    return assign_ids(new_budgets, ["category_id"], "budget_id", first_id).select(
        "budget_id",
        "household_id",
        "category_id",
        lit("monthly").alias("budget_period"),
        "budget_amount",
        lit(month_start(as_of)).alias("start_date"),
        lit(None).cast("date").alias("end_date"),
        lit(True).alias("is_active"),
    )


def suggested_budgets(ledger: Ledger, as_of: date, months: int = 12) -> DataFrame:
    """Suggest a monthly budget for each expense subcategory based on its recent spending.

    The suggestion is the 75th percentile of monthly spend over the last ``months`` complete months,
    rounded up to a whole dollar. Categories with spending in fewer than half of those months are
    excluded. ``current_budget`` is the category's highest active monthly budget, if any.
    """
    # Months without spend are missing from the array, but that does not affect a descending index.
    p75_spend = sort_array("spent", asc=False)[months // 4]
    spend_history = (
        ledger.transactions_in_complete_months(as_of, months)
        .filter(is_debit())
        .groupBy("category_id", transaction_month())
        .agg(F.sum("amount").alias("spent"))
        .filter(col("spent") > 0)
        .groupBy("category_id")
        .agg(
            count("*").alias("months_with_spend"), collect_list("spent").alias("spent")
        )
        .filter(2 * col("months_with_spend") >= months)
    )
    current_budgets = (
        ledger.budgets.filter(col("is_active") & is_monthly())
        .groupBy("category_id")
        .agg(F.max("budget_amount").alias("current_budget"))
    )
    categories = filter_subcategories(ledger.categories).filter(in_expense_category())
    return (
        with_category(spend_history, categories, "household_id", "category_name")
        .join(current_budgets, "category_id", "left")
        .select(
            "category_id",
            "household_id",
            "category_name",
            "months_with_spend",
            ceil(p75_spend).cast(TOTAL).alias("suggested_budget"),
            "current_budget",
        )
    )


def is_monthly() -> Column:
    """Return a predicate that matches monthly budgets."""
    return col("budget_period") == "monthly"


def _compute_variance(ledger: Ledger, as_of: date, budgets: DataFrame) -> DataFrame:
    return with_spend(
        budgets, category_spend(ledger.transactions_in_month(as_of))
    ).select(
        *_BUDGET_ID_COLUMNS,
        "budget_amount",
        "actual_spend",
        "variance",
        percent(col("actual_spend"), col("budget_amount"), scale=1).alias("pct_used"),
        "num_transactions",
    )
