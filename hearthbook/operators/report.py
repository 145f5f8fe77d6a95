"""Build the monthly report, either as per-section tables or as ordered lines."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_format,
    element_at,
    format_string,
    inline,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from hearthbook.functions.dates import month_label
from hearthbook.functions.money import format_dollars, format_percent
from hearthbook.ledger import Ledger
from hearthbook.operators.budgets import budget_usage, usage_sort_order, with_alerts
from hearthbook.operators.cashflow import month_kpis
from hearthbook.operators.spending import recent_spending_trend, top_expenses
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import top_per_group
from hearthbook.schema import TOTAL
from hearthbook.session import run_concurrently

SECTIONS = (
    "Monthly financial report",
    "Summary",
    "Alerts",
    "Budgets",
    "Spending trend",
    "Largest expenses",
    "Recommendations",
)

# Minimum savings rates, in percent, for a green and a yellow status respectively.
TARGET_SAVINGS_RATE = 20
FAIR_SAVINGS_RATE = 10

# Display limits for the report sections.
MAX_ALERT_LINES = 5
MAX_BUDGET_LINES = 10
MAX_EXPENSE_LINES = 10
MERCHANT_WIDTH = 25


def executive_summary(ledger: Ledger, as_of: date) -> DataFrame:
    """Return each household's monthly KPIs as four rows, each with a status."""
    return _build_summary(month_kpis(ledger, as_of))


def report_budget_table(ledger: Ledger, as_of: date) -> DataFrame:
    """Return each household's top budgets by utilization, formatted for display."""
    return _get_top_budgets(ledger, as_of, MAX_BUDGET_LINES).select(
        "household_id", "position", *_format_budget_cells()
    )


def report_expense_table(ledger: Ledger, as_of: date) -> DataFrame:
    """Return each household's largest debits of the month, formatted for display."""
    return top_expenses(ledger, as_of, MAX_EXPENSE_LINES).select(
        "household_id", "position", *_format_expense_cells()
    )


def recommendations(ledger: Ledger, as_of: date) -> DataFrame:
    """Generate recommendations from the savings rate and budget alerts.

    Households that need no corrective action get on-track messages instead.
    """
    return _build_recommendations(
        month_kpis(ledger, as_of), _get_top_budgets(ledger, as_of, 1)
    )


def monthly_report(ledger: Ledger, as_of: date) -> DataFrame:
    """Build the report for each household with an account, keyed by ``section_no`` and ``line_no``.

    ``label`` and ``value`` hold a line's subject and numeric value, and ``line`` its display text.
    Sections are numbered from 1 in ``SECTIONS`` order; empty sections produce no rows.
    """
    # Checkpoint the KPIs and top budgets because each is reused by three sections.
    shared_dfs = [
        month_kpis(ledger, as_of),
        _get_top_budgets(ledger, as_of, MAX_BUDGET_LINES),
    ]
    kpis, all_budgets = run_concurrently(ledger.spark, checkpoint, shared_dfs)

    def filter_to_recipients(df: DataFrame) -> DataFrame:
        return lookup_join(df, kpis, ["household_id"], "left_semi", spread_by=None)

    budgets = filter_to_recipients(all_budgets)
    sections = [
        _build_title_lines(kpis, as_of),
        _build_summary_lines(kpis),
        _build_alert_lines(budgets),
        _build_budget_lines(budgets),
        _build_trend_lines(filter_to_recipients(recent_spending_trend(ledger, as_of))),
        _build_expense_lines(
            filter_to_recipients(top_expenses(ledger, as_of, MAX_EXPENSE_LINES))
        ),
        _build_recommendation_lines(kpis, budgets),
    ]
    numbered_sections = [
        df.withColumn("section_no", lit(i)) for i, df in enumerate(sections, 1)
    ]
    return reduce(DataFrame.unionByName, numbered_sections).select(
        "household_id", "section_no", "line_no", "label", "value", "line"
    )


def report_documents(lines: DataFrame) -> DataFrame:
    """Render the output of ``monthly_report`` as one Markdown ``document`` per household."""
    heading = element_at(lit(list(SECTIONS)), col("section_no"))
    line = regexp_replace("line", r"\R", " ")
    text = (
        when(col("section_no") == 1, format_string("# %s", line))
        .when(col("line_no") == 1, format_string("\n## %s\n\n- %s", heading, line))
        .otherwise(format_string("- %s", line))
    )
    sorted_lines = sort_array(
        collect_list(struct("section_no", "line_no", text.alias("text")))
    )
    return lines.groupBy("household_id").agg(
        array_join(sorted_lines["text"], "\n").alias("document")
    )


def _get_top_budgets(ledger: Ledger, as_of: date, limit: int) -> DataFrame:
    top_budgets = top_per_group(
        budget_usage(ledger, as_of), ["household_id"], usage_sort_order(), limit
    )
    metric_cols = ["budget_amount", "actual_spend", "variance", "pct_used"]
    return with_alerts(
        top_budgets.select("household_id", "position", "category_name", *metric_cols)
    )


def _build_summary(kpis: DataFrame) -> DataFrame:
    rate = col("savings_rate")
    rating = when(rate >= TARGET_SAVINGS_RATE, "green").when(
        rate >= FAIR_SAVINGS_RATE, "yellow"
    )
    metrics = [
        ("Total Income", "income", lit("income")),
        ("Total Expenses", "expenses", lit("expense")),
        ("Net Savings", "savings", when(col("savings") > 0, "ok").otherwise("warning")),
        ("Savings Rate", "savings_rate", rating.otherwise("red")),
    ]
    metric_structs = [
        struct(
            lit(position).alias("position"),
            lit(metric).alias("metric"),
            col(value_col).alias("amount"),
            status.alias("status"),
        )
        for position, (metric, value_col, status) in enumerate(metrics, 1)
    ]
    return kpis.select("household_id", inline(array(metric_structs)))


def _build_recommendations(kpis: DataFrame, budgets: DataFrame) -> DataFrame:
    # Checking the top budget is enough: if any budget has an alert or is exceeded, so is this one.
    top_budget = budgets.filter(col("position") == 1)
    is_below_target = col("savings_rate") < TARGET_SAVINGS_RATE
    has_alert = col("alert_type").isNotNull()
    is_exceeded = col("alert_type") == "budget_exceeded"
    is_on_track = ~is_below_target & ~has_alert
    rules = [
        (
            "save_more",
            is_below_target,
            f"Aim to save at least {TARGET_SAVINGS_RATE}% of your income",
        ),
        (
            "review_budgets",
            has_alert,
            "Look over the budgets that are nearly or fully used",
        ),
        (
            "reduce_category",
            is_exceeded,
            format_string("Cut back on %s first", "category_name"),
        ),
        ("on_track", is_on_track, "Your budgets are on track"),
        ("keep_saving", is_on_track, "Keep saving at this pace"),
    ]
    rule_structs = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(code).alias("code"),
            lit(message).alias("message"),
            condition.alias("applies"),
        )
        for rule_no, (code, condition, message) in enumerate(rules, 1)
    ]
    target_category = when(col("code") == "reduce_category", col("category_name"))
    return (
        kpis.join(top_budget, "household_id", "left")
        .select("household_id", "category_name", inline(array(rule_structs)))
        .filter("applies")
        .select(
            "household_id",
            "rule_no",
            "code",
            target_category.alias("category_name"),
            "message",
        )
    )


def _format_budget_cells() -> list[Column]:
    return [
        col("category_name").alias("category"),
        format_dollars("budget_amount").alias("budget"),
        format_dollars("actual_spend").alias("actual"),
        format_dollars("variance").alias("variance"),
        format_percent("pct_used").alias("pct_used"),
    ]


def _format_merchant_cell() -> Column:
    return coalesce(substring("merchant", 1, MERCHANT_WIDTH), lit("N/A"))


def _format_expense_cells() -> list[Column]:
    return [
        date_format("transaction_date", "MM/dd").alias("date"),
        _format_merchant_cell().alias("merchant"),
        col("category_name").alias("category"),
        format_dollars("amount").alias("amount"),
    ]


def _build_section_lines(
    df: DataFrame, label: Column, value_col: str | None, text: Column
) -> DataFrame:
    """Build a section's lines from rows numbered per household by ``position``."""
    return df.select(
        "household_id",
        col("position").alias("line_no"),
        label.alias("label"),
        (lit(None) if value_col is None else col(value_col)).cast(TOTAL).alias("value"),
        text.alias("line"),
    )


def _with_position(df: DataFrame, order_by: str) -> DataFrame:
    household_window = Window.partitionBy("household_id").orderBy(order_by)
    return df.withColumn("position", row_number().over(household_window))


def _build_title_lines(kpis: DataFrame, as_of: date) -> DataFrame:
    month = date_format(lit(as_of), "MMMM yyyy")
    text = concat_ws(": ", lit(SECTIONS[0]), month)
    return _build_section_lines(kpis.withColumn("position", lit(1)), month, None, text)


def _build_summary_lines(kpis: DataFrame) -> DataFrame:
    metric, status = col("metric"), col("status")
    is_rate = metric == "Savings Rate"
    value_text = when(is_rate, format_percent("amount")).otherwise(
        format_dollars("amount")
    )
    status_text = when(~status.isin("income", "expense"), format_string("(%s)", status))
    text = concat_ws(" ", format_string("%s:", metric), value_text, status_text)
    return _build_section_lines(_build_summary(kpis), metric, "amount", text)


def _build_alert_lines(budgets: DataFrame) -> DataFrame:
    # Budgets with an alert sort first by utilization, so their positions are contiguous.
    alerts = budgets.filter(
        col("alert_type").isNotNull() & (col("position") <= MAX_ALERT_LINES)
    )
    return _build_section_lines(
        alerts, col("category_name"), "pct_used", col("message")
    )


def _build_budget_lines(budgets: DataFrame) -> DataFrame:
    text = format_string(
        "%s: budget %s, spent %s, left %s (%s used)", *_format_budget_cells()
    )
    return _build_section_lines(budgets, col("category_name"), "pct_used", text)


def _build_trend_lines(trend: DataFrame) -> DataFrame:
    text = format_string(
        "%s: %s spent", month_label("month"), format_dollars("total_spent")
    )
    return _build_section_lines(
        _with_position(trend, "month"), month_label("month"), "total_spent", text
    )


def _build_expense_lines(expenses: DataFrame) -> DataFrame:
    text = format_string("%s %s (%s): %s", *_format_expense_cells())
    return _build_section_lines(expenses, _format_merchant_cell(), "amount", text)


def _build_recommendation_lines(kpis: DataFrame, budgets: DataFrame) -> DataFrame:
    recommendations_df = _with_position(
        _build_recommendations(kpis, budgets), "rule_no"
    )
    return _build_section_lines(recommendations_df, col("code"), None, col("message"))
