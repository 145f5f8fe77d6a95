"""Entry points that run each analysis on a data folder with its default parameters.

The folder stores each table as ``<table>.parquet``. These functions back ``hearthbook run``; to
use other parameters or compose analyses, call the operators directly.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.dates import add_months
from hearthbook.ledger import DEFAULT_AS_OF, Ledger
from hearthbook.operators import (
    accounts,
    anomalies,
    audit,
    budgets,
    cashflow,
    categories,
    debts,
    distributions,
    enrichment,
    forecasts,
    goals,
    matching,
    merchants,
    overview,
    payoff_plan,
    records,
    recurring,
    report,
    sketches,
    spending,
    statements,
    subscriptions,
)
from hearthbook.plans import ranking
from hearthbook.schema import LOAD_RECORDS, STATEMENT_LINES
from hearthbook.sources.tables import read_table


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full path and depth of each category."""
    return categories.category_hierarchy(Ledger.read(spark, folder))


def category_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find categories whose parent references form a cycle."""
    return categories.category_cycles(Ledger.read(spark, folder))


def category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly spending for each category, including its descendants."""
    return categories.category_rollup(Ledger.read(spark, folder))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's stored balance, net flow and last activity."""
    return accounts.account_balances(Ledger.read(spark, folder))


def daily_account_balances(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconstruct each account's daily balance history from its stored balance."""
    return accounts.daily_account_balances(Ledger.read(spark, folder), as_of)


def monthly_household_balances(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each household's total account balance at each month end."""
    return accounts.monthly_household_balances(Ledger.read(spark, folder), as_of)


def ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count and date range of each ledger."""
    return overview.ledger_summary(Ledger.read(spark, folder))


def household_overview(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize balances, debts, savings, budgets and goals in one row per household."""
    return overview.household_overview(Ledger.read(spark, folder), as_of)


def monthly_spending_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spending per category with its moving average and change."""
    return spending.monthly_spending_trend(Ledger.read(spark, folder))


def next_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly spending per category with the following month."""
    return spending.next_month_change(Ledger.read(spark, folder))


def category_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's spending rank and share per household and month."""
    return spending.category_rank(Ledger.read(spark, folder))


def category_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly spending by subcategory and parent category."""
    return spending.category_spending(Ledger.read(spark, folder))


def essential_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Split monthly expenses into essential and discretionary spending."""
    return spending.essential_spending(Ledger.read(spark, folder))


def recent_spending_trend(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return monthly expenses with a six-month lookback."""
    return spending.recent_spending_trend(Ledger.read(spark, folder), as_of)


def top_expenses(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, limit: int = 10
) -> DataFrame:
    """Return each household's largest debits of the month."""
    return spending.top_expenses(Ledger.read(spark, folder), as_of, limit=limit)


def spending_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spending by month and weekday."""
    return spending.spending_heatmap(Ledger.read(spark, folder))


def tag_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spending by tag."""
    return spending.tag_spending(Ledger.read(spark, folder))


def spending_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast three months of spending per category from its linear trend."""
    return forecasts.spending_forecast(Ledger.read(spark, folder), as_of)


def forecast_backtest(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Backtest the spending forecast on each household's last three complete months."""
    return forecasts.forecast_backtest(Ledger.read(spark, folder), as_of)


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of debit amounts per category."""
    return distributions.amount_percentiles(Ledger.read(spark, folder))


def peer_spending_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each household's category spending against all households."""
    return distributions.peer_spending_rank(Ledger.read(spark, folder))


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate debit percentiles per category name across all households."""
    return sketches.approx_amount_percentiles(Ledger.read(spark, folder))


def approx_monthly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct household, account and merchant counts per month."""
    return sketches.approx_monthly_reach(Ledger.read(spark, folder))


def approx_frequent_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Find merchants that account for at least 0.5% of all debits."""
    return sketches.approx_frequent_merchants(Ledger.read(spark, folder))


def savings_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly income, expenses, net savings and savings rate."""
    return cashflow.savings_rate(Ledger.read(spark, folder))


def month_kpis(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each household's KPIs for the month."""
    return cashflow.month_kpis(Ledger.read(spark, folder), as_of)


def monthly_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly totals per category type."""
    return cashflow.monthly_type_totals(Ledger.read(spark, folder))


def monthly_summary_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot monthly income, expense and transfer totals into columns."""
    return cashflow.monthly_summary_pivot(Ledger.read(spark, folder))


def late_row_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed months whose savings were restated by late-arriving rows."""
    return cashflow.late_row_restatements(Ledger.read(spark, folder))


def fiscal_summary(spark: SparkSession, folder: str, start_month: int = 7) -> DataFrame:
    """Summarize income, expenses and savings by fiscal year and quarter."""
    return cashflow.fiscal_summary(Ledger.read(spark, folder), start_month)


def budget_variance(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each active budget with the month's spending."""
    return budgets.budget_variance(Ledger.read(spark, folder), as_of)


def budget_performance(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active monthly budget with the month's spending and debit count."""
    return budgets.budget_performance(Ledger.read(spark, folder), as_of)


def report_budget_status(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank each household's budgets by utilization for the month."""
    return budgets.report_budget_status(Ledger.read(spark, folder), as_of)


def budget_alerts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find budgets that are exceeded or close to their limit."""
    return budgets.budget_alerts(Ledger.read(spark, folder), as_of)


def budget_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project each monthly budget's spending to the end of the month."""
    return budgets.budget_forecast(Ledger.read(spark, folder), as_of)


def budget_history(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each budget with actual spending in each of its periods."""
    return budgets.budget_history(Ledger.read(spark, folder), as_of)


def suggested_budgets(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Suggest a monthly budget for each regularly used subcategory based on the past year."""
    return budgets.suggested_budgets(Ledger.read(spark, folder), as_of)


def top_merchants(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return each household's top merchants."""
    return merchants.top_merchants(Ledger.read(spark, folder), limit=limit)


def spending_change_drivers(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    start_date: date | None = None,
    end_date: date | None = None,
    limit: int = 10,
) -> DataFrame:
    """Find the merchants driving the year-over-year spending change (year to date by default)."""
    period_end = end_date or as_of
    period_start = start_date or date(period_end.year, 1, 1)
    return merchants.spending_change_drivers(
        Ledger.read(spark, folder), period_start, period_end, limit
    )


def merchant_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payment amounts, variability and frequency per household and merchant."""
    return merchants.merchant_analysis(Ledger.read(spark, folder))


def merchant_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spending by normalized merchant name across all households."""
    return merchants.merchant_name_groups(Ledger.read(spark, folder))


def detect_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect recurring monthly charges and compute their cost."""
    return subscriptions.detect_subscriptions(Ledger.read(spark, folder))


def untracked_subscriptions(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find active subscriptions with no matching recurring template."""
    return subscriptions.untracked_subscriptions(Ledger.read(spark, folder), as_of)


def subscription_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates on which a monthly charge changed to a new stable price."""
    return subscriptions.subscription_price_changes(Ledger.read(spark, folder))


def zscore_anomalies(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Return each household's most anomalous debits by z-score."""
    return anomalies.zscore_anomalies(Ledger.read(spark, folder), limit=limit)


def zscore_anomalies_all(spark: SparkSession, folder: str) -> DataFrame:
    """Find all transactions more than two standard deviations from their category mean."""
    return anomalies.zscore_anomalies_all(Ledger.read(spark, folder))


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find debits that are likely duplicates."""
    return anomalies.duplicate_charges(Ledger.read(spark, folder))


def transfer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each transfer to its corresponding credit."""
    return matching.transfer_matching(Ledger.read(spark, folder))


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each refund to its original purchase."""
    return matching.refund_matching(Ledger.read(spark, folder))


def goal_progress(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each goal's progress and required monthly contribution."""
    return goals.goal_progress(Ledger.read(spark, folder), as_of)


def goal_funding(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Allocate each household's typical surplus across its goals."""
    return goals.goal_funding(Ledger.read(spark, folder), as_of)


def debt_schedule(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build each debt's monthly amortization schedule under minimum payments."""
    return debts.debt_schedule(Ledger.read(spark, folder), as_of)


def debt_payoff(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each debt's payoff time and cost under minimum payments."""
    return debts.debt_payoff(Ledger.read(spark, folder), as_of)


def debt_payoff_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each debt's payoff time when freed payments roll over to the highest-rate debt."""
    return payoff_plan.debt_payoff_plan(Ledger.read(spark, folder))


def recurring_schedule(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the due dates of recurring templates through the next twelve months."""
    return recurring.recurring_schedule(
        Ledger.read(spark, folder), add_months(as_of, 12)
    )


def recurring_reconciliation(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify each past due date as paid, changed or missed."""
    return recurring.recurring_reconciliation(Ledger.read(spark, folder), as_of)


def cash_flow_projection(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Project each household's cash balance over the next twelve months."""
    return recurring.cash_flow_projection(Ledger.read(spark, folder), as_of)


def executive_summary(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each household's monthly KPIs as four rows, each with a status."""
    return report.executive_summary(Ledger.read(spark, folder), as_of)


def report_budget_table(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each household's top ten budgets by utilization, formatted for display."""
    return report.report_budget_table(Ledger.read(spark, folder), as_of)


def report_expense_table(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each household's ten largest debits of the month, formatted for display."""
    return report.report_expense_table(Ledger.read(spark, folder), as_of)


def recommendations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Generate recommendations from the savings rate and budget alerts."""
    return report.recommendations(Ledger.read(spark, folder), as_of)


def enriched_transactions(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Enrich transactions with category, account and calendar columns.

    By default, the date range starts on January 1 of the year before its end date.
    """
    period_end = end_date or as_of
    period_start = start_date or date(period_end.year - 1, 1, 1)
    return enrichment.enriched_transactions(
        Ledger.read(spark, folder), period_start, period_end
    )


def dashboard_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all enriched transactions with period labels."""
    return enrichment.dashboard_transactions(Ledger.read(spark, folder))


def add_period_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add month, quarter and week labels to all transactions, including uncategorized ones."""
    return enrichment.add_period_columns(Ledger.read(spark, folder).transactions)


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly totals per category type, with means rounded to cents for display."""
    return enrichment.round_measures(
        cashflow.monthly_type_totals(Ledger.read(spark, folder))
    )


def report_documents(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Render each household's monthly report as a Markdown document."""
    return report.report_documents(
        report.monthly_report(Ledger.read(spark, folder), as_of)
    )


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return audit.ledger_audit(Ledger.read(spark, folder))


def resent_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find statement batches that exactly duplicate an earlier batch."""
    return statements.resent_batches(read_table(spark, folder, STATEMENT_LINES))


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find required fields missing from load records."""
    return records.check_required(read_table(spark, folder, LOAD_RECORDS))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid enum values in load records."""
    return records.check_enums(read_table(spark, folder, LOAD_RECORDS))


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range priorities and due days in load records."""
    return records.check_ranges(read_table(spark, folder, LOAD_RECORDS))


def check_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Find strings and numbers in load records that do not fit their column types."""
    return records.check_sizes(read_table(spark, folder, LOAD_RECORDS))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing keys, duplicate keys and dangling foreign keys in load records."""
    return records.check_keys(read_table(spark, folder, LOAD_RECORDS))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load record fields that have a default, applying it where they are omitted."""
    return records.apply_defaults(read_table(spark, folder, LOAD_RECORDS))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential IDs, starting at 1, to distinct statement lines in load order."""
    lines = (
        read_table(spark, folder, STATEMENT_LINES)
        .select("line_id", "household_id")
        .distinct()
    )
    return ranking.assign_ids(lines, ["line_id"], "assigned_id")
