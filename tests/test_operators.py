"""Operator tests on small inputs whose expected results can be verified by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from hearthbook.operators import (
    accounts,
    anomalies,
    audit,
    budgets,
    cashflow,
    categories,
    enrichment,
    forecasts,
    goals,
    matching,
    merchants,
    recurring,
    spending,
    subscriptions,
)
from hearthbook.sources.tables import create_literal_df
from tests.builders import AS_OF, make_ledger, to_decimals
from tests.compare import assert_same_rows, collect_sorted_rows

NESTED_CATEGORIES = [{"parent_category_id": 2}, {"category_name": "Home"}]
EXPENSE_AND_INCOME_CATEGORIES = [
    {},
    {"category_name": "Wages", "category_type": "income"},
]


def make_dated_transactions(*days_and_amounts):
    return [
        {"transaction_date": day, "amount": amount} for day, amount in days_and_amounts
    ]


def make_monthly_charges(merchant, *amounts):
    """Build one charge on the 5th of each month, ending in September 2025."""
    months = enumerate(amounts, 10 - len(amounts))
    return [
        {
            "merchant": merchant,
            "transaction_date": date(2025, month, 5),
            "amount": amount,
        }
        for month, amount in months
    ]


def test_category_hierarchy_excludes_cycles(spark):
    edges = [("a", None), ("b", 1), ("c", 2), ("x", 5), ("y", 4)]
    rows = [
        {"category_name": name, "parent_category_id": parent} for name, parent in edges
    ]
    result = categories.category_hierarchy(make_ledger(spark, categories=rows))
    assert collect_sorted_rows(result, "level", "full_path") == [
        (0, "a"),
        (1, "a > b"),
        (2, "a > b > c"),
    ]


def test_account_balances_add_credits_and_subtract_other_types(spark):
    types_and_amounts = [("credit", 100), ("debit", 30), ("transfer", 20), (None, 5)]
    rows = [
        {"transaction_type": txn_type, "amount": amount}
        for txn_type, amount in types_and_amounts
    ]
    result = accounts.account_balances(
        make_ledger(spark, transactions=rows, accounts=[{}, {}])
    )
    assert collect_sorted_rows(
        result, "total_transactions", "transaction_count", "last_transaction_date"
    ) == [
        (0, 0, None),
        (45, 4, date(2025, 10, 10)),
    ]


@pytest.mark.parametrize(
    ("window", "means"), [(3, [100, 150, 300, 300]), (2, [100, 150, 400, 350])]
)
def test_spending_trend_skips_empty_months(spark, window, means):
    rows = make_dated_transactions(
        ("2025-01-31", 100),
        ("2025-02-01", 200),
        ("2025-05-09", 600),
        ("2025-06-09", 100),
    )
    trend = spending.monthly_spending_trend(
        make_ledger(spark, transactions=rows), window
    )
    _, averages, changes = zip(
        *collect_sorted_rows(trend, "month", "three_month_avg", "mom_change"),
        strict=True
    )
    assert list(averages) == means
    assert changes == (None, 100, 400, -500)


def test_forecast_counts_empty_months_as_zero(spark):
    rows = make_dated_transactions(
        ("2025-07-05", 60), ("2025-09-05", 120), ("2025-10-05", 999)
    )
    forecast = forecasts.spending_forecast(
        make_ledger(spark, transactions=rows), AS_OF, horizon=2
    )
    assert collect_sorted_rows(
        forecast, "forecast_month", "months_used", "slope", "forecast"
    ) == [
        (date(2025, 10, 1), 3, 30, 120),
        (date(2025, 11, 1), 3, 30, 150),
    ]


def test_budget_reports_differ_on_periods_and_non_positive_amounts(spark):
    ledger = make_ledger(
        spark,
        categories=NESTED_CATEGORIES,
        transactions=make_dated_transactions(("2025-10-31", 10), ("2025-09-30", 99)),
        budgets=[
            {"budget_amount": 0},
            {"budget_amount": -40},
            {"budget_amount": 300, "budget_period": "yearly", "end_date": "2025-01-31"},
            {"budget_amount": 300, "category_id": 2},
        ],
    )

    def get_pct_used(report):
        return dict(collect_sorted_rows(report(ledger, AS_OF), "budget_id", "pct_used"))

    assert get_pct_used(budgets.budget_variance) == {1: None, 2: -25, 3: Decimal("3.3")}
    assert get_pct_used(budgets.budget_performance) == {1: None, 2: -25}
    assert get_pct_used(budgets.report_budget_status) == {1: 0, 2: 0, 3: Decimal("3.3")}


def test_budget_alerts_use_rounded_percentage(spark):
    spent = {1: 8994, 2: 8995, 3: 10004, 4: 10005}
    ledger = make_ledger(
        spark,
        categories=[{"parent_category_id": 9} for _ in spent],
        budgets=[
            {"category_id": category, "budget_amount": 10000} for category in spent
        ],
        transactions=[
            {"category_id": key, "amount": amount} for key, amount in spent.items()
        ],
    )
    assert collect_sorted_rows(
        budgets.budget_alerts(ledger, AS_OF), "budget_id", "severity", "message"
    ) == [
        (2, "medium", "Food has used 90.0% of its budget"),
        (3, "medium", "Food has used 100.0% of its budget"),
        (4, "high", "Food is $5.00 over, with $10005.00 spent"),
    ]


def test_budget_forecast_uses_actual_days_in_month(spark):
    ledger = make_ledger(
        spark,
        categories=NESTED_CATEGORIES,
        budgets=[{"budget_amount": 280}],
        transactions=make_dated_transactions(("2024-02-10", 100), ("2024-02-11", 999)),
    )
    forecast = budgets.budget_forecast(ledger, date(2024, 2, 10))
    assert collect_sorted_rows(forecast, "projected_spend", "will_exceed") == [
        (290, True)
    ]


def test_refund_is_ignored_by_savings_rate_but_counts_as_expense_in_pivot(spark):
    rows = [
        {"category_id": 2, "amount": 1000, "transaction_type": "credit"},
        {"amount": 400},
        {"amount": 100, "transaction_type": "credit"},
    ]
    ledger = make_ledger(
        spark, categories=EXPENSE_AND_INCOME_CATEGORIES, transactions=rows
    )
    assert collect_sorted_rows(cashflow.savings_rate(ledger), "savings_rate_pct") == [
        (60,)
    ]
    assert collect_sorted_rows(
        cashflow.monthly_summary_pivot(ledger), "savings_rate"
    ) == [(50,)]


def test_month_kpis_are_zero_without_transactions(spark):
    assert collect_sorted_rows(cashflow.month_kpis(make_ledger(spark), AS_OF)) == [
        (1, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    ("start_month", "period"),
    [(1, (2024, 3)), (7, (2025, 1)), (8, (2024, 4)), (2, (2025, 2))],
)
def test_fiscal_year_is_labelled_by_end_year(spark, start_month, period):
    ledger = make_ledger(spark, transactions=make_dated_transactions(("2024-07-31", 1)))
    summary = cashflow.fiscal_summary(ledger, start_month)
    assert collect_sorted_rows(summary, "fiscal_year", "fiscal_quarter") == [period]


def test_two_visits_qualify_for_merchant_analysis_but_not_top_merchants(spark):
    rows = [
        row | {"merchant": "Shop"}
        for row in make_dated_transactions(("2025-01-01", 5), ("2025-01-11", 5))
    ]
    ledger = make_ledger(spark, transactions=rows)
    profile = merchants.merchant_analysis(ledger)
    assert collect_sorted_rows(
        profile, "days_active", "avg_days_between", "amount_stddev"
    ) == [(10, 10, 0)]
    assert merchants.top_merchants(ledger).isEmpty()


def test_subscription_five_percent_tolerance_is_inclusive(spark):
    def make_charges(merchant, *amounts):
        days = ("2025-01-01", "2025-01-28", "2025-03-02")
        return [
            row | {"merchant": merchant}
            for row in make_dated_transactions(*zip(days, amounts, strict=True))
        ]

    rows = make_charges("On the limit", 95, 100, 105) + make_charges(
        "Beyond it", "94.99", 100, "105.01"
    )
    result = subscriptions.detect_subscriptions(make_ledger(spark, transactions=rows))
    assert collect_sorted_rows(result, "merchant", "monthly_cost") == [
        ("On the limit", 100)
    ]


def test_price_change_requires_stable_price_before_and_after(spark):
    rows = make_monthly_charges("Radio", 8, 8, 10, 10, 12) + make_monthly_charges(
        "Gym", 30, 30, 45, 30, 30
    )
    changes = subscriptions.subscription_price_changes(
        make_ledger(spark, transactions=rows)
    )
    assert collect_sorted_rows(changes) == [
        (1, 1, "Radio", date(2025, 7, 5), 8, 10, 25)
    ]


def test_untracked_subscriptions_are_ongoing_and_have_no_active_template(spark):
    template = {
        "description": "Plan",
        "frequency": "monthly",
        "next_occurrence": "2025-10-05",
    }
    ledger = make_ledger(
        spark,
        transactions=make_monthly_charges("Radio", 8, 8, 8)
        + make_monthly_charges("Gym", 30, 30, 30),
        recurring=[
            template | {"amount": "9.20"},
            template | {"amount": 30, "is_active": False},
        ],
    )
    untracked = subscriptions.untracked_subscriptions(ledger, date(2025, 10, 8))
    assert collect_sorted_rows(untracked, "merchant") == [("Gym",)]
    assert subscriptions.untracked_subscriptions(ledger, date(2025, 10, 9)).isEmpty()


def test_suggested_budget_covers_75th_percentile_of_monthly_spend(spark):
    rows = make_monthly_charges("Grocer", 900, 50, 60, "70.01", 80, 90)
    ledger = make_ledger(spark, categories=NESTED_CATEGORIES, transactions=rows)
    assert collect_sorted_rows(
        budgets.suggested_budgets(ledger, AS_OF), "suggested_budget"
    ) == [(71,)]
    assert budgets.suggested_budgets(ledger, AS_OF, months=13).isEmpty()


def test_household_balances_carry_forward_through_empty_months(spark):
    ledger = make_ledger(
        spark,
        accounts=[{"current_balance": 100}, {"current_balance": 5}],
        transactions=make_dated_transactions(
            ("2025-07-09", 10), ("2025-09-09", 20), ("2025-10-25", 999)
        ),
    )
    balances = accounts.monthly_household_balances(ledger, AS_OF)
    assert [row[2:] for row in collect_sorted_rows(balances)] == [
        (-10, 125),
        (0, 125),
        (-20, 105),
        (0, 105),
    ]


def test_zscore_anomaly_threshold_is_exclusive(spark):
    amounts = {
        1: [10] * 9 + [110],
        2: ["0.1"] * 7
        + ["-0.2", "0.4"],  # Both extremes have an absolute z-score of exactly 2.
        3: ["0.1"] * 9,
        4: [500],
    }
    rows = [
        {"category_id": key, "amount": a}
        for key, values in amounts.items()
        for a in values
    ]
    ledger = make_ledger(spark, transactions=rows, categories=[{}] * 4)
    result = anomalies.zscore_anomalies(ledger)
    assert collect_sorted_rows(result, "amount", "category_avg", "z_score") == [
        (110, 20, Decimal("2.85"))
    ]
    assert anomalies.zscore_anomalies_all(ledger, threshold=1.99).count() == 3


def test_transfer_matching_skips_credits_on_source_account(spark):
    credits = [
        (1, "2025-10-10"),
        (1, "2025-10-10"),
        (2, "2025-10-14"),
        (3, "2025-10-13"),
    ]
    rows = [{"transaction_type": "transfer"}] + [
        {"transaction_type": "credit", "account_id": account, "transaction_date": day}
        for account, day in credits
    ]
    ledger = make_ledger(spark, transactions=rows)
    match_columns = ["credit_id", "to_account_id", "days_in_transit"]
    assert collect_sorted_rows(matching.transfer_matching(ledger), *match_columns) == [
        (5, 3, 3)
    ]
    assert collect_sorted_rows(
        matching.transfer_matching(ledger, max_days=2), *match_columns
    ) == [(None, None, None)]


def test_refund_matches_smallest_purchase_of_equal_or_greater_amount(spark):
    purchases = make_dated_transactions(
        ("2025-07-11", 20), ("2025-07-12", 25), ("2025-10-01", 30), ("2025-10-02", 19)
    )
    refund = {"transaction_type": "credit", "amount": 20}
    ledger = make_ledger(
        spark, transactions=[r | {"merchant": "Shop"} for r in [*purchases, refund]]
    )
    assert collect_sorted_rows(
        matching.refund_matching(ledger), "purchase_id", "days_to_refund"
    ) == [(2, 90)]


def test_goal_progress(spark):
    # Target amount, current amount and target date, then the expected values of `metric_columns`.
    cases = [
        ("15000", "8500", "2025-12-31", "6500", "56.67", 91, "2142.86"),
        ("50000", "12300", "2027-06-30", "37700", "24.60", 637, "1775.51"),
        ("5000", "1200", "2025-08-01", "3800", "24.00", -61, "0"),
        ("3217.65", "875.45", "2026-03-31", "2342.20", "27.21", 181, "388.21"),
        ("100000", "45230", "2030-12-31", "54770", "45.23", 1917, "857.12"),
        ("0", "30", "2025-10-31", "-30", None, 30, "-30"),
        ("10", None, None, None, None, None, "0"),
    ]
    rows = [
        {"target_amount": c[0], "current_amount": c[1], "target_date": c[2]}
        for c in cases
    ]
    progress = goals.goal_progress(make_ledger(spark, goals=rows), date(2025, 10, 1))
    metric_columns = [
        "amount_remaining",
        "pct_complete",
        "days_remaining",
        "monthly_savings_needed",
    ]
    assert_same_rows(
        collect_sorted_rows(progress, *metric_columns),
        [to_decimals(*case[3:]) for case in cases],
    )


def test_monthly_due_dates_do_not_drift_after_short_month(spark):
    template = {
        "description": "Rent",
        "frequency": "monthly",
        "next_occurrence": "2026-01-31",
    }
    schedule = recurring.recurring_schedule(
        make_ledger(spark, recurring=[template]), date(2026, 4, 29)
    )
    assert [str(day) for (day,) in collect_sorted_rows(schedule, "due_date")] == [
        "2026-01-31",
        "2026-02-28",
        "2026-03-31",
    ]


def test_calendar_fields_at_year_boundary(spark):
    ledger = make_ledger(
        spark,
        transactions=make_dated_transactions(("2024-12-29", 1), ("2024-12-30", 1)),
    )
    fields = ["day_of_week", "day_name", "month_name", "year_month", "quarter", "week"]
    assert collect_sorted_rows(enrichment.dashboard_transactions(ledger), *fields) == [
        (0, "Sunday   ", "December ", "2024-12", "2024Q4", 52),
        (1, "Monday   ", "December ", "2024-12", "2024Q4", 1),
    ]


def test_date_coercion_skips_column_with_unparseable_value(spark):
    df = create_literal_df(
        spark,
        [(" 2025-01-02", "2025-01-02", "2025-01-02"), ("", "soon", "2025-01-03")],
        "Due_DATE string, paid_date string, day string",
    )
    assert collect_sorted_rows(enrichment.coerce_date_columns(df).table) == [
        (None, "soon", "2025-01-03"),
        (date(2025, 1, 2), "2025-01-02", "2025-01-02"),
    ]


def test_only_fractional_measures_are_rounded(spark):
    df = spark.range(1).withColumns(
        {"a": lit(1.005), "b": lit(Decimal("-2.345")), "kept": lit(0.125)}
    )
    rounded = enrichment.round_measures(
        enrichment.add_period_columns(df), exclude=["kept"]
    )
    assert collect_sorted_rows(rounded) == [(0, 1.01, Decimal("-2.35"), 0.125)]


def test_audit_detects_each_violation_type_and_allows_optional_nulls(spark):
    ledger = make_ledger(
        spark,
        transactions=[
            {"transaction_type": None, "category_id": None},
            {"transaction_type": "Debit", "merchant": "m" * 201},
            {"household_id": 2, "account_id": None, "amount": None},
        ],
        goals=[{"target_amount": 1, "priority": 6}, {"target_amount": 1, "goal_id": 1}],
    )
    assert collect_sorted_rows(audit.ledger_audit(ledger).filter("violations > 0")) == [
        ("financial_goals", "goal_id", "duplicate_key", 1, 1),
        ("financial_goals", "priority", "out_of_range", 1, 1),
        ("ledger_transactions", "amount", "missing", 1, 3),
        ("ledger_transactions", "category_id", "dangling", 1, 3),
        ("ledger_transactions", "merchant", "too_long", 1, 2),
        ("ledger_transactions", "transaction_type", "not_allowed", 1, 2),
    ]
