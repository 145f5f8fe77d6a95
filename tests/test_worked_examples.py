"""Compare analytical queries with hand-calculated results as of 2025-10-24."""

from datetime import date
from decimal import Decimal

import pytest

from hearthbook import schema
from hearthbook.operators import queries
from tests.builders import write_data_dir
from tests.compare import assert_same_rows, collect_sorted_rows

INCOME_CATEGORY = {"category_name": "Salary", "category_type": "income"}


def debt(balance, rate, payment, **overrides):
    return {
        "current_balance": balance,
        "interest_rate": rate,
        "minimum_payment": payment,
    } | overrides


def make_transaction(transaction_date, amount, **overrides):
    return {"transaction_date": transaction_date, "amount": amount} | overrides


DEBTS = [
    debt(1000, "0.12", 300, payment_due_day=31),
    debt(2500, "0.1899", "39.56"),
    debt(50, 0, 50),
    debt(50, 0, 50, is_active=False),
    debt(0, "0.1", 50),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query's columns, with dates as strings and decimals as floats."""

    def normalize_value(value):
        return {date: str, Decimal: float}.get(type(value), lambda x: x)(value)

    def assert_query_result(query, tables, columns, expected):
        result_df = query(
            spark,
            write_data_dir(
                tmp_path, {schema.CATEGORIES: [{}, INCOME_CATEGORY]} | tables
            ),
        )
        assert_same_rows(
            [
                map(normalize_value, row)
                for row in collect_sorted_rows(result_df, *columns.split())
            ],
            expected,
        )

    return assert_query_result


def test_debt_schedule_ends_when_paid_off_or_balance_stops_decreasing(check):
    expected = [
        (1, "2025-11-30", 10.00, 300.00, 710.00),
        (1, "2025-12-31", 7.10, 300.00, 417.10),
        (1, "2026-01-31", 4.17, 300.00, 121.27),
        (1, "2026-02-28", 1.21, 122.48, 0),
        (2, "2025-11-01", 39.56, 39.56, 2500.00),
        (3, "2025-11-01", 0, 50.00, 0),
    ]
    columns = "debt_id due_date interest payment closing_balance"
    check(queries.debt_schedule, {schema.DEBTS: DEBTS}, columns, expected)


def test_debt_payoff_horizon_is_600_months(check):
    expected = [
        (1, True, 4, "2026-02-28", 22.48, 1022.48),
        (2, False, None, None, None, None),
        (3, True, 1, "2025-11-01", 0, 50),
        (6, True, 600, "2075-10-01", 0, 600),
        (7, False, None, None, None, None),
    ]
    tables = {schema.DEBTS: [*DEBTS, debt(600, 0, 1), debt("600.01", 0, 1)]}
    columns = "debt_id paid_off months payoff_date total_interest total_paid"
    check(queries.debt_payoff, tables, columns, expected)


def test_budget_history_counts_only_spend_within_active_date_range(check):
    quarterly_budget = {
        "budget_period": "quarterly",
        "budget_amount": 100,
        "start_date": "2025-05-15",
    }
    expired_budget = {
        "budget_amount": 20,
        "start_date": "2025-05-01",
        "end_date": "2025-05-14",
    }
    debits = [
        make_transaction("2025-05-14", 7),
        make_transaction("2025-05-15", 130),
        make_transaction("2025-10-24", 5),
        make_transaction("2025-10-25", 9),
    ]
    expected = [
        (1, "2025-04-01", 130, -30, -30),
        (1, "2025-07-01", 0, 100, 70),
        (1, "2025-10-01", 5, 95, 165),
        (2, "2025-05-01", 7, 13, 13),
    ]
    tables = {
        schema.BUDGETS: [quarterly_budget, expired_budget],
        schema.TRANSACTIONS: debits,
    }
    columns = "budget_id period_start actual_spend variance cumulative_variance"
    check(queries.budget_history, tables, columns, expected)


def test_goal_funding_allocates_surplus_by_priority(check):
    def make_goal(priority, target_amount, current_amount=None):
        amounts = {"target_amount": target_amount, "current_amount": current_amount}
        return {"priority": priority, "target_date": "2025-12-23"} | amounts

    salary_fields = {"category_id": 2, "transaction_type": "credit"}
    transactions = [
        make_transaction("2025-04-01", 1500, **salary_fields),
        make_transaction("2025-09-30", 300),
        make_transaction("2025-10-01", 999),
    ]
    tables = {
        schema.GOALS: [
            make_goal(None, 20),
            make_goal(2, 200),
            make_goal(1, 400, 100),
            make_goal(1, 50, 50),
        ],
        schema.TRANSACTIONS: transactions,
    }
    expected = [
        (1, 10, 200, 0, False),
        (2, 100, 200, 50, False),
        (3, 150, 200, 150, True),
    ]
    columns = "goal_id monthly_need monthly_surplus allocated on_track"
    check(queries.goal_funding, tables, columns, expected)


def test_cash_flow_projection_uses_liquid_accounts_and_recurring_templates(check):
    weekly_template = {
        "frequency": "weekly",
        "next_occurrence": "2025-10-25",
        "end_date": "2025-12-06",
    }
    quarterly_template = {
        "frequency": "quarterly",
        "next_occurrence": "2025-11-30",
        "amount": 500,
    }
    credit_card = {"account_type": "credit_card", "current_balance": -70}
    tables = {
        schema.ACCOUNTS: [{"current_balance": 100}, credit_card],
        schema.RECURRING: [weekly_template, quarterly_template | {"category_id": 2}],
    }
    months = [
        "2025-11-01",
        "2025-12-01",
        *[f"2026-{month:02}-01" for month in range(1, 11)],
    ]
    projected_cash = [
        550,
        540,
        540,
        1040,
        1040,
        1040,
        1540,
        1540,
        1540,
        2040,
        2040,
        2040,
    ]
    expected = zip(
        months, [500, 0, 0] * 4, [50, 10, *[0] * 10], projected_cash, strict=True
    )
    check(
        queries.cash_flow_projection,
        tables,
        "month inflow outflow projected_cash",
        expected,
    )


def test_reconciliation_matches_closest_amount_within_three_days_of_due_date(check):
    rent_template = {
        "frequency": "monthly",
        "start_date": "2025-07-31",
        "next_occurrence": "2025-10-31",
    }
    payments = [
        make_transaction("2025-07-31", 11),
        make_transaction("2025-08-03", 10),
        make_transaction("2025-08-28", 12),
        make_transaction("2025-10-04", 10),
    ]
    expected = [
        ("2025-07-31", "paid", 2, 0),
        ("2025-08-31", "changed", 3, 2),
        ("2025-09-30", "missed", None, None),
    ]
    tables = {schema.RECURRING: [rent_template], schema.TRANSACTIONS: payments}
    columns = "due_date status transaction_id difference"
    check(queries.recurring_reconciliation, tables, columns, expected)


def test_percentiles_interpolate_between_adjacent_values(check):
    tables = {schema.TRANSACTIONS: [{"amount": amount} for amount in (40, -10, 10, 10)]}
    expected = [(4, 5, 10, 17.5, 35.5)]
    check(queries.amount_percentiles, tables, "debit_count p25 p50 p75 p95", expected)


def test_peers_with_equal_spending_share_a_percentile(check):
    rows = [
        {"household_id": n, "amount": amount}
        for n, amount in enumerate((10, 10, 30, 80))
    ]
    expected = [(0, 4, 20, 0), (1, 4, 20, 0), (2, 4, 20, 2 / 3), (3, 4, 20, 1)]
    columns = "household_id peer_count peer_median peer_percentile"
    check(queries.peer_spending_rank, {schema.TRANSACTIONS: rows}, columns, expected)


def test_category_rank_groups_by_name_and_leaves_gaps_after_ties(check):
    tables = {
        schema.CATEGORIES: [{"category_name": name} for name in "AABC"],
        schema.TRANSACTIONS: [
            {"category_id": n, "amount": amount}
            for n, amount in enumerate((10, 20, 30, 10), 1)
        ],
    }
    expected = [("A", 1, 42.86), ("B", 1, 42.86), ("C", 3, 14.29)]
    check(queries.category_rank, tables, "category_name spend_rank share_pct", expected)


def test_backtest_compares_trend_forecast_with_mean_baseline(check):
    # Fitted on May and June, the trend predicts 30, 40, 50 and the mean 15. Actuals are 30, 0, 80.
    rows = [
        make_transaction(f"2025-0{month}-09", amount)
        for month, amount in ((5, 10), (6, 20), (7, 30), (9, 80))
    ]
    columns = "forecast_count actual_spend trend_error flat_error"
    expected = [(3, 110, 70 / 3, 95 / 3)]
    check(queries.forecast_backtest, {schema.TRANSACTIONS: rows}, columns, expected)


def test_only_fully_duplicated_batches_count_as_resent(check):
    def make_batch(batch_id, *amounts):
        return [
            {"batch_id": batch_id, "line_id": 10 * batch_id + int(a), "amount": a}
            for a in amounts
        ]

    lines = (
        make_batch(1, "1", "2") * 2
        + make_batch(2, "2", "1")
        + make_batch(3, "1", "3")
        + make_batch(3, "1")
    )
    columns = "batch_id line_count times_sent original_batch_id"
    expected = [(1, 2, 2, None), (2, 2, 1, 1)]
    check(queries.resent_batches, {schema.STATEMENT_LINES: lines}, columns, expected)


def test_spending_change_decomposes_into_frequency_and_price_effects(check):
    visits_by_merchant = {
        "Baker": [("2024-01-01", 3), ("2024-10-24", "7.01"), *[("2025-10-24", 6)] * 3],
        "Closed": [("2024-05-05", 20), ("2024-10-25", 99)],
        "Steady": [("2024-05-05", 5), ("2025-05-05", 5)],
        None: [("2025-01-01", 20)],
    }
    rows = [
        make_transaction(*visit, merchant=merchant)
        for merchant, visits in visits_by_merchant.items()
        for visit in visits
    ]
    expected = [
        (1, "Closed", -20, -20, 0),
        (2, None, 20, 20, 0),
        (3, "Baker", 7.99, 5.01, 2.98),
    ]
    columns = "position merchant spend_change frequency_effect price_effect"
    check(
        queries.spending_change_drivers, {schema.TRANSACTIONS: rows}, columns, expected
    )
