"""Test the debt payoff plan against a month-by-month reference implementation in Python."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hearthbook import Ledger, schema
from hearthbook.operators.payoff_plan import debt_payoff_plan
from tests.builders import make_arrow_table, make_ledger, read_records
from tests.compare import assert_same_rows, collect_sorted_rows


def compute_monthly_interest(balance, debt):
    return (balance * debt["interest_rate"] / 12).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def reference_payoff_plan(debts, max_months=600):
    debts_by_household = defaultdict(list)
    for debt in sorted(
        debts, key=lambda debt: (-debt["interest_rate"], debt["debt_id"])
    ):
        balance = debt["current_balance"]
        is_amortizing = debt["minimum_payment"] > max(
            compute_monthly_interest(balance, debt), 0
        )
        if debt["is_active"] and balance > 0 and is_amortizing:
            debts_by_household[debt["household_id"]].append(
                debt | {"owed": balance, "cost": 0, "done": None}
            )
    for household_debts in debts_by_household.values():
        for month in range(1, max_months + 1):
            remaining_budget = sum(debt["minimum_payment"] for debt in household_debts)
            open_debts = [debt for debt in household_debts if debt["done"] is None]
            for debt in open_debts:
                interest = compute_monthly_interest(debt["owed"], debt)
                payment = min(debt["minimum_payment"], debt["owed"] + interest)
                debt["cost"] += interest
                debt["owed"] += interest - payment
                remaining_budget -= payment
            for debt in open_debts:
                extra_payment = min(remaining_budget, debt["owed"])
                debt["owed"] -= extra_payment
                remaining_budget -= extra_payment
                debt["done"] = month if debt["owed"] == 0 else None
        for debt in household_debts:
            yield debt["debt_id"], debt["household_id"], debt["done"], debt[
                "cost"
            ], debt["owed"]


@pytest.mark.parametrize("data", ["medium_folder", "awkward_folder"])
def test_payoff_plan_matches_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = reference_payoff_plan(read_records(folder, schema.DEBTS))
    assert_same_rows(
        collect_sorted_rows(debt_payoff_plan(Ledger.read(spark, folder))), expected
    )


@pytest.mark.parametrize("max_months", [14, 600])
def test_segmented_payoff_plan_matches_reference(spark, max_months):
    rng = random.Random(2)
    debts = [
        {
            "household_id": rng.choice([1, 1, 1, 2, 3, index]),
            "current_balance": rng.choice([3, 40, 40, 90, 600, 2500]),
            "interest_rate": rng.choice(["0", "0.05", "0.12", "0.2499"]),
            "minimum_payment": rng.choice(["1", "2.50", "15", "60"]),
        }
        for index in range(60)
    ]
    plan = debt_payoff_plan(make_ledger(spark, debts=debts), max_months, segment_size=3)
    expected = reference_payoff_plan(
        make_arrow_table(schema.DEBTS, debts).to_pylist(), max_months
    )
    assert_same_rows(collect_sorted_rows(plan), expected)
