"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from hearthbook import Ledger
from hearthbook.operators import sketches
from hearthbook.operators.distributions import PERCENTILES
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT category_name, list(amount ORDER BY amount)
           FROM ledger_transactions JOIN categories USING (category_id)
           WHERE transaction_type = 'debit' GROUP BY ALL""",
    )
    amounts_by_category = dict(exact_rows)
    approx_rows = collect_sorted_rows(
        sketches.approx_amount_percentiles(Ledger.read(spark, folder))
    )
    assert len(approx_rows) == len(exact_rows)
    for category, count, *values in approx_rows:
        amounts = amounts_by_category[category]
        assert count == len(amounts)
        assert values == sorted(values)
        for quantile, value in zip(PERCENTILES.values(), values, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_monthly_reach_is_close_to_exact_distinct_counts(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT date_trunc('month', transaction_date)::DATE AS month, count(*),
                  count(DISTINCT household_id), count(DISTINCT account_id), count(DISTINCT merchant)
           FROM ledger_transactions GROUP BY ROLLUP (month) ORDER BY month NULLS FIRST""",
    )
    approx_rows = collect_sorted_rows(
        sketches.approx_monthly_reach(Ledger.read(spark, folder))
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_frequent_merchants_finds_all_heavy_hitters(spark, folder):
    _, exact_rows = run_sql(
        folder,
        """SELECT merchant, count(*) FROM ledger_transactions
           WHERE transaction_type = 'debit' AND merchant IS NOT NULL GROUP BY ALL""",
    )
    exact_counts = dict(exact_rows)
    debit_count = sum(exact_counts.values())
    approx_rows = collect_sorted_rows(
        sketches.approx_frequent_merchants(Ledger.read(spark, folder))
    )
    assert {row[0] for row in approx_rows} >= {
        name for name, n in exact_rows if n >= 0.005 * debit_count
    }
    for merchant, estimate, total in approx_rows:
        assert total == debit_count
        assert exact_counts[merchant] >= 0.004 * debit_count
        assert abs(estimate - exact_counts[merchant]) <= 0.0005 * debit_count
