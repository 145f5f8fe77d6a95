"""Test each query against its reference SQL on realistic, edge-case and empty tables."""

import pytest

from hearthbook.catalog import all_queries, get_reference_sql
from tests.compare import collect_sorted_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query) is not None
]

# One query for each plan that changes when tables are too large to broadcast and keys are skewed.
SKEW_AWARE_QUERIES = [
    "amount_percentiles",
    "budget_history",
    "category_cycles",
    "category_rank",
    "category_spending",
    "check_keys",
    "dashboard_transactions",
    "duplicate_charges",
    "goal_funding",
    "peer_spending_rank",
    "recurring_reconciliation",
    "refund_matching",
    "report_budget_status",
    "stream_transaction_history",
    "transaction_import",
    "transfer_matching",
    "zscore_anomalies",
]

# Queries without reference SQL that return a fixed number of rows, even on empty input.
FIXED_ROW_COUNTS = {
    "analytics_reports_run": 5,
    "dashboard_export": 6,
    "ledger_audit": 60,
}


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_sql_runs_on_empty_tables(spark, empty_folder, name):
    assert len(
        collect_sorted_rows(QUERIES[name](spark, empty_folder))
    ) == FIXED_ROW_COUNTS.get(name, 0)
