"""Test that streaming tables match batch results regardless of batch boundaries or failures."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from hearthbook import Ledger, schema
from hearthbook.catalog import get_reference_sql
from hearthbook.jobs.rebuild import save_ledger
from hearthbook.plans.sizes import MAX_BROADCAST_BYTES_SETTING
from hearthbook.sources.ranges import MAX_FILE_ROWS_KEY
from hearthbook.sources.stored import StoredTable
from hearthbook.sources.tables import stream_table
from hearthbook.streaming import queries
from hearthbook.streaming.alerts import LiveBudgetAlerts
from hearthbook.streaming.balances import LiveAccountBalances
from hearthbook.streaming.history import LiveTransactionHistory
from hearthbook.streaming.spending import MonthlyCategoryTotals
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    AS_OF,
    append_parquet_file,
    make_table_df,
    make_ledger,
    write_data_dir,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.failures import stop_before_commit

# Maps each query to its source table and the stored tables that a micro-batch writes to.
STREAMING_QUERY_SPECS = {
    queries.incremental_monthly_refresh: (schema.CHANGES, ["journal", "totals"]),
    queries.stream_account_balances: (
        schema.CHANGES,
        ["journal", "daily_flows", "balances"],
    ),
    queries.stream_anomaly_scores: (schema.CHANGES, ["flags"]),
    queries.stream_budget_alerts: (schema.CHANGES, ["journal", "spend", "alerts"]),
    queries.stream_monthly_spending: (schema.TRANSACTIONS, ["totals"]),
    queries.stream_transaction_history: (schema.CHANGES, ["versions"]),
}


@pytest.mark.parametrize(
    "query", STREAMING_QUERY_SPECS, ids=lambda query: query.__name__
)
def test_stream_matches_batch_despite_late_data_duplicates_and_failures(
    spark, tmp_path, query
):
    source_table, stored_tables = STREAMING_QUERY_SPECS[query]
    tables = generate_edge_case_tables()
    first_batch, second_batch, third_batch = (
        tables[source_table][offset::3] for offset in range(3)
    )
    data_dir = write_data_dir(tmp_path / "data", tables | {source_table: first_batch})
    output_dir = f"{tmp_path}/live"

    query(spark, data_dir, output=output_dir)
    append_parquet_file(data_dir, source_table, second_batch)
    for stored_table in stored_tables:
        with stop_before_commit(stored_table):
            query(spark, data_dir, output=output_dir)
    append_parquet_file(data_dir, source_table, third_batch)
    assert_matches_sql(
        query(spark, data_dir, output=output_dir), data_dir, get_reference_sql(query)
    )


def test_running_stream_updates_totals_one_file_per_trigger(spark, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_data_dir(tmp_path / "data", tables | {schema.CHANGES: []})
    totals = MonthlyCategoryTotals(Ledger.read(spark, data_dir), f"{tmp_path}/live")
    streaming_query = totals.follow(
        stream_table(spark, data_dir, schema.CHANGES, 1), "100 milliseconds"
    )
    try:
        for offset in range(2):
            append_parquet_file(
                data_dir, schema.CHANGES, tables[schema.CHANGES][offset::2]
            )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_matches_sql(
        totals.read(), data_dir, get_reference_sql(queries.incremental_monthly_refresh)
    )


def test_batch_writes_only_affected_totals(spark, tmp_path):
    ledger = make_ledger(
        spark, transactions=[{"category_id": category_id} for category_id in range(50)]
    )
    category_change_df = make_table_df(
        spark, schema.CHANGES, [{"transaction_id": 1, "category_id": 7}]
    )
    totals = MonthlyCategoryTotals(ledger, str(tmp_path))
    assert totals.refresh_daily(category_change_df).count() == 49
    totals.refresh_daily(category_change_df)
    assert spark.read.parquet(f"{tmp_path}/totals/[0-9a-f]*").count() == 50 + 2


def test_multi_day_refresh_does_one_lookup_per_stored_table(spark, tmp_path):
    daily_changes = [
        {"transaction_id": 1, "amount": n, "changed_at": f"2025-10-2{n}"}
        for n in range(4)
    ]
    totals = MonthlyCategoryTotals(
        make_ledger(spark, transactions=[{}, {}]), str(tmp_path)
    )
    original_read = StoredTable.read_matching
    with patch.object(
        StoredTable, "read_matching", autospec=True, side_effect=original_read
    ) as read_spy:
        result_df = totals.refresh_daily(
            make_table_df(spark, schema.CHANGES, daily_changes)
        )
    assert read_spy.call_count == 2
    assert collect_sorted_rows(result_df, "monthly_spend", "transaction_count") == [
        (13, 2)
    ]


@pytest.mark.parametrize("max_bytes", ["80", "10000000"])
def test_multi_day_refresh_produces_same_commits_as_daily_refreshes(
    spark, tmp_path, configure, max_bytes
):
    def make_change(day, change_id, transaction_id, **overrides):
        ids = {"change_id": change_id, "transaction_id": transaction_id}
        return {
            **ids,
            "changed_at": f"2025-10-2{day}",
            "amount": change_id,
            **overrides,
        }

    def collect_commits(totals):
        tables = (totals._journal.table, totals._totals)
        return [
            (label, collect_sorted_rows(t.rows_written(label)))
            for t in tables
            for label in t.labels()
        ]

    configure({MAX_BROADCAST_BYTES_SETTING: max_bytes})
    out_of_order = [
        make_change(0, 15, 1),
        make_change(1, 12, 1),
        make_change(2, 17, 1),
        make_change(3, 16, 1),
    ]
    duplicates = [
        make_change(1, 21, 2),
        make_change(2, 22, 2, category_id=None),
        make_change(1, 21, 2),
    ]
    delete_and_reinsert = [
        make_change(1, 31, 3, change_type="delete"),
        make_change(3, 32, 3, category_id=3, amount=None),
    ]
    null_ids = [
        make_change(1, 42, None),
        make_change(2, 41, None),
        make_change(1, None, 5),
        make_change(2, 51, 5),
    ]
    null_types = [
        make_change(2, 61, 6, transaction_type=None),
        make_change(3, 62, 5, change_type=None),
    ]
    changes_df = make_table_df(
        spark,
        schema.CHANGES,
        out_of_order + duplicates + delete_and_reinsert + null_ids + null_types,
    )
    ledger = make_ledger(
        spark, transactions=[{}, {}, {"category_id": 3}, {"transaction_id": 2}]
    )

    day_by_day, multi_day = (
        MonthlyCategoryTotals(ledger, f"{tmp_path}/{name}") for name in "ab"
    )
    for totals, days in ((day_by_day, range(4)), (multi_day, (0, 3))):
        for day in days:
            totals.refresh_daily(changes_df.filter(f"changed_at <= '2025-10-2{day}'"))
    assert collect_commits(multi_day) == collect_commits(day_by_day)
    assert collect_sorted_rows(
        multi_day.read(), "category_id", "monthly_spend", "transaction_count"
    ) == [
        (None, 44, 2),
        (1, 100, 3),
        (3, None, 1),
    ]


def test_budget_alert_is_raised_updated_and_cleared(spark, tmp_path):
    ledger = make_ledger(
        spark, categories=[{"parent_category_id": 9}], budgets=[{"budget_amount": 10}]
    )
    alerts = LiveBudgetAlerts(ledger, AS_OF, str(tmp_path))
    alerts.prepare()
    steps = [
        ("insert", 9, [("medium",)]),
        ("update", 11, [("high",)]),
        ("delete", 11, []),
    ]
    for change_id, (change_type, amount, expected) in enumerate(steps):
        change = {"change_id": change_id, "change_type": change_type, "amount": amount}
        alerts.apply(
            make_table_df(spark, schema.CHANGES, [change | {"transaction_id": 1}]),
            str(change_id),
        )
        assert collect_sorted_rows(alerts.read(), "severity") == expected
    with pytest.raises(ValueError, match="another month"):
        LiveBudgetAlerts(ledger, AS_OF.replace(month=11), str(tmp_path)).prepare()


def test_deleting_latest_transaction_restores_previous_transaction_date(
    spark, tmp_path
):
    ledger = make_ledger(
        spark,
        accounts=[{"current_balance": 100}],
        transactions=[{"transaction_date": AS_OF}, {"transaction_date": "2025-10-30"}],
    )
    balances = LiveAccountBalances(ledger, str(tmp_path))
    balances.prepare()
    balances.apply(
        make_table_df(
            spark, schema.CHANGES, [{"transaction_id": 2, "change_type": "delete"}]
        ),
        "a",
    )
    assert collect_sorted_rows(balances.read()) == [(1, 1, -10, 1, AS_OF, 110)]


def test_refresh_applies_same_day_batches_of_equal_size_and_skips_replay(
    spark, tmp_path
):
    totals = MonthlyCategoryTotals(make_ledger(spark, transactions=[{}]), str(tmp_path))
    for amount in (100, 1_000, 100):
        change = {"change_id": amount, "transaction_id": amount, "amount": amount}
        totals.refresh_daily(
            make_table_df(spark, schema.CHANGES, [change | {"change_type": "insert"}])
        )
    assert collect_sorted_rows(totals.read(), "monthly_spend") == [(1_110,)]


def test_ledger_partitioned_by_month_can_be_streamed(spark, small_folder, tmp_path):
    save_ledger(Ledger.read(spark, small_folder), str(tmp_path))
    result_df = queries.stream_monthly_spending(spark, str(tmp_path))
    assert_matches_sql(
        result_df, small_folder, get_reference_sql(queries.stream_monthly_spending)
    )


LIVE_TABLES = {
    "balances": LiveAccountBalances,
    "totals": MonthlyCategoryTotals,
    "alerts": lambda ledger, output_dir: LiveBudgetAlerts(ledger, AS_OF, output_dir),
    "history": lambda ledger, output_dir: LiveTransactionHistory(
        ledger.spark, output_dir
    ),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_large_batch_skips_ledger_and_unaffected_files(
    spark, tmp_path, configure, name
):
    def make_row(transaction_id):
        transaction_date = AS_OF if transaction_id > 500 else "2025-03-03"
        return {"transaction_id": transaction_id, "transaction_date": transaction_date}

    def make_changes_df(transaction_ids, change_id_offset, amount):
        rows = [
            make_row(n) | {"change_id": change_id_offset + n, "amount": amount}
            for n in transaction_ids
        ]
        return make_table_df(spark, schema.CHANGES, rows)

    configure({MAX_BROADCAST_BYTES_SETTING: "-1", MAX_FILE_ROWS_KEY: "500"})
    tables = {
        schema.TRANSACTIONS: [
            make_row(transaction_id) for transaction_id in range(1, 3_001)
        ],
        schema.ACCOUNTS: [{}],
        schema.CATEGORIES: [{"parent_category_id": 9}],
        schema.BUDGETS: [{"budget_amount": 10}],
    }
    ledger = Ledger.read(spark, write_data_dir(tmp_path / "data", tables))
    live_table = LIVE_TABLES[name](ledger, f"{tmp_path}/live")
    live_table.prepare()
    live_table.apply(make_changes_df(range(1, 3_001), 0, 10), "first")

    # Corrupt the files that the next batch should skip, so that reading any of them fails.
    unrelated_files = list(tmp_path.glob("data/ledger_transactions.parquet/*.parquet"))
    for path in tmp_path.glob("live/*/*/*.parquet"):
        if (
            max(pq.read_table(path).to_pydict().get("transaction_id") or [3_000])
            <= 1_500
        ):
            unrelated_files.append(path)
    assert len(unrelated_files) >= 4
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    for path in unrelated_files:
        path.write_bytes(b"unreadable")
    live_table.apply(make_changes_df(range(1_801, 3_001), 5_000, 20), "second")
    for path, content in original_contents.items():
        path.write_bytes(content)

    metric_expr, expected = {
        "balances": ("-net_flow", 42_000),
        "totals": ("monthly_spend", 42_000),
        "alerts": ("actual_spend", 37_000),
        "history": ("if(is_current, amount, 0)", 42_000),
    }[name]
    assert live_table.read().selectExpr(f"sum({metric_expr})").first()[0] == expected
