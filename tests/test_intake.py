"""Tests for weekly ingestion of changes, statement lines and new households into one store."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthbook import Ledger, schema
from hearthbook.catalog import get_reference_sql
from hearthbook.jobs import queries
from hearthbook.jobs.intake import read_ingestion_state, ingest_weekly_feeds
from hearthbook.jobs.transaction_store import IdConflictError
from hearthbook.operators.audit import ledger_audit
from hearthbook.operators.totals import monthly_category_spend
from hearthbook.sources.tables import stream_table
from hearthbook.streaming.queries import stream_monthly_spending
from tests.builders import make_table_df, make_ledger
from tests.compare import collect_sorted_rows, run_sql
from tests.failures import stop_before_commit
from tests.reads import with_read_counter

LINEAGE_COLUMNS = ("transaction_id", "source", "source_id", "account_id", "amount")


def record(record_id, table, **fields):
    payload = json.dumps({name: str(value) for name, value in fields.items()})
    return {
        "record_id": record_id,
        "household_id": 2,
        "table_name": table.name,
        "payload": payload,
    }


def make_transaction_record(record_id, local_id, account_id=1):
    fields = {"transaction_id": local_id, "account_id": account_id, "amount": record_id}
    return record(
        record_id, schema.TRANSACTIONS, transaction_date="2025-10-26", **fields
    )


def ingest_changes(ledger, changes, store_path):
    spark = ledger.spark
    empty_feeds = [
        make_table_df(spark, table, [])
        for table in (schema.STATEMENT_LINES, schema.LOAD_RECORDS)
    ]
    return ingest_weekly_feeds(
        ledger,
        make_table_df(spark, schema.CHANGES, changes),
        *empty_feeds,
        str(store_path),
    )


def test_weekly_batches_share_id_sequence_and_are_atomic_and_idempotent(
    spark, tmp_path
):
    store_path = f"{tmp_path}/store"
    ledger = make_ledger(spark, transactions=[{}, {}, {}])

    def ingest(changes=(), lines=(), records=()):
        tables = (schema.CHANGES, schema.STATEMENT_LINES, schema.LOAD_RECORDS)
        feeds = [
            make_table_df(spark, *feed)
            for feed in zip(tables, (changes, lines, records))
        ]
        return ingest_weekly_feeds(ledger, *feeds, store_path)

    first_batch = {
        "changes": [
            {"transaction_id": 2, "amount": 5},
            {"transaction_id": 3, "change_type": "delete"},
            {"transaction_id": 20, "change_type": "delete"},
        ],
        "lines": [
            {"line_id": 9},
            {"line_id": 8, "amount": "x"},
            {"line_id": 7},
            {"line_id": 7},
        ],
        "records": [
            make_transaction_record(52, local_id=1),
            make_transaction_record(51, local_id=2),
            make_transaction_record(53, local_id=3, account_id=4),
            record(54, schema.ACCOUNTS, account_id=1, account_name="New"),
        ],
    }
    expected = [
        (1, "ledger", None, 1, 10),
        (2, "change", 1, 1, 5),
        (21, "import", 7, 1, 10),
        (22, "import", 9, 1, 10),
        (23, "onboarding", 51, 2, 51),
        (24, "onboarding", 52, 2, 52),
    ]
    for first_result in (ingest(**first_batch), ingest(**first_batch)):
        assert (
            collect_sorted_rows(first_result.transactions(), *LINEAGE_COLUMNS)
            == expected
        )
    expected_report = [("change", 3, 0), ("import", 2, 1), ("onboarding", 3, 1)]
    assert collect_sorted_rows(first_result.feed_report()) == expected_report
    assert collect_sorted_rows(
        first_result.rejected_lines, "line_id", "amount", "reason"
    ) == [(8, "x", "amount")]
    assert collect_sorted_rows(first_result.rejected_records, "payload", "reason") == [
        (first_batch["records"][2]["payload"], "account_id: dangling")
    ]

    deletion = {
        "change_id": 4,
        "transaction_id": 24,
        "household_id": 2,
        "change_type": "delete",
    }
    second_batch = {
        "changes": [*first_batch["changes"], deletion],
        "lines": [{"line_id": 9}, {"line_id": 2}],
    }
    with stop_before_commit("store"):
        ingest(**second_batch)
    assert collect_sorted_rows(
        Ledger.read(spark, store_path).transactions, LINEAGE_COLUMNS[0]
    ) == [e[:1] for e in expected]
    second_result = ingest(**second_batch)
    assert collect_sorted_rows(second_result.transactions(), *LINEAGE_COLUMNS) == [
        *expected[:-1],
        (25, "import", 2, 1, 10),
    ]
    with pytest.raises(IdConflictError, match="from id 24 on"):
        ingest([deletion | {"change_id": 5, "change_type": "insert"}])


def test_sample_feeds_produce_valid_ledger_readable_by_streaming_queries(
    spark, small_folder, tmp_path
):
    stored_df = queries.weekly_intake(spark, small_folder, str(tmp_path))
    merged_sql = f"SELECT transaction_id, last_change_id FROM ({get_reference_sql(queries.transaction_merge)})"
    accepted_sql = f"SELECT line_id FROM ({get_reference_sql(queries.transaction_import)}) WHERE reason IS NULL"
    merged_df = stored_df.filter("source IN ('ledger', 'change')")
    assert collect_sorted_rows(merged_df, "transaction_id", "source_id") == sorted(
        run_sql(small_folder, merged_sql)[1]
    )
    imported_df = stored_df.filter("source = 'import'")
    assert collect_sorted_rows(imported_df, "source_id") == sorted(
        run_sql(small_folder, accepted_sql)[1]
    )

    ledger = Ledger.read(spark, str(tmp_path))
    assert set(collect_sorted_rows(ledger_audit(ledger), "violations")) == {(0,)}
    totals = monthly_category_spend(ledger.transactions, ledger.categories)
    assert collect_sorted_rows(
        stream_monthly_spending(spark, str(tmp_path))
    ) == collect_sorted_rows(totals)
    with pytest.raises(ValueError, match="only one version"):
        stream_table(spark, str(tmp_path), schema.TRANSACTIONS)
    with pytest.raises(ValueError, match="kept in versions"):
        queries.ledger_rebuild(spark, small_folder, str(tmp_path))


def test_ingestion_scans_ledger_twice_and_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        {"household_id": 9, "merchant": ""},
        {"household_id": None},
        {"transaction_id": 2, "household_id": 3},
        {"transaction_id": None},
        {"transaction_date": None},
        {"transaction_id": 6, "transaction_date": "2020-01-01"},
        {"transaction_id": 6},
    ]
    transactions, read_counter = with_read_counter(
        make_table_df(spark, schema.TRANSACTIONS, rows)
    )
    date_change = {"transaction_id": 6, "transaction_date": "2025-11-02"}
    result = ingest_changes(
        make_ledger(spark).with_transactions(transactions), [date_change], tmp_path
    )
    assert read_counter.value == 2 * len(rows)
    assert collect_sorted_rows(
        result.transactions(), "transaction_id", "household_id", "source"
    ) == [
        (None, 1, "ledger"),
        (1, 9, "ledger"),
        (2, None, "ledger"),
        (2, 3, "ledger"),
        (5, 1, "ledger"),
        (6, 1, "change"),
    ]
    assert not result.summary().inputFiles()
    for state in (result, read_ingestion_state(spark, str(tmp_path))):
        assert collect_sorted_rows(state.summary()) == [
            (6, date(2025, 10, 10), date(2025, 11, 2))
        ]


def test_empty_batch_on_empty_ledger_has_null_date_range(spark, tmp_path):
    assert collect_sorted_rows(
        ingest_changes(Ledger.of(spark), [], tmp_path).summary()
    ) == [(0, None, None)]


def test_large_month_partition_is_split_by_household_into_sorted_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ledger = make_ledger(
        spark, transactions=[{"household_id": n % 80} for n in range(800)]
    )
    ingest_changes(ledger, [], tmp_path)
    paths = tmp_path.glob("version-*/ledger_transactions.parquet/*/*.parquet")
    household_ids_per_file = [
        pq.read_table(path)["household_id"].to_pylist() for path in paths
    ]
    assert all(ids == sorted(ids) and len(ids) < 400 for ids in household_ids_per_file)
    assert sum(len(set(ids)) for ids in household_ids_per_file) == 80
