"""Tests for imports and merges under failures, replays and out-of-order input."""

import pytest
from pyspark.sql.functions import col, lit

from hearthbook import Ledger, schema
from hearthbook.catalog import get_reference_sql
from hearthbook.jobs import queries
from hearthbook.jobs.lookup import fetch_transactions, store_by_id
from hearthbook.jobs.statement_import import import_statement_lines
from hearthbook.jobs.transaction_store import IdConflictError, TransactionStore
from hearthbook.sources.ranges import MAX_FILE_ROWS_KEY
from hearthbook.sources.stored import StoredTable
from hearthbook.sources.tables import create_literal_df, read_table
from tests.builders import make_table_df, make_ledger, to_decimals
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.failures import stop_before_commit


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    seeded_store = TransactionStore(spark, str(tmp_path))
    seeded_store.seed(Ledger.read(spark, awkward_folder).transactions)
    return seeded_store


def test_merge_handles_failure_late_changes_and_replay(spark, awkward_folder, store):
    changes_df = read_table(spark, awkward_folder, schema.CHANGES)
    rows_before = collect_sorted_rows(store.read())
    with stop_before_commit("transactions"):
        store.merge(changes_df)
    assert collect_sorted_rows(store.read()) == rows_before

    for batch_df in (
        changes_df.filter("change_id > 1200"),
        changes_df,
        changes_df.filter("change_id <= 1200"),
    ):
        store.merge(batch_df)
    assert_matches_sql(
        store.read(), awkward_folder, get_reference_sql(queries.transaction_merge)
    )


@pytest.mark.parametrize(
    "stop", ["import_journal", "transactions", "import_quarantine"]
)
def test_import_recovers_from_failure_before_each_commit(
    spark, awkward_folder, store, stop
):
    ledger = Ledger.read(spark, awkward_folder)
    lines_df = read_table(spark, awkward_folder, schema.STATEMENT_LINES)
    with stop_before_commit(stop):
        import_statement_lines(lines_df.filter("line_id < 1e11"), ledger, store)
    result = import_statement_lines(lines_df, ledger, store)

    assert_matches_sql(
        result.outcome, awkward_folder, get_reference_sql(queries.transaction_import)
    )
    columns = ["transaction_id", "transaction_date", "amount"]
    accepted_rows = collect_sorted_rows(
        result.outcome.filter("reason IS NULL"), *columns
    )
    stored_rows = collect_sorted_rows(store.read(), *columns)
    assert_same_rows(
        stored_rows, collect_sorted_rows(ledger.transactions, *columns) + accepted_rows
    )
    assert result.summary.first()["transaction_count"] == len(stored_rows)
    rejected_df = lines_df.distinct().join(
        result.outcome.select("line_id", "reason").dropna(), "line_id"
    )
    assert collect_sorted_rows(result.quarantine) == collect_sorted_rows(rejected_df)


def test_import_casts_types_fills_defaults_and_is_idempotent(spark, tmp_path):
    lines_df = make_table_df(
        spark, schema.STATEMENT_LINES, [{"amount": " 2.675", "is_recurring": " T"}, {}]
    )
    empty_store = TransactionStore(spark, str(tmp_path))
    for _ in range(2):
        import_statement_lines(lines_df, make_ledger(spark), empty_store)
    stored_df = empty_store.read().filter("created_at = updated_at")
    assert collect_sorted_rows(
        stored_df, "transaction_id", "amount", "is_recurring", "tags"
    ) == [
        (1, *to_decimals("2.68"), True, None),
        (2, 10, None, None),
    ]


def test_merge_with_id_conflict_does_not_overwrite_imported_rows(
    spark, small_folder, tmp_path
):
    queries.transaction_import(spark, small_folder, str(tmp_path))
    store = TransactionStore(spark, str(tmp_path))
    rows_before = collect_sorted_rows(store.read())
    with pytest.raises(IdConflictError, match="Nothing was applied"):
        queries.transaction_merge(spark, small_folder, str(tmp_path))
    assert collect_sorted_rows(store.read()) == rows_before


def test_imported_row_can_only_be_updated_by_same_household(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    import_statement_lines(
        make_table_df(spark, schema.STATEMENT_LINES, [{}]), make_ledger(spark), store
    )
    store.merge(
        make_table_df(spark, schema.CHANGES, [{"transaction_id": 1, "amount": 7}])
    )
    other_household_change = {"change_id": 2, "transaction_id": 1, "household_id": 2}
    with pytest.raises(IdConflictError):
        store.merge(make_table_df(spark, schema.CHANGES, [other_household_change]))
    assert collect_sorted_rows(store.read(), "household_id", "amount") == [(1, 7)]


def test_lookup_prunes_files_by_id_range(spark, tmp_path, configure):
    def fetch_by_ids(ids):
        ids_df = create_literal_df(
            spark,
            [(transaction_id,) for transaction_id in ids],
            "transaction_id bigint",
        )
        return fetch_transactions(str(tmp_path), ids_df)

    configure({MAX_FILE_ROWS_KEY: "500"})
    with pytest.raises(ValueError, match="no transactions"):
        fetch_by_ids([1])
    ids = [-(2**63), *[n**5 for n in range(-2_499, 2_499)], 2**63 - 1]
    transactions_df = make_table_df(
        spark, schema.TRANSACTIONS, [{"transaction_id": n} for n in ids]
    )
    store_by_id(
        make_table_df(spark, schema.TRANSACTIONS, [{"transaction_id": 2}]),
        str(tmp_path),
    )
    with stop_before_commit("transactions_by_id"):
        store_by_id(transactions_df, str(tmp_path))
    store_by_id(transactions_df, str(tmp_path))

    small_lookup_df = fetch_by_ids([-(2**63), 1, 1, 2])
    large_lookup_df = fetch_by_ids(ids[-1_500:])
    assert collect_sorted_rows(small_lookup_df, "transaction_id", "found") == [
        (-(2**63), True),
        (1, True),
        (2, False),
    ]
    assert large_lookup_df.filter("found").count() == 1_500
    assert [
        len(df.inputFiles())
        for df in (small_lookup_df, large_lookup_df, fetch_by_ids([]))
    ] == [2, 3, 0]


def test_compaction_does_not_rewrite_unaffected_files(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("hearthbook.sources.stored.UPSERTS_PER_COMPACTION", 2)
    configure({MAX_FILE_ROWS_KEY: "10"})
    table = StoredTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(spark.range(50).withColumn("value", lit(0)), "first")
    original_files = set(table.read().inputFiles())
    for row_id in (3, 99, 4, 3):
        update_df = create_literal_df(spark, [(row_id, 1)], table.schema)
        table.upsert(update_df, f"batch-{len(table.labels())}", remove=col("id") == 4)
    assert collect_sorted_rows(table.read()) == [
        (n, int(n in (3, 99))) for n in [*range(50), 99] if n != 4
    ]
    assert len(original_files & set(table.read().inputFiles())) == 4
