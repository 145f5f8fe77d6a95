"""Tests for report runs, dashboard exports and ledger rebuilds."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from hearthbook import Ledger, schema
from hearthbook.catalog import all_queries, get_reference_sql
from hearthbook.jobs import exports
from hearthbook.jobs.datasets import Dataset
from hearthbook.jobs.rebuild import rebuild_ledger
from hearthbook.operators.enrichment import enriched_transactions
from hearthbook.plans import sizes
from hearthbook.sources.csv import read_csv
from tests.builders import AS_OF, make_ledger
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def expected_control_totals(data_dir, dataset, query_name=None):
    reference_sql = get_reference_sql(all_queries()[query_name or dataset.name])
    totals_sql = f"SELECT count(*), coalesce(sum({dataset.control_column}), 0) FROM ({reference_sql})"
    return (dataset.name, *run_sql(data_dir, totals_sql)[1][0])


def assert_exports_match_sql(spark, output_dir, datasets, data_dir):
    for dataset in datasets:
        exported_df = spark.read.parquet(f"{output_dir}/{dataset.name}")
        assert_matches_sql(
            exported_df, data_dir, get_reference_sql(all_queries()[dataset.name])
        )


def test_failed_dataset_keeps_previous_output_and_does_not_block_others(
    spark, awkward_folder, tmp_path
):
    ledger = Ledger.read(spark, awkward_folder)
    datasets = exports.dashboard_datasets(ledger, AS_OF)
    manifest = exports.export_dashboard(ledger, AS_OF, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(
            manifest.filter("status = 'ok' AND error IS NULL"),
            "dataset",
            "row_count",
            "total",
        ),
        [expected_control_totals(awkward_folder, dataset) for dataset in datasets],
    )

    failing_column = raise_error("bad block").cast("string")
    broken_ledger = ledger.with_transactions(
        ledger.transactions.withColumn("description", failing_column)
    )
    manifest = exports.export_dashboard(broken_ledger, AS_OF, str(tmp_path))
    ((*failure, error),) = collect_sorted_rows(manifest.filter("status <> 'ok'"))
    assert failure == ["dashboard_transactions", "failed", None, None]
    assert "bad block" in error
    assert_exports_match_sql(spark, tmp_path, datasets, awkward_folder)


@pytest.mark.parametrize(
    "transactions",
    [
        [],
        [
            {},
            {"transaction_id": 1},
            {"category_id": None},
            {"amount": None, "household_id": 0},
        ],
    ],
    ids=["empty", "odd"],
)
def test_manifest_matches_output_files_without_reading_them(
    spark, tmp_path, transactions
):
    categories = [{"parent_category_id": 1}, {"category_id": 1, "category_type": None}]
    ledger = make_ledger(spark, transactions=transactions, categories=categories)
    manifest = exports.export_dashboard(ledger, AS_OF, str(tmp_path))
    assert not manifest.inputFiles()

    expected = []
    for dataset in exports.dashboard_datasets(ledger, AS_OF):
        values = pq.read_table(tmp_path / dataset.name)[dataset.control_column]
        expected.append(
            (dataset.name, "ok", len(values), sum(values.drop_null().to_pylist()))
        )
    assert_same_rows(collect_sorted_rows(manifest.drop("error")), expected)
    for path in tmp_path.glob("dashboard_transactions/*.parquet"):
        household_ids = pq.read_table(path)["household_id"].to_pylist()
        assert household_ids == sorted(household_ids)


def test_datasets_share_cached_table_row_count(
    spark, small_folder, tmp_path, configure
):
    configure({sizes.MAX_BROADCAST_ROWS_SETTING: "1"})
    budgets = Ledger.read(spark, small_folder).budgets

    def build():
        assert not sizes.is_broadcastable(budgets)
        return budgets

    sizes._count_source_rows.cache_clear()
    datasets = [Dataset(name, build, "budget_amount") for name in "abcd"]
    manifest = exports.export_datasets(spark, datasets, str(tmp_path), "parquet")
    assert collect_sorted_rows(manifest, "status") == [("ok",)] * 4
    assert sizes._count_source_rows.cache_info().misses == 1


def test_unwritable_target_falls_back_to_csv(spark, awkward_folder, tmp_path):
    ledger = Ledger.read(spark, awkward_folder)
    (tmp_path / "file").touch()
    unwritable_dir = f"{tmp_path}/file/dashboard"
    fallback_dir = f"{tmp_path}/new/csv"
    with pytest.raises(OSError):
        exports.export_dashboard(ledger, AS_OF, unwritable_dir)

    manifest = exports.export_dashboard(
        ledger, AS_OF, unwritable_dir, fallback=fallback_dir
    )
    query_names = [
        "dashboard_transactions",
        "budget_performance",
        "monthly_summary_pivot",
    ]
    expected = [
        expected_control_totals(awkward_folder, dataset, name)
        for dataset, name in zip(
            exports.core_datasets(ledger, AS_OF), query_names, strict=True
        )
    ]
    assert_same_rows(
        collect_sorted_rows(manifest, "dataset", "row_count", "total"), expected
    )
    assert manifest.inputFiles()
    original_df = enriched_transactions(ledger)
    restored_df = read_csv(spark, f"{fallback_dir}/transactions", original_df.schema)
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(original_df)


def test_rebuild_overwrites_partial_output_and_partitions_by_month(
    spark, awkward_folder, tmp_path
):
    transactions_dir = tmp_path / "ledger_transactions.parquet"
    transactions_dir.mkdir()
    (transactions_dir / "part-0.parquet").write_text("cut off")
    rebuild_ledger(spark, awkward_folder, str(tmp_path))

    source = Ledger.read(spark, awkward_folder)
    for table in schema.LEDGER_TABLES:
        assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
            source.table(table)
        )
    assert spark.sql("SELECT max(level) FROM category_hierarchy").first()[0] == 39

    for file in transactions_dir.glob("*/*.parquet"):
        if file.parent.name != "transaction_month=2025-10-01":
            file.write_text("must not be read")
    october_df = Ledger.read(spark, str(tmp_path)).transactions_in_month(AS_OF)
    assert collect_sorted_rows(october_df) == collect_sorted_rows(
        source.transactions_in_month(AS_OF)
    )
