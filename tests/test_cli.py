"""Tests for the CLI, run in-process against the test Spark session."""

import pytest

from hearthbook import Ledger, schema
from hearthbook.catalog import all_queries
from hearthbook.cli import main
from tests.builders import write_data_dir
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listed = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in listed] == sorted(all_queries())


def test_data_dir_can_be_queried_and_exported(tmp_path, capsys):
    categories = [{}, {"category_name": "Bread", "parent_category_id": 1}]
    tables = {
        schema.CATEGORIES: categories,
        schema.ACCOUNTS: [{}],
        schema.TRANSACTIONS: [{}],
    }
    data_dir = write_data_dir(
        tmp_path / "data", tables | {schema.GOALS: [{"target_amount": 5}]}
    )
    output_dir = f"{tmp_path}/out"
    as_of_args = ["--as-of", "2025-10-15"]
    common_args = ["--data", data_dir, "--output", output_dir, *as_of_args]
    assert main(["run", "month_kpis", *common_args, "--format", "csv"]) == 0
    assert list(tmp_path.glob("out/month_kpis/*.csv"))
    assert main(["export", *common_args, "--format", "json"]) == 0
    assert list(tmp_path.glob("out/goal_progress/*.json"))
    assert (
        main(
            ["sql", "--data", data_dir, "SELECT max(full_path) FROM category_hierarchy"]
        )
        == 0
    )
    assert "Food > Bread" in capsys.readouterr().out


def test_snapshot_includes_imported_lines(spark, small_folder, tmp_path, capsys):
    store = f"{tmp_path}/store"
    snapshot = f"{tmp_path}/snapshot"
    assert main(["import", "--data", small_folder, "--output", store]) == 0
    import_stdout = capsys.readouterr().out
    assert (
        main(
            ["snapshot", "--data", small_folder, "--store", store, "--output", snapshot]
        )
        == 0
    )
    count = Ledger.read(spark, snapshot).transactions.count()
    assert count > Ledger.read(spark, small_folder).transactions.count()
    assert str(count) in import_stdout


def test_missing_data_dir_is_reported_on_stderr(tmp_path, capsys):
    assert main(["run", "top_merchants", "--data", f"{tmp_path}/missing"]) == 1
    assert "Path does not exist" in capsys.readouterr().err


def test_export_returns_nonzero_exit_code_on_failure(tmp_path):
    assert (
        main(["export", "--data", f"{tmp_path}/missing", "--output", str(tmp_path)])
        == 1
    )


def test_run_filters_by_date_range(spark, small_folder, tmp_path):
    date_args = ["--start-date", "2024-02-10", "--end-date", "2024-03-05"]
    path_args = ["--data", small_folder, "--output", str(tmp_path)]
    assert main(["run", "enriched_transactions", *path_args, *date_args]) == 0
    expected_df = Ledger.read(spark, small_folder).transactions.filter(
        "transaction_date BETWEEN '2024-02-10' AND '2024-03-05' AND account_id + category_id > 0"
    )
    actual_df = spark.read.parquet(f"{tmp_path}/enriched_transactions")
    assert (
        collect_sorted_rows(actual_df, "transaction_id")
        == collect_sorted_rows(expected_df, "transaction_id")
        != []
    )


def test_limit_is_applied_if_supported_and_rejected_otherwise(
    spark, small_folder, tmp_path, capsys
):
    options = ["--data", small_folder, "--output", str(tmp_path), "--limit", "2"]
    assert (
        main(["run", "spending_change_drivers", *options, "--start-date", "2025-03-01"])
        == 0
    )
    drivers = spark.read.parquet(f"{tmp_path}/spending_change_drivers")
    assert set(collect_sorted_rows(drivers, "position")) == {(1,), (2,)}
    assert main(["run", "savings_rate", *options]) == 1
    assert "takes no --limit" in capsys.readouterr().err


def test_stored_transactions_are_fetched_by_id(tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path / "data", {schema.TRANSACTIONS: [{"merchant": "Corner Shop"}]}
    )
    assert (
        main(
            [
                "run",
                "transaction_lookup",
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/ids",
            ]
        )
        == 0
    )
    assert main(["fetch", "--store", f"{tmp_path}/ids", "1", "2"]) == 0
    assert "Corner Shop" in capsys.readouterr().out


def test_run_rejects_loaded_data_with_household_local_ids(
    small_folder, tmp_path, capsys
):
    assert main(["load", "--data", small_folder, "--output", str(tmp_path)]) == 0
    assert main(["run", "dashboard_transactions", "--data", str(tmp_path)]) == 1
    assert "onboard it first" in capsys.readouterr().err
