"""Tests for file formats, output publishing, stored tables and JDBC configuration."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error

from hearthbook import Ledger, schema, session
from hearthbook.jobs.datasets import publish
from hearthbook.sources import stored
from hearthbook.sources.folders import BACKUP_DIR, STAGING_DIR, HadoopDirectory
from hearthbook.sources.jdbc import JDBC_CONF_PREFIX, get_configured_database
from hearthbook.sources.stored import StoredTable
from hearthbook.sources.tables import (
    FILE_FORMATS,
    create_literal_df,
    get_table_path,
    conform_to_schema,
    write_files,
)
from tests.builders import make_table_df
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_transactions_round_trip_in_every_file_format(
    spark, awkward_folder, tmp_path, file_format
):
    original_df = Ledger.read(spark, awkward_folder).transactions
    write_files(
        original_df,
        get_table_path(str(tmp_path), schema.TRANSACTIONS, file_format),
        file_format,
    )
    restored_df = Ledger.read(spark, str(tmp_path), file_format).transactions
    assert restored_df.dtypes == original_df.dtypes
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(original_df)


def test_csv_output_format(spark, tmp_path):
    rows = [
        {"budget_amount": 5},
        {"budget_amount": "0.1", "budget_period": "", "is_active": None},
    ]
    budgets_df = make_table_df(spark, schema.BUDGETS, rows).drop(
        "household_id", "category_id", "created_at"
    )
    write_files(budgets_df.coalesce(1), f"{tmp_path}/new/budgets", "csv")
    (csv_path,) = tmp_path.glob("new/budgets/*.csv")
    assert csv_path.read_text().splitlines() == [
        "budget_id,budget_period,budget_amount,start_date,end_date,is_active",
        "1,monthly,5.00,2025-01-01,,t",
        '2,"",0.10,2025-01-01,,',
    ]


def test_conform_to_schema_defaults_missing_columns_and_preserves_nulls(spark):
    input_schema = (
        "account_id int, household_id int, account_name string, is_active boolean"
    )
    accounts_df = create_literal_df(spark, [(1, 1, "Cash", None)], input_schema)
    conformed_df = conform_to_schema(accounts_df, schema.ACCOUNTS)
    assert collect_sorted_rows(
        conformed_df, "current_balance", "currency", "is_active"
    ) == [(0, "USD", None)]
    assert conformed_df.filter("created_at IS NULL").isEmpty()
    with pytest.raises(ValueError, match="account_name"):
        conform_to_schema(accounts_df.drop("account_name"), schema.ACCOUNTS)


def test_publish_backs_up_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(spark.range(1), str(tmp_path), "numbers")
    assert publish(spark.range(2), str(tmp_path), "numbers").count() == 2
    (backup_path,) = tmp_path.glob(f"{BACKUP_DIR}/*/numbers")
    assert spark.read.parquet(str(backup_path)).count() == 1
    assert (tmp_path / "notes.txt").exists()
    assert not list((tmp_path / STAGING_DIR).iterdir())


def test_publish_rolls_back_all_outputs_when_move_fails(spark, tmp_path, monkeypatch):
    def publish_files(text):
        with HadoopDirectory(spark, str(tmp_path)).publishing() as staging_dir:
            for name in "ab":
                Path(staging_dir, name).write_text(text)

    def fail_on_last_move(directory, source, target):
        if source.startswith(STAGING_DIR) and target == "b":
            raise OSError("no space left")
        original_move(directory, source, target)

    publish_files("old")
    original_move = HadoopDirectory._move
    monkeypatch.setattr(HadoopDirectory, "_move", fail_on_last_move)
    with pytest.raises(OSError, match="no space left"):
        publish_files("new")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["old", "old"]


def test_stored_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key int, value int", ["key"])

    def make_df(*rows):
        return create_literal_df(spark, rows, table.schema)

    assert table.read().isEmpty()
    table.replace(make_df((None, 0), (1, 1), (2, 2)), "first")
    snapshot_df = table.read()
    table.append(make_df((3, 3)), "second")
    table.append(make_df((3, 3)), "second")
    table.upsert(make_df((None, 5), (1, None), (4, 4)), "third", remove=isnull("value"))
    table.upsert(make_df((4, 40)), "fourth")
    with pytest.raises(PySparkException):
        table.upsert(
            make_df((2, 9)).repartition(2).withColumn("value", raise_error("lost")),
            "fifth",
        )

    assert table.labels() == ["first", "second", "third", "fourth"]
    assert collect_sorted_rows(table.read()) == [(None, 5), (2, 2), (3, 3), (4, 40)]
    assert collect_sorted_rows(
        table.read_matching(make_df((None, 0), (1, 0)).select("key"))
    ) == [(None, 5)]
    assert collect_sorted_rows(snapshot_df) == [(None, 0), (1, 1), (2, 2)]


def test_compaction_preserves_rows_and_commit_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "UPSERTS_PER_COMPACTION", 2)
    table = StoredTable(spark, f"{tmp_path}/table", "id bigint", ["id"])
    table.upsert(spark.range(3), "a")
    table.upsert(spark.range(2, 4), "b", remove=col("id") == 2)
    table.upsert(spark.range(3), "a")
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (3,)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    downstream_table = StoredTable(
        spark, f"{tmp_path}/follower", table.schema, table.key
    )
    assert table.labels_missing_from(downstream_table) == ["a", "b"]


def test_jdbc_settings_come_from_spark_conf_and_repr_hides_password(spark, configure):
    with pytest.raises(RuntimeError, match="jdbc.url"):
        get_configured_database(spark)
    # The URL and password are dummy test values.
    configure(
        {
            f"{JDBC_CONF_PREFIX}url": "jdbc:none:",
            f"{JDBC_CONF_PREFIX}password": "made-up",
        }
    )
    database = get_configured_database(spark)
    assert (database.url, database.properties) == (
        "jdbc:none:",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
    configure({f"{JDBC_CONF_PREFIX}connections": "64"})
    assert get_configured_database(spark) == replace(database, connections=64)


def test_temp_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert Path(session.make_temp_path(spark, "test")).parent == Path(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.ensure_checkpoint_dir(cluster_session)
