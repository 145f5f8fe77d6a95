"""Physical plan checks that ensure the library scales to large, skewed data."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    when,
)

from hearthbook import Ledger
from hearthbook.jobs.intake import Intake
from hearthbook.models.unusual import unusual_behaviour_scores
from hearthbook.operators import queries
from hearthbook.operators.cashflow import monthly_summary_pivot
from hearthbook.operators.enrichment import enriched_transactions
from hearthbook.operators.recurring import recurring_reconciliation
from hearthbook.operators.spending import category_spending
from hearthbook.plans import skew
from hearthbook.plans.joins import semi_join, lookup_join
from hearthbook.plans.lineage import checkpoint, columnar_checkpoint
from hearthbook.plans.ranking import top_per_group
from hearthbook.plans.running import Span, running_count, with_running_aggregates
from hearthbook.plans.sieve import split_by_bloom_filter
from hearthbook.plans.sizes import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_BROADCAST_ROWS_SETTING,
    is_broadcastable,
)
from hearthbook.plans.skew import MAX_GROUP_ROWS_SETTING, find_hot_keys
from hearthbook.sources.tables import create_literal_df
from tests.builders import AS_OF, make_ledger
from tests.compare import assert_same_rows, collect_sorted_rows

NUM_ROWS = 30_000


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(df: DataFrame, column_pattern: str = "") -> int:
    """Count the shuffles with an input column matching the regex ``column_pattern``."""
    return len(
        re.findall(rf"\) Exchange\nInput .*{column_pattern}", get_query_plan(df))
    )


def make_skewed_ledger(spark) -> Ledger:
    """Build two households with 150 and 30 transactions, including nulls and unknown IDs."""
    transactions = [
        {
            "household_id": 1 if n < 150 else 2,
            "category_id": (1, 1, 2, 9, None)[n % 5],
            "account_id": (1, 1, 2, None)[n % 4],
            "merchant": ("Cafe", "CAFE", "Cafe", "Deli", "Inn", "", None)[n % 7],
            "transaction_type": "debit" if n % 11 else None,
            "transaction_date": f"2025-0{1 + n % 3}-{10 + n % 19}",
            "amount": n * n % 97 - 9,
        }
        for n in range(180)
    ]
    categories = [
        {},
        {"category_name": "Pay", "category_type": "income", "parent_category_id": 1},
    ]
    accounts = [{}, {"is_active": False}]
    return make_ledger(
        spark, transactions=transactions, categories=categories, accounts=accounts
    )


def largest_task_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows in the largest final-stage task when computing ``column``."""
    partition_ids = df.select(spark_partition_id().alias("task"), column).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def skewed(spark, crowded, configure) -> DataFrame:
    """Return skewed rows: a third have key 0, a sixth a null key, and the rest unique keys."""
    configure({MAX_GROUP_ROWS_SETTING: "200"})
    key = when(col("id") < NUM_ROWS / 3, 0).when(col("id") >= NUM_ROWS / 2, col("id"))
    return spark.range(NUM_ROWS).withColumn("key", key)


def test_find_hot_keys_estimates_row_counts(skewed):
    row_counts = list(find_hot_keys(skewed.select("key")).values())
    assert row_counts == pytest.approx([NUM_ROWS / 3, NUM_ROWS / 6], rel=0.1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_to_aggregate_salts_hot_keys_and_matches_plain_join(skewed, how):
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, counts_df, ["key"], how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(counts_df, "key", how)
    )
    assert largest_task_share(joined_df, joined_df.columns[-1]) < 0.3


def test_salted_join_matches_int_and_bigint_keys(skewed):
    int_keys_df = skewed.select(col("key").cast("int")).distinct()
    assert (
        lookup_join(skewed, int_keys_df, ["key"], spread_by="id").count()
        == NUM_ROWS * 5 / 6
    )


def test_running_count_distributes_hot_key_across_tasks(skewed):
    aggregates = {"number": running_count(Span.THROUGH)}
    numbered_df = with_running_aggregates(skewed.dropna(), ["key"], ["id"], aggregates)
    assert largest_task_share(numbered_df, "number") < 0.3


def test_is_broadcastable_uses_source_sizes_not_plan_estimates(
    spark, small_folder, configure
):
    configure({MAX_BROADCAST_BYTES_SETTING: "50000"})
    ledger = Ledger.read(spark, small_folder)
    assert is_broadcastable(ledger.categories.join(ledger.budgets, "category_id"))
    assert not is_broadcastable(ledger.transactions.select("amount").limit(1))
    assert is_broadcastable(
        checkpoint(ledger.transactions.groupBy("transaction_type").count())
    )
    copies = explode(sequence(lit(1), lit(500)))
    assert not is_broadcastable(checkpoint(ledger.categories.select("*", copies)))


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize(
    "query",
    [
        queries.budget_history,
        queries.cash_flow_projection,
        queries.dashboard_transactions,
        queries.debt_payoff_plan,
        queries.duplicate_charges,
        queries.household_overview,
        queries.merchant_name_groups,
        queries.monthly_spending_trend,
        queries.recommendations,
        queries.transfer_matching,
        queries.zscore_anomalies,
    ],
    ids=lambda query: query.__name__,
)
def test_large_table_plans_avoid_unscalable_operators(spark, small_folder, query):
    forbidden_operators = "Broadcast|Cartesian|SinglePartition|Python|InPandas"
    assert not re.search(
        forbidden_operators, get_query_plan(query(spark, small_folder))
    )


def test_semi_join_pushes_small_key_set_down_to_scan(spark, small_folder, configure):
    configure({MAX_BROADCAST_BYTES_SETTING: "50000"})
    transactions_df = Ledger.read(spark, small_folder).transactions
    matched_df = semi_join(
        transactions_df,
        create_literal_df(spark, [(4,), (5,), (None,)], "category_id bigint"),
    )
    assert "Or(IsNull(category_id),In(category_id" in get_query_plan(matched_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        transactions_df.where("coalesce(category_id, 4) IN (4, 5)")
    )


def test_budget_variance_pushes_down_filters_and_prunes_columns(spark, small_folder):
    plan = get_query_plan(queries.budget_variance(spark, small_folder))
    assert "GreaterThanOrEqual(transaction_date,2025-10-01)" in plan
    assert "LessThanOrEqual(transaction_date,2025-10-31)" in plan
    assert "EqualTo(transaction_type,debit)" in plan
    assert "merchant" not in plan


@pytest.mark.parametrize(
    "query", [queries.top_expenses, queries.top_merchants, queries.zscore_anomalies]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_folder, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, small_folder))
    )


def test_table_over_row_limit_is_not_broadcastable(spark, tmp_path, configure):
    spark.range(50_000).select(lit(1).alias("same")).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert is_broadcastable(df)
    configure({MAX_BROADCAST_ROWS_SETTING: "500"})
    assert not is_broadcastable(df)


def test_hot_keys_are_cached_per_table_and_key(spark, skewed):
    assert find_hot_keys(skewed.select("key")) is find_hot_keys(skewed.select("key"))
    assert find_hot_keys(skewed.where("key > 0").select("key")) == {}


def test_hot_key_limit_keeps_keys_larger_than_average_partition(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert len(find_hot_keys(skewed.select("key"))) == 2


def test_top_per_group_applies_large_limit_per_task_first(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 1_500)
    assert "_task" in get_query_plan(top_df)
    assert collect_sorted_rows(top_df.where("key = 0"), "id", "position") == [
        (n, n + 1) for n in range(1_500)
    ]
    assert top_df.where("key IS NULL").count() == 1_500


@pytest.mark.usefixtures("crowded")
def test_enrichment_shuffles_wide_rows_once_for_both_lookups(spark, small_folder):
    plan = get_query_plan(queries.enriched_transactions(spark, small_folder))
    assert len(re.findall(r"\) Exchange\nInput .*description", plan)) == 1


def test_due_dates_exploded_from_small_template_table_are_not_broadcast(
    spark, configure
):
    configure({MAX_BROADCAST_BYTES_SETTING: "1000"})
    daily_template = {
        "description": "Paper",
        "frequency": "daily",
        "next_occurrence": AS_OF,
    }
    payments = [{"amount": amount} for amount in range(500)]
    ledger = make_ledger(spark, recurring=[daily_template], transactions=payments)
    assert is_broadcastable(ledger.recurring)
    with patch(
        "hearthbook.plans.nearest.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        result_df = recurring_reconciliation(ledger, AS_OF)
    assert "Broadcast" not in get_query_plan(checkpoint_spy.call_args.args[0])
    assert collect_sorted_rows(result_df.groupBy("status").count()) == [
        ("missed", 290),
        ("paid", 7),
    ]


def test_behaviour_scores_shuffle_once_and_match_with_skew_handling(spark, configure):
    ledger = make_skewed_ledger(spark)
    scores_df = unusual_behaviour_scores(ledger)
    assert count_shuffles(scores_df) == 1
    expected = collect_sorted_rows(scores_df)
    configure({MAX_GROUP_ROWS_SETTING: "50", MAX_BROADCAST_BYTES_SETTING: "-1"})
    assert_same_rows(collect_sorted_rows(unusual_behaviour_scores(ledger)), expected)


@pytest.mark.parametrize("operator", [monthly_summary_pivot, category_spending])
def test_monthly_totals_shuffle_amounts_once(spark, configure, operator):
    ledger = make_skewed_ledger(spark)
    expected = collect_sorted_rows(operator(ledger))
    configure({MAX_BROADCAST_BYTES_SETTING: "-1"})
    assert count_shuffles(operator(ledger), "(?:amount|sum)") == 1
    assert collect_sorted_rows(operator(ledger)) == expected
    configure({MAX_GROUP_ROWS_SETTING: "50"})
    assert collect_sorted_rows(operator(ledger)) == expected


def test_enrichment_sorts_wide_rows_by_text_columns_before_shuffle(spark, configure):
    ledger = make_skewed_ledger(spark)
    expected = collect_sorted_rows(enriched_transactions(ledger))
    configure({MAX_BROADCAST_BYTES_SETTING: "-1", MAX_GROUP_ROWS_SETTING: "20"})
    enriched_df = enriched_transactions(ledger)
    assert re.search(
        r"\) Sort\nInput .*\nArguments: \[merchant.*description",
        get_query_plan(enriched_df),
    )
    assert collect_sorted_rows(enriched_df) == expected


@pytest.mark.parametrize("max_bytes", ["-1", "8", "800", "800000"])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, configure, max_bytes
):
    configure({MAX_BROADCAST_BYTES_SETTING: max_bytes})
    df = spark.range(-500, 500).withColumn("key", nullif(col("id") % 400, lit(7)))
    key_predicate = "coalesce(key, 0) % 10 = 0"
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.where(key_predicate).select(col("key").cast("int"))
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.where(key_predicate).isEmpty()


def test_unchanged_transactions_skip_origin_join(spark, configure):
    configure({MAX_BROADCAST_BYTES_SETTING: "800"})
    transactions_df = spark.range(3_000).toDF("transaction_id")
    origins_df = transactions_df.where(
        "transaction_id % 20 = 0 OR transaction_id >= 2900"
    ).selectExpr(
        "*",
        "'feed' source",
        "-transaction_id source_id",
        "transaction_id > 2900 is_issued",
    )
    state = Intake(
        Ledger.of(spark).with_transactions(transactions_df),
        origins_df,
        None,
        None,
        None,
    )
    with patch("hearthbook.jobs.intake.lookup_join", wraps=lookup_join) as join_spy:
        result_df = state.transactions()
    assert join_spy.call_args.args[0].count() < 400
    assert collect_sorted_rows(result_df) == [
        (n, "feed", -n) if n % 20 == 0 or n >= 2900 else (n, "ledger", None)
        for n in range(3_000)
    ]


@pytest.mark.parametrize(("max_bytes", "scans"), [("800", 2), ("800000", 1)])
def test_transactions_with_issued_ids_need_no_extra_scan(
    spark, configure, max_bytes, scans
):
    configure({MAX_BROADCAST_BYTES_SETTING: max_bytes})
    ids = [(None,), (1,), (2,), (2,), (950,), (950,), (951,)]
    transactions_df = columnar_checkpoint(
        create_literal_df(spark, ids, "transaction_id bigint")
    )
    origins_df = spark.range(0, 1_000, 2).selectExpr(
        "id transaction_id", "'feed' source", "-id source_id", "id > 900 is_issued"
    )
    state = Intake(
        Ledger.of(spark).with_transactions(transactions_df),
        origins_df,
        None,
        None,
        None,
    )
    result_df = state.transactions()
    assert get_query_plan(result_df).count(") Scan parquet") == scans
    expected = [(1, None), (2, -2), (2, -2), (950, -950), (950, -950), (951, None)]
    assert collect_sorted_rows(result_df, "transaction_id", "source_id") == expected
