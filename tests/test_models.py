"""Model tests: holdout accuracy, data leakage checks and synthetic scenarios."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from hearthbook import Ledger
from hearthbook.models.categorizer import category_prediction
from hearthbook.models.logistic import fit_and_score
from hearthbook.models.overspend import overspend_prediction
from hearthbook.models.recurrence import recurring_prediction
from hearthbook.models.resolution import merchant_resolution, with_resolved_merchants
from hearthbook.models.segments import household_segments
from hearthbook.models.unusual import unusual_behaviour_scores
from hearthbook.operators.subscriptions import detect_subscriptions
from tests.builders import AS_OF, make_ledger
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

CUTOFF_DATE = date(2025, 8, 1)
JULY_START = date(2025, 7, 1)

CATEGORY_SCORING_SQL = """
SELECT transaction_id, t.household_id, category_name AS actual_category
FROM ledger_transactions t LEFT JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND (transaction_date >= '2025-08-01' OR category_name IS NULL)
"""

MERCHANT_BASELINE_ACCURACY_SQL = """
WITH debits AS (
    SELECT merchant, category_name, transaction_date < '2025-08-01' AS is_training
    FROM ledger_transactions JOIN categories USING (category_id) WHERE transaction_type = 'debit'
),
usual AS (SELECT merchant, mode(category_name) AS guess FROM debits WHERE is_training GROUP BY ALL),
overall AS (SELECT mode(category_name) FROM debits WHERE is_training)
SELECT avg((category_name = coalesce(guess, (FROM overall)))::INTEGER)
FROM debits LEFT JOIN usual USING (merchant) WHERE NOT is_training
"""

RECURRENCE_SCORING_SQL = """
SELECT transaction_id, household_id, is_recurring FROM ledger_transactions
WHERE transaction_type = 'debit' AND (transaction_date >= '2025-08-01' OR is_recurring IS NULL)
"""

BUDGET_MONTHS_SQL = """
WITH cases AS (
    SELECT *, unnest(range(DATE '2025-07-01', DATE '2025-11-01', INTERVAL 1 MONTH)) AS month
    FROM budgets
    WHERE is_active AND budget_period = 'monthly' AND budget_amount > 0 AND category_id IS NOT NULL
),
spent AS (
    SELECT category_id, date_trunc('month', transaction_date) AS month, sum(amount) AS amount
    FROM ledger_transactions WHERE transaction_type = 'debit' GROUP BY ALL
)
SELECT budget_id, household_id, month::DATE AS month,
       if(month < '2025-10-01', coalesce(amount, 0) > budget_amount, NULL) AS exceeded
FROM cases LEFT JOIN spent USING (category_id, month) WHERE start_date <= last_day(month)
"""

SPENDING_BY_CATEGORY_SQL = """
SELECT t.household_id, category_name, sum(amount)::DOUBLE AS spent
FROM ledger_transactions t JOIN categories USING (category_id)
WHERE transaction_type = 'debit' AND amount > 0 GROUP BY ALL
"""


@pytest.fixture
def ledger(spark, medium_folder):
    return Ledger.read(spark, medium_folder)


@pytest.fixture
def awkward(spark, awkward_folder):
    return Ledger.read(spark, awkward_folder)


def overwrite_column_from_date(ledger, start_date, column, value):
    """Return the ledger with a transaction column set to `value` on and after `start_date`."""
    updated = when(col("transaction_date") >= start_date, value).otherwise(col(column))
    return ledger.with_transactions(ledger.transactions.withColumn(column, updated))


def assert_valid_probabilities(df, column):
    assert df.toPandas()[column].between(0, 1).all()


def test_category_prediction_beats_merchant_mode_baseline(ledger, medium_folder):
    labelled = (
        category_prediction(ledger, CUTOFF_DATE)
        .toPandas()
        .dropna(subset="actual_category")
    )
    accuracy = (labelled["predicted_category"] == labelled["actual_category"]).mean()
    assert accuracy > run_sql(medium_folder, MERCHANT_BASELINE_ACCURACY_SQL)[1][0][0]
    assert labelled["confidence"].mean() == pytest.approx(accuracy, abs=0.05)


def test_category_prediction_scores_non_training_debits_without_leakage(
    awkward, awkward_folder
):
    predictions = category_prediction(awkward, CUTOFF_DATE)
    assert_matches_sql(
        predictions.drop("predicted_category", "confidence"),
        awkward_folder,
        CATEGORY_SCORING_SQL,
    )
    assert_valid_probabilities(predictions, "confidence")
    relabelled = category_prediction(
        overwrite_column_from_date(awkward, CUTOFF_DATE, "category_id", 3), CUTOFF_DATE
    )
    assert collect_sorted_rows(
        relabelled.drop("actual_category")
    ) == collect_sorted_rows(predictions.drop("actual_category"))


def test_predictions_are_neutral_without_training_data(spark):
    ledger = make_ledger(spark, transactions=[{}])
    assert collect_sorted_rows(category_prediction(ledger, CUTOFF_DATE)) == [
        (1, 1, "Food", None, None)
    ]
    assert collect_sorted_rows(recurring_prediction(ledger, CUTOFF_DATE), "score") == [
        (0.5,)
    ]


def test_recurring_prediction_has_high_auc(ledger):
    labelled = recurring_prediction(ledger, CUTOFF_DATE).dropna().toPandas()
    ranks = labelled["score"].rank()[labelled["is_recurring"]]
    area_under_curve = (ranks.mean() - (len(ranks) + 1) / 2) / (
        len(labelled) - len(ranks)
    )
    assert area_under_curve > 0.95


def test_recurring_prediction_scores_non_training_debits_without_leakage(
    awkward, awkward_folder
):
    predictions = recurring_prediction(awkward, CUTOFF_DATE)
    assert_matches_sql(
        predictions.drop("score"), awkward_folder, RECURRENCE_SCORING_SQL
    )
    assert_valid_probabilities(predictions, "score")
    relabelled = recurring_prediction(
        overwrite_column_from_date(awkward, CUTOFF_DATE, "is_recurring", True),
        CUTOFF_DATE,
    )
    assert_same_rows(
        collect_sorted_rows(relabelled.drop("is_recurring")),
        collect_sorted_rows(predictions.drop("is_recurring")),
    )


def test_overspend_brier_score_beats_constant_baseline(ledger):
    labelled = overspend_prediction(ledger, AS_OF, JULY_START).dropna().toPandas()
    labels = labelled["exceeded"].astype(float)
    assert ((labelled["probability"] - labels) ** 2).mean() < 0.7 * labels.var(ddof=0)


def test_overspend_scores_all_budget_months_without_leakage_past_mid_month(
    awkward, awkward_folder
):
    predictions = overspend_prediction(awkward, AS_OF, JULY_START)
    assert_matches_sql(
        predictions.drop("probability"), awkward_folder, BUDGET_MONTHS_SQL
    )
    assert_valid_probabilities(predictions, "probability")

    def collect_through_august(df):
        return collect_sorted_rows(df.where("month <= '2025-08-01'").drop("exceeded"))

    inflated_ledger = overwrite_column_from_date(
        awkward, date(2025, 8, 16), "amount", 5000
    )
    rescored = overspend_prediction(inflated_ledger, AS_OF, JULY_START)
    assert_same_rows(
        collect_through_august(rescored), collect_through_august(predictions)
    )


@pytest.mark.parametrize("data", ["medium_folder", "awkward_folder"])
def test_segments_have_low_inertia_and_exact_centroid_distances(spark, request, data):
    folder = request.getfixturevalue(data)
    segments = (
        household_segments(Ledger.read(spark, folder))
        .toPandas()
        .set_index("household_id")
    )
    columns, rows = run_sql(folder, SPENDING_BY_CATEGORY_SQL)
    spent = pd.DataFrame(rows, columns=columns).pivot_table(
        "spent", "household_id", "category_name", fill_value=0
    )
    profiles = spent.div(spent.sum(axis=1), axis=0)
    residuals = profiles - profiles.groupby(segments["segment"]).transform("mean")

    segments = segments.sort_index()
    assert list(segments.index) == list(profiles.index)
    assert np.allclose(segments["total_spent"].astype(float), spent.sum(axis=1))
    assert np.allclose(
        segments["distance"], np.linalg.norm(residuals, axis=1), rtol=0, atol=1e-7
    )
    assert set(segments["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() < 0.45 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_segments_use_long_tail_categories(spark):
    # Households spend equally in 60 categories and differ only in one of five low-spend ones.
    categories = [{"category_name": f"Name {number}"} for number in range(65)]
    rows = [
        {"household_id": household, "category_id": category + 1}
        for household in range(60)
        for category in [*range(60), 60 + household % 5]
    ]
    segments = household_segments(
        make_ledger(spark, categories=categories, transactions=rows)
    ).collect()
    assert len({(row.household_id % 5, row.segment) for row in segments}) == 5
    assert {row.segment for row in segments} == set(range(5))
    assert max(row.distance for row in segments) < 1e-6


def test_merchant_resolution_merges_variants_without_false_matches(spark):
    # Fictional merchants: (raw name, household ID, visit count, expected resolved name).
    cases = [
        ("Harbour Bakery", 1, 9, "Harbour Bakery"),
        ("HARBOUR BAKERY #12", 2, 1, "Harbour Bakery"),
        ("PAY*HARBOUR BAK", 3, 1, "Harbour Bakery"),
        ("Harbour Bake", 1, 1, "Harbour Bakery"),
        ("Harbuor Bakery", 1, 1, "Harbour Bakery"),
        ("Harbour Books", 4, 3, "Harbour Books"),
        ("PAY*HARBOUR B", 4, 1, "Harbour Books"),
        ("Arbour Bakery", 5, 1, "Arbour Bakery"),
        ("Lantern Play", 6, 2, "Lantern Play"),
        ("Lantern Playhouse", 7, 9, "Lantern Playhouse"),
        ("Garage 21", 8, 9, "Garage 21"),
        ("Garage 27", 8, 1, "Garage 27"),
        ("", 1, 1, ""),
        ("CABCO *TRIP", 9, 9, "CABCO *TRIP"),
        ("RIDEA *TRIP", 10, 1, "RIDEA *TRIP"),
        ("FLIX*MONTHLY", 9, 9, "FLIX*MONTHLY"),
        ("TUNES*MONTHLY", 9, 1, "TUNES*MONTHLY"),
        ("TILLY*GARAGE 21", 11, 1, "Garage 21"),
        ("TILLY*HARBOUR BOOKS", 11, 1, "Harbour Books"),
        ("TILLY*LANTERN PLAYHOUSE", 11, 1, "Lantern Playhouse"),
        ("Nola", 12, 9, "Nola"),
        ("Nloa", 12, 1, "Nola"),
        ("Nora", 13, 1, "Nora"),
        ("QX", 14, 9, "QX"),
        ("QZ", 14, 1, "QZ"),
    ]
    rows = [
        {"merchant": raw_name, "household_id": household}
        for raw_name, household, visits, _ in cases
        for _ in range(visits)
    ]
    resolved = merchant_resolution(
        make_ledger(spark, transactions=[*rows, {"merchant": None}])
    )
    assert_same_rows(
        collect_sorted_rows(resolved, "merchant", "resolved_merchant"),
        [c[::3] for c in cases],
    )


def test_resolution_enables_subscription_detection_across_name_variants(spark):
    names = ["Quiet Radio", "PAY*QUIET RAD", "QUIET RADIO #7", "Quiet Radio", None]
    rows = [
        {"merchant": name, "transaction_date": date(2025, n, 5)}
        for n, name in enumerate(names, 1)
    ]
    resolved = with_resolved_merchants(make_ledger(spark, transactions=rows))
    assert resolved.transactions.count() == len(rows)
    subscriptions = detect_subscriptions(resolved)
    assert collect_sorted_rows(subscriptions, "merchant", "charge_count") == [
        ("Quiet Radio", 4)
    ]


def test_anomaly_score_accumulates_across_features(spark):
    rng, saturday = random.Random(4), date(2025, 1, 4)
    baseline = {"merchant": "Grocer", "transaction_date": saturday, "amount": 50}
    deviations = {
        "merchant": {"merchant": "Night Kiosk"},
        "account": {"account_id": 2},
        "timing": {"transaction_date": saturday + timedelta(days=3)},
        "amount": {"amount": 400},
    }
    combined_deviation = {
        "merchant": "Airport Shop",
        "account_id": 3,
        "transaction_date": saturday + timedelta(days=4),
        "amount": 400,
    }
    history = [
        {
            "transaction_date": saturday - timedelta(weeks=week),
            "amount": rng.randint(40, 60),
        }
        for week in range(100)
    ]
    rows = [
        baseline | change
        for change in [*deviations.values(), combined_deviation, *history]
    ]
    scores = unusual_behaviour_scores(
        make_ledger(spark, transactions=rows), threshold=4
    )
    flagged = collect_sorted_rows(
        scores.where("is_unusual"), "transaction_id", "main_reason", "score"
    )
    assert [row[:2] for row in flagged[:-1]] == list(enumerate(deviations, 1))
    assert flagged[-1][2] > 2 * max(row[2] for row in flagged[:-1])


def test_first_debit_in_category_is_scored_against_household_history(spark):
    saturday = date(2025, 1, 4)
    tuesday = date(2025, 1, 7)
    history = [
        {
            "merchant": "Grocer",
            "transaction_date": saturday - timedelta(weeks=n),
            "amount": amount,
        }
        for n, amount in enumerate([45, 48, 52, 55] * 25)
    ]
    outlier = {
        "category_id": 2,
        "merchant": "Gem Hall",
        "account_id": 2,
        "amount": 50_000,
    }
    inlier = {"category_id": 3, "merchant": "Barber", "amount": 30}
    first_debits = [row | {"transaction_date": tuesday} for row in (outlier, inlier)]
    scores = unusual_behaviour_scores(
        make_ledger(spark, transactions=first_debits + history)
    )
    assert collect_sorted_rows(scores.where("is_unusual"), "transaction_id") == [(1,)]


def test_injected_anomalies_rank_in_top_percentiles(ledger):
    # Inject anomalies into debits whose ID is a multiple of 500; about half get a new category.
    txn_id = col("transaction_id")
    is_injected = (col("transaction_type") == "debit") & (txn_id % 500 == 0)
    overrides = {
        "merchant": lit("Gem Hall"),
        "account_id": -txn_id,
        "amount": lit(9_000),
        "category_id": when(txn_id % 1_000 == 0, -txn_id).otherwise(col("category_id")),
    }
    columns = {
        name: when(is_injected, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    transactions = ledger.transactions.withColumns(columns)
    scores = unusual_behaviour_scores(ledger.with_transactions(transactions)).toPandas()
    ranks = scores["score"].rank(pct=True)[scores["merchant"] == "Gem Hall"]
    assert len(ranks) > 40
    assert ranks.median() > 0.99
    assert ranks.quantile(0.1) > 0.97


def test_every_transaction_gets_a_finite_score(awkward):
    scores = unusual_behaviour_scores(awkward).toPandas()
    assert (
        scores["transaction_id"].nunique()
        == len(scores)
        == awkward.transactions.count()
    )
    assert np.isfinite(scores["score"]).all()
    assert (scores["score"] >= 0).all()


def test_fit_and_score_works_after_observation_in_same_session(spark):
    df = spark.range(0, 12, 1, 1).selectExpr(
        "id", "CASE WHEN id < 10 THEN id > 4 END label"
    )
    df.observe(Observation(), count("*")).collect()
    scored = fit_and_score(df, ["id"], "score")
    assert collect_sorted_rows(scored.where("score > 0.5"), "id") == [(10,), (11,)]
