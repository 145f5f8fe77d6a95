"""Classify debits as recurring charges, using user-set flags as labels.

A series is all debits from one account to one merchant. Features cover the series' regularity in
amount and timing, how closely the debit matches its series, the description tokens, and the labels
of the other training debits in the same series and at the same merchant.
"""

import math
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    datediff,
    dayofmonth,
    dayofweek,
    exp,
    greatest,
    hypot,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sin,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.names import normalize_merchant_name
from hearthbook.functions.text import lower_case
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.models.logistic import fit_and_score
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint, columnar_checkpoint

NUM_TEXT_FEATURES = 256

_DAYS_PER_MONTH = 30.44


def recurring_prediction(ledger: Ledger, cutoff: date) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each debit that is unlabelled or on or after ``cutoff``.

    Training uses only labels from before ``cutoff``. ``is_recurring`` is passed through unchanged.
    """
    merchant_name = coalesce(normalize_merchant_name("merchant"), lit(""))
    debits = columnar_checkpoint(
        ledger.transactions.filter(is_debit()).select(
            "transaction_id",
            "household_id",
            "is_recurring",
            "transaction_date",
            when(col("transaction_date") < cutoff, col("is_recurring")).alias("label"),
            xxhash64(merchant_name).alias("payee"),
            xxhash64("household_id", "account_id", merchant_name).alias("series"),
            log1p(F.abs("amount")).alias("size"),
            array_except(_words("description"), _words("merchant")).alias("words"),
        )
    )
    enriched = lookup_join(
        debits, _compute_series_stats(debits), ["series"], spread_by="transaction_id"
    )
    features = _build_features()
    samples = enriched.withColumns(features).select(
        "transaction_id", "household_id", "is_recurring", "label", "words", *features
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="wording",
        numFeatures=NUM_TEXT_FEATURES,
        binary=True,
    )
    scored = fit_and_score(
        hashing_tf.transform(samples).drop("words"), [*features, "wording"], "score"
    )
    return scored.select("transaction_id", "household_id", "is_recurring", "score")


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        lower_case(coalesce(text_col, lit(""))), lit(r"\p{L}+"), 0
    )


def _day_of_month_angle() -> Column:
    """Encode the day of month cyclically as an angle, so that the 31st is adjacent to the 1st."""
    return dayofmonth("transaction_date") * (2 * math.pi / _DAYS_PER_MONTH)


def _compute_series_stats(debits: DataFrame) -> DataFrame:
    """Compute statistics for each series, including label counts per series and per merchant."""
    week_angle = dayofweek("transaction_date") * (2 * math.pi / 7)
    label = col("label")
    series_stats = checkpoint(
        debits.groupBy("series").agg(
            F.max("payee").alias("payee"),
            count("*").alias("debits"),
            datediff(F.max("transaction_date"), F.min("transaction_date")).alias(
                "days"
            ),
            avg("size").alias("usual_size"),
            stddev_pop("size").alias("size_spread"),
            avg(cos(_day_of_month_angle())).alias("month_x"),
            avg(sin(_day_of_month_angle())).alias("month_y"),
            hypot(avg(cos(week_angle)), avg(sin(week_angle))).alias("week_focus"),
            count_if(label).alias("series_yes"),
            count_if(~label).alias("series_no"),
        )
    )
    payee_stats = series_stats.groupBy("payee").agg(
        F.sum("series_yes").alias("payee_yes"), F.sum("series_no").alias("payee_no")
    )
    return lookup_join(series_stats, payee_stats, ["payee"], spread_by="series").drop(
        "payee"
    )


def _leave_one_out_log_odds(positive_count_col: str, negative_count_col: str) -> Column:
    """Return the group's smoothed log-odds of a positive label, excluding the debit's own label."""
    label = col("label")
    positives = col(positive_count_col) - zeroifnull(label.cast("int"))
    negatives = col(negative_count_col) - zeroifnull((~label).cast("int"))
    return log((positives + 0.5) / (negatives + 0.5))


def _build_features() -> dict[str, Column]:
    # A single debit is trivially regular, so weight the regularity features by series length.
    weight = 1 - 1 / col("debits")
    mean_interval = (col("days") + 1) / greatest(col("debits") - 1, lit(1))
    day_similarity = cos(_day_of_month_angle()) * col("month_x") + sin(
        _day_of_month_angle()
    ) * col("month_y")
    return {
        "series_odds": _leave_one_out_log_odds("series_yes", "series_no"),
        "payee_odds": _leave_one_out_log_odds("payee_yes", "payee_no"),
        "length": log("debits"),
        "steady_amount": weight * exp(-10 * col("size_spread")),
        "usual_amount": weight * exp(-10 * F.abs(col("size") - col("usual_size"))),
        "monthly_pace": weight * exp(-F.abs(log(mean_interval / _DAYS_PER_MONTH))),
        "usual_day_of_month": weight * day_similarity,
        "usual_weekday": weight * col("week_focus"),
    }
