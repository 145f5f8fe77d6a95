"""Anomaly scoring of transactions against each household's transaction history.

Transactions are profiled at two levels: ``habit`` (household, transaction type and category) and
``routine`` (household and transaction type). Each profile covers merchant, account, timing and
amount. Each of these four components yields a surprise score: approximately the negative log
likelihood ratio of the transaction to a typical one in its group. The scores are additive, so
several mild anomalies can outweigh one large amount.

All comparisons are leave-one-out: a transaction is excluded from its own baseline. When the habit
group has few other rows, the score backs off to the routine level.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    dayofmonth,
    get,
    greatest,
    lit,
    log,
    log1p,
    signum,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.dates import day_of_week
from hearthbook.functions.names import normalize_merchant_name
from hearthbook.ledger import Ledger
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint, columnar_checkpoint
from hearthbook.plans.skew import find_hot_keys, key_hash, repartition_by_key

SCORE_COMPONENTS = ("merchant", "account", "timing", "amount")

# A score of 8 means about 3,000 times less likely than a typical transaction in the habit group.
DEFAULT_THRESHOLD = 8.0

# Penalty added to the account surprise when the account is marked inactive.
INACTIVE_ACCOUNT_SURPRISE = 1.0

# Number of other rows in a habit group at which the habit and routine levels have equal weight.
_HABIT_SMOOTHING_ROWS = 4

# Routine-level weights. Merchant and timing are discounted because a new category is expected to
# have different merchants and dates.
_ROUTINE_WEIGHTS = {"merchant": 0.5, "account": 1.0, "timing": 0.5, "amount": 1.0}

# Prior standard deviation of log amounts at each level, and the prior's weight as a pseudo-count.
_PRIOR_SPREADS = {"habit": 0.5, "routine": 1.5}
_PRIOR_ROWS = 4

_LEVEL_KEYS = {
    "habit": ("household_id", "category_id", "transaction_type"),
    "routine": ("household_id", "transaction_type"),
}
_CATEGORICAL_FEATURES = ("payee", "source")

_DAYS_PER_WEEK = 7
_DAY_OF_MONTH_BUCKETS = 6


def unusual_behaviour_scores(
    ledger: Ledger, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return every transaction with its four surprise components and their sum, ``score``.

    When ``score >= threshold``, ``is_unusual`` is true and ``main_reason`` names the largest
    component.
    """
    transactions = ledger.transactions
    hot_keys = find_hot_keys(transactions.select(*_LEVEL_KEYS["routine"]))
    if not hot_keys:
        return _score_transactions(
            _add_stats_with_windows(transactions, ledger), threshold
        )
    is_hot_key = key_hash(*_LEVEL_KEYS["routine"]).isin(list(hot_keys))
    regular_df = _add_stats_with_windows(transactions.filter(~is_hot_key), ledger)
    skewed_df = _add_stats_with_joins(transactions.filter(is_hot_key), ledger)
    return _score_transactions(regular_df, threshold).unionByName(
        _score_transactions(skewed_df, threshold)
    )


def _add_stats_with_windows(transactions: DataFrame, ledger: Ledger) -> DataFrame:
    """Add category and account names, plus habit and routine statistics, using window functions.

    Each routine group must fit in one task. Rows are partitioned by the routine key first, so the
    statistics need no further shuffle.
    """
    df = lookup_join(
        transactions,
        _select_category_names(ledger),
        ["category_id"],
        "left",
        spread_by="transaction_id",
        cluster_by=["category_id", "account_id", "merchant"],
    )
    accounts = _select_account_names(ledger)
    df = lookup_join(
        df,
        accounts,
        ["account_id"],
        "left",
        spread_by="transaction_id",
        census=transactions,
    )
    df = repartition_by_key(df, *_LEVEL_KEYS["routine"]).withColumns(_build_features())

    # Put category_id last in the key and the habit window first so both levels share one sort.
    def build_windows(*features: str) -> dict[str, WindowSpec]:
        partition_cols = [*_LEVEL_KEYS["routine"], *features]
        return {
            "habit": Window.partitionBy(*partition_cols, "category_id"),
            "routine": Window.partitionBy(*partition_cols),
        }

    for feature in _CATEGORICAL_FEATURES:
        for level, window in build_windows(feature).items():
            df = df.withColumn(f"{level}_{feature}_count", F.count("*").over(window))
    for level, window in build_windows().items():
        # A value with count n appears on n rows, so summing the counts gives the sum of squares.
        square_sums = {
            f"{level}_{c}_squares": F.sum(f"{level}_{c}_count")
            for c in _CATEGORICAL_FEATURES
        }
        stats = _timing_and_amount_stats(level, window)
        df = df.withColumns(
            stats | {name: s.over(window) for name, s in square_sums.items()}
        )
    return df


def _add_stats_with_joins(transactions: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the same names and statistics as ``_add_stats_with_windows``, using joins.

    Handles routine groups of any size, at the cost of shuffling the counts to join them back.
    """
    features_df = columnar_checkpoint(
        transactions.select(
            "transaction_id",
            "household_id",
            "transaction_date",
            "merchant",
            "amount",
            "account_id",
            "category_id",
            *[xxhash64(*key).alias(level) for level, key in _LEVEL_KEYS.items()],
        ).withColumns(_build_features())
    )
    payee_stats = _with_value_counts(
        features_df.groupBy("routine", "habit", "payee").count(), "payee"
    )
    enriched_df = features_df
    for lookup_df, feature in (
        (payee_stats, "payee"),
        (_build_account_stats_lookup(features_df, ledger), "source"),
    ):
        enriched_df = lookup_join(
            enriched_df,
            lookup_df,
            ["routine", "habit", feature],
            spread_by="transaction_id",
            census=features_df,
        )
    return enriched_df


def _score_transactions(enriched_df: DataFrame, threshold: float) -> DataFrame:
    inactive_penalty = when(~col("is_active"), INACTIVE_ACCOUNT_SURPRISE).otherwise(0.0)
    other_row_count = col("habit_rows") - 1
    habit_weight = other_row_count / (other_row_count + _HABIT_SMOOTHING_ROWS)
    habit_surprises = _component_surprises("habit")
    routine_surprises = _component_surprises("routine")
    surprises = {
        f"{component}_surprise": habit_weight * habit_surprises[component]
        + (1 - habit_weight)
        * _ROUTINE_WEIGHTS[component]
        * routine_surprises[component]
        for component in SCORE_COMPONENTS
    }
    surprises["account_surprise"] += inactive_penalty
    top_component = greatest(
        *[
            struct(col(f"{c}_surprise").alias("size"), lit(c).alias("aspect"))
            for c in SCORE_COMPONENTS
        ]
    )
    score = sum(map(col, surprises))
    return enriched_df.withColumns(surprises).select(
        "transaction_id",
        "household_id",
        "transaction_date",
        "merchant",
        "category_name",
        "account_name",
        "amount",
        *surprises,
        score.alias("score"),
        (score >= threshold).alias("is_unusual"),
        when(score >= threshold, top_component["aspect"]).alias("main_reason"),
    )


def _select_category_names(ledger: Ledger) -> DataFrame:
    return ledger.categories.select("category_id", "category_name")


def _select_account_names(ledger: Ledger) -> DataFrame:
    return ledger.accounts.select("account_id", "account_name", "is_active")


def _build_features() -> dict[str, Column]:
    return {
        "payee": xxhash64(normalize_merchant_name("merchant")),
        "source": xxhash64("account_id"),
        "size": signum("amount") * log1p(F.abs("amount")),
    }


def _weekday() -> Column:
    return day_of_week("transaction_date")


def _day_of_month_bucket() -> Column:
    return ((dayofmonth("transaction_date") - 1) * _DAY_OF_MONTH_BUCKETS / 31).cast(
        "int"
    )


def _timing_and_amount_stats(
    level: str, window: WindowSpec | None = None
) -> dict[str, Column]:
    """Build the timing and amount aggregates for ``level``, applied over ``window`` if given."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    def build_histogram(bucket: Column, num_buckets: int) -> Column:
        return array(
            [apply_window(count_if(bucket == index)) for index in range(num_buckets)]
        )

    return {
        f"{level}_rows": apply_window(F.count("*")),
        f"{level}_mean_size": apply_window(avg("size")),
        f"{level}_size_variance": apply_window(var_pop("size")),
        f"{level}_weekdays": build_histogram(_weekday(), _DAYS_PER_WEEK),
        f"{level}_month_parts": build_histogram(
            _day_of_month_bucket(), _DAY_OF_MONTH_BUCKETS
        ),
    }


def _aggregate_level_stats(features_df: DataFrame, level: str) -> DataFrame:
    """Aggregate timing and amount statistics for each group at ``level``."""
    stats = _timing_and_amount_stats(level)
    return features_df.groupBy(level).agg(
        *[stat.alias(name) for name, stat in stats.items()]
    )


def _with_value_counts(counts_df: DataFrame, feature: str) -> DataFrame:
    """Add the count of each ``feature`` value and the sum of squared counts, at both levels."""
    enriched_df = counts_df = checkpoint(counts_df)
    for level in _PRIOR_SPREADS:
        count_col = f"{level}_{feature}_count"
        value_counts = counts_df.groupBy(level, feature).agg(
            F.sum("count").alias(count_col)
        )
        sum_of_squares = F.sum(F.pow(count_col, 2)).alias(f"{level}_{feature}_squares")
        squares_df = value_counts.groupBy(level).agg(sum_of_squares)
        level_stats = lookup_join(
            value_counts, squares_df, [level], spread_by=feature, census=counts_df
        )
        enriched_df = lookup_join(
            enriched_df,
            level_stats,
            [level, feature],
            spread_by="habit",
            census=counts_df,
        )
    return checkpoint(enriched_df.drop("count"))


def _build_account_stats_lookup(features_df: DataFrame, ledger: Ledger) -> DataFrame:
    """Build a lookup of statistics and names per habit and account, so one join adds them all."""
    account_counts = features_df.groupBy("routine", "habit", "source").agg(
        F.count("*").alias("count"),
        F.max("category_id").alias("category_id"),
        F.max("account_id").alias("account_id"),
    )
    enriched_df = account_stats = _with_value_counts(account_counts, "source")
    for lookup_df, join_key, spread_by in (
        (_aggregate_level_stats(features_df, "habit"), "habit", "source"),
        (_aggregate_level_stats(features_df, "routine"), "routine", "habit"),
        (_select_category_names(ledger), "category_id", "habit"),
        (_select_account_names(ledger), "account_id", "habit"),
    ):
        enriched_df = lookup_join(
            enriched_df,
            lookup_df,
            [join_key],
            "left",
            spread_by=spread_by,
            census=account_stats,
        )
    return enriched_df.drop("category_id", "account_id")


def _component_surprises(level: str) -> dict[str, Column]:
    """Return the leave-one-out surprise for each score component at ``level``."""
    row_count = col(f"{level}_rows")

    def feature_rarity(feature: str) -> Column:
        return _relative_rarity(
            col(f"{level}_{feature}_count"),
            col(f"{level}_{feature}_squares"),
            row_count,
        )

    def bucket_rarity(histogram_col: str, bucket: Column) -> Column:
        sum_of_squares = F.aggregate(
            histogram_col, lit(0.0), lambda acc, count: acc + F.pow(count, 2)
        )
        return _relative_rarity(get(histogram_col, bucket), sum_of_squares, row_count)

    return {
        "merchant": feature_rarity("payee"),
        "account": feature_rarity("source"),
        "timing": greatest(
            bucket_rarity(f"{level}_weekdays", _weekday()),
            bucket_rarity(f"{level}_month_parts", _day_of_month_bucket()),
        ),
        "amount": _amount_surprise(level),
    }


def _relative_rarity(
    count: Column, sum_of_squares: Column, row_count: Column
) -> Column:
    """Return the log ratio of the other rows' mean value count to ``count``, floored at 0.

    Because rarity is relative, a new merchant is not anomalous for a household that never uses the
    same merchant twice.
    """
    expected_count = try_divide(sum_of_squares - 2 * count + 1, row_count - 1)
    return greatest(log(expected_count / count), lit(0.0))


def _amount_surprise(level: str) -> Column:
    """Return the surprise under a Student's t-distribution fitted to the other log amounts."""
    row_count = col(f"{level}_rows")
    deviation = col("size") - col(f"{level}_mean_size")
    leave_one_out_deviation = zeroifnull(
        try_divide(deviation * row_count, row_count - 1)
    )
    sum_of_squares = (
        col(f"{level}_size_variance") * row_count - deviation * leave_one_out_deviation
    )
    prior_sum_of_squares = _PRIOR_ROWS * _PRIOR_SPREADS[level] ** 2
    variance = (greatest(sum_of_squares, lit(0.0)) + prior_sum_of_squares) / (
        row_count - 1 + _PRIOR_ROWS
    )
    return (
        (_PRIOR_ROWS + 1)
        / 2
        * log1p(F.pow(leave_one_out_deviation, 2) / (variance * _PRIOR_ROWS))
    )
