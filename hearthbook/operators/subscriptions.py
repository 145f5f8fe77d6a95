"""Monthly subscription detection based on charge patterns rather than user-set flags."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    datediff,
    forall,
    isnotnull,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hearthbook.functions.moments import is_stddev_within, aggregate_moments
from hearthbook.functions.money import percent, ratio
from hearthbook.ledger import Ledger
from hearthbook.operators.merchants import get_merchant_debits
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.nearest import join_nearest_amount
from hearthbook.schema import MONEY

# Detection thresholds: enough charges, about a month apart, for nearly the same amount.
MIN_CHARGES = 3
GAP_DAYS_RANGE = (27, 33)
MAX_DEVIATION_PCT = 5

_SERIES_KEY = ("household_id", "account_id", "merchant")


def detect_subscriptions(ledger: Ledger) -> DataFrame:
    """Return the merchants that charge an account roughly monthly for about the same amount."""
    return _find_subscriptions(ledger).drop("category_id")


def untracked_subscriptions(
    ledger: Ledger, as_of: date, tolerance_pct: int = 15
) -> DataFrame:
    """Return the subscriptions active at ``as_of`` that have no matching recurring template.

    A template matches if it is active, monthly, in the category of the latest categorized charge,
    and within ``tolerance_pct`` of the cost. Without one, the cost is missing from cash projections.
    """
    is_active = datediff(lit(as_of), "last_charge") <= max(GAP_DAYS_RANGE)
    active_df = checkpoint(_find_subscriptions(ledger).filter(is_active))
    costs_df = active_df.select(
        *_SERIES_KEY, "category_id", col("monthly_cost").alias("amount")
    )
    templates_df = ledger.recurring.filter(
        col("is_active") & (col("frequency") == "monthly")
    )
    template_amounts_df = (
        templates_df.select("category_id", "amount").dropna().distinct()
    )
    amount_diff = F.abs(col("offer.amount") - col("amount"))
    tracked_df = join_nearest_amount(
        costs_df, template_amounts_df, ["category_id"], "merchant"
    ).filter(amount_diff * 100 <= col("amount") * tolerance_pct)
    return active_df.join(tracked_df, list(_SERIES_KEY), "left_anti")


def subscription_price_changes(ledger: Ledger) -> DataFrame:
    """Return the dates on which a monthly charge changed from one stable price to another.

    A change requires four consecutive charges about a month apart: two at the old price and two
    at the new price.
    """
    date_window = Window.partitionBy(*_SERIES_KEY).orderBy("transaction_date")
    new_price = col("new_price")
    old_price = col("old_price")
    is_stable = col("steady")
    gap_days = datediff("transaction_date", lag("transaction_date").over(date_window))
    return (
        _get_charges(ledger)
        .groupBy(*_SERIES_KEY, "transaction_date")
        .agg(when(count("*") == 1, F.max("amount")).alias("new_price"))
        .withColumns(
            {
                "old_price": lag(new_price).over(date_window),
                "on_time": gap_days.between(*GAP_DAYS_RANGE),
            }
        )
        .withColumn("steady", col("on_time") & (new_price == old_price))
        .withColumn(
            "settled",
            lag(is_stable).over(date_window) & lead(is_stable).over(date_window),
        )
        .filter(col("settled") & col("on_time") & (new_price != old_price))
        .select(
            *_SERIES_KEY,
            col("transaction_date").alias("change_date"),
            old_price,
            new_price,
            percent(new_price - old_price, old_price).alias("change_pct"),
        )
    )


def _find_subscriptions(ledger: Ledger) -> DataFrame:
    """Find subscriptions, collecting only distinct dates so that arrays stay small for hot keys."""
    dated_category = when(
        isnotnull("category_id"), struct("transaction_date", "category_id")
    )
    dates = col("dates")
    charge_count = col("charge_count")
    gaps = transform(
        F.slice(dates, 2, size(dates)), lambda day, i: datediff(day, dates[i])
    )
    return (
        _get_charges(ledger)
        .groupBy(*_SERIES_KEY)
        .agg(
            count("*").alias("charge_count"),
            F.sum("amount").alias("charged"),
            aggregate_moments("amount").alias("stats"),
            sort_array(collect_set("transaction_date")).alias("dates"),
            F.max(dated_category)["category_id"].alias("category_id"),
        )
        .filter((charge_count >= MIN_CHARGES) & (charge_count == size(dates)))
        .filter(forall(gaps, lambda gap: gap.between(*GAP_DAYS_RANGE)))
        .filter(col("charged") > 0)
        .filter(is_stddev_within(col("stats"), MAX_DEVIATION_PCT))
        .select(
            *_SERIES_KEY,
            charge_count,
            array_min(dates).alias("first_charge"),
            array_max(dates).alias("last_charge"),
            ratio(col("charged"), charge_count).cast(MONEY).alias("monthly_cost"),
            "category_id",
        )
    )


def _get_charges(ledger: Ledger) -> DataFrame:
    return get_merchant_debits(ledger).filter(isnotnull("account_id"))
