"""Debt amortization under minimum payments.

Interest is rounded to cents every month, so the balance has no closed form. It is computed
iteratively in integer cents, using array expressions within each debt's row.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    least,
    lit,
    posexplode,
    when,
)

from hearthbook.functions.dates import MONTHS_PER_YEAR, day_in_month, month_start
from hearthbook.functions.money import from_cents, to_cents, integer_divide
from hearthbook.ledger import Ledger
from hearthbook.plans.skew import repartition_by_key
from hearthbook.schema import RATE

DEFAULT_MAX_MONTHS = 600

_RATE_UNITS = 10**RATE.scale
_MONTHLY_RATE_UNITS = _RATE_UNITS * MONTHS_PER_YEAR


def get_open_debts(ledger: Ledger) -> DataFrame:
    """Return active debts with a positive balance.

    ``balance`` and ``minimum`` are in cents, and ``rate`` is in basis points.
    """
    return ledger.debts.filter(col("is_active") & (col("current_balance") > 0)).select(
        "debt_id",
        "household_id",
        to_cents(col("current_balance")).alias("balance"),
        (col("interest_rate") * _RATE_UNITS).cast("long").alias("rate"),
        to_cents(col("minimum_payment")).alias("minimum"),
        coalesce("payment_due_day", lit(1)).alias("due_day"),
    )


def monthly_interest(balance: Column, rate: Column) -> Column:
    """Return one month's interest on a positive balance, rounded half away from zero to cents."""
    rounding_offset = when(rate < 0, -_MONTHLY_RATE_UNITS // 2).otherwise(
        _MONTHLY_RATE_UNITS // 2
    )
    return integer_divide(balance * rate + rounding_offset, _MONTHLY_RATE_UNITS)


def amortize_minimum_payments(debts: DataFrame, max_months: int) -> DataFrame:
    """Expand each ``get_open_debts`` row into one row per ``month_no``, with amounts in cents.

    The schedule ends with the payoff month, the first month in which the balance does not decrease,
    or ``max_months``. Balances are generated per year and then per month to keep the arrays small.
    """
    if max_months < 1:
        raise ValueError(f"max_months must be at least 1, not {max_months}")
    rate = col("rate")
    minimum_payment = col("minimum")
    opening_balance = col("opening")

    def advance_month(balance: Column) -> Column:
        principal_paid = minimum_payment - monthly_interest(balance, rate)
        return when(
            (principal_paid > 0) & (balance > 0), balance - principal_paid
        ).otherwise(0)

    def advance_year(balance: Column) -> Column:
        return aggregate(
            _zero_array(MONTHS_PER_YEAR), balance, lambda acc, _: advance_month(acc)
        )

    yearly_balances = _iterate_until_paid_off(
        col("balance"), advance_year, (max_months - 1) // MONTHS_PER_YEAR
    )
    monthly_balances = _iterate_until_paid_off(
        col("year_opening"), advance_month, MONTHS_PER_YEAR - 1
    )
    month_no = col("year") * MONTHS_PER_YEAR + col("month_in_year") + 1
    return (
        repartition_by_key(debts, "debt_id")
        .select("*", posexplode(yearly_balances).alias("year", "year_opening"))
        .select("*", posexplode(monthly_balances).alias("month_in_year", "opening"))
        .select(*debts.columns, month_no.alias("month_no"), opening_balance)
        .filter((opening_balance > 0) & (col("month_no") <= max_months))
        .withColumn("interest", monthly_interest(opening_balance, rate))
        .withColumn(
            "payment", least(minimum_payment, opening_balance + col("interest"))
        )
        .withColumn("closing", opening_balance + col("interest") - col("payment"))
    )


def debt_schedule(
    ledger: Ledger, as_of: date, max_months: int = DEFAULT_MAX_MONTHS
) -> DataFrame:
    """Return each open debt's monthly amortization schedule, starting the month after ``as_of``."""
    return amortize_minimum_payments(get_open_debts(ledger), max_months).select(
        "debt_id",
        "household_id",
        "month_no",
        _due_date(as_of, col("month_no")).alias("due_date"),
        from_cents(col("opening")).alias("opening_balance"),
        from_cents(col("interest")).alias("interest"),
        from_cents(col("payment")).alias("payment"),
        from_cents(col("closing")).alias("closing_balance"),
    )


def debt_payoff(
    ledger: Ledger, as_of: date, max_months: int = DEFAULT_MAX_MONTHS
) -> DataFrame:
    """Return each open debt's payoff date and cost; null if not paid off within ``max_months``."""
    is_paid_off = F.min("closing") == 0
    num_months = F.max("month_no")
    return (
        amortize_minimum_payments(get_open_debts(ledger), max_months)
        .groupBy("debt_id", "household_id", "due_day")
        .agg(
            is_paid_off.alias("paid_off"),
            when(is_paid_off, num_months).alias("months"),
            when(is_paid_off, _due_date(as_of, num_months)).alias("payoff_date"),
            when(is_paid_off, from_cents(F.sum("interest"))).alias("total_interest"),
            when(is_paid_off, from_cents(F.sum("payment"))).alias("total_paid"),
        )
        .drop("due_day")
    )


def _due_date(as_of: date, month_no: Column) -> Column:
    return day_in_month(add_months(lit(month_start(as_of)), month_no), col("due_day"))


def _zero_array(length: int) -> Column:
    return array_repeat(lit(0), length)


def _iterate_until_paid_off(
    balance: Column, step: Callable[[Column], Column], max_steps: int
) -> Column:
    """Return an array of the initial balance and the results of repeatedly applying ``step``.

    The array ends at the first non-positive balance or after ``max_steps`` steps.
    """

    def append_next_balance(balances: Column, _: Column) -> Column:
        last_balance = element_at(balances, -1)
        return when(
            last_balance > 0, concat(balances, array(step(last_balance)))
        ).otherwise(balances)

    return aggregate(_zero_array(max_steps), array(balance), append_next_balance)
