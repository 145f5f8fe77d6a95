"""Debt avalanche simulation: highest interest rate first, with freed payments rolling over.

A household pays a fixed monthly total: the sum of its minimum payments. Any amount no longer
needed for minimums is an extra payment towards the queue of open debts, ordered by rate.

Each queue is simulated within a single row. A queue too long for one row is split into segments.
The result is still exact because extra payments only go to the head of the queue: until a segment
reaches the head, its debts receive only their minimum payments, which can be precomputed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from hearthbook.functions.binding import let
from hearthbook.functions.money import from_cents, integer_divide
from hearthbook.ledger import Ledger
from hearthbook.operators.debts import (
    DEFAULT_MAX_MONTHS,
    amortize_minimum_payments,
    monthly_interest,
    get_open_debts,
)
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import first_per_group
from hearthbook.plans.running import Span, running_count, with_running_aggregates
from hearthbook.plans.skew import repartition_by_key

DEFAULT_SEGMENT_SIZE = 2_000

_SEGMENT_KEY = ["household_id", "segment"]


def debt_payoff_plan(
    ledger: Ledger,
    max_months: int = DEFAULT_MAX_MONTHS,
    segment_size: int = DEFAULT_SEGMENT_SIZE,
) -> DataFrame:
    """Compute each debt's payoff month, total interest and balance after ``max_months``.

    Debts whose minimum payment does not exceed their interest are excluded. ``segment_size``
    limits the number of debts held in one row and has no effect on the result.
    """
    if min(max_months, segment_size) < 1:
        raise ValueError("max_months and segment_size must be at least 1")
    first_month_interest = monthly_interest(col("balance"), col("rate"))
    debts = get_open_debts(ledger).filter(
        col("minimum") > greatest(first_month_interest, lit(0))
    )
    ranked_debts = with_running_aggregates(
        debts,
        ["household_id"],
        [desc("rate"), "debt_id"],
        {"place": running_count(Span.THROUGH)},
    ).withColumn("segment", integer_divide(col("place") - 1, segment_size))

    oversized_queues = (
        debts.groupBy("household_id").count().filter(col("count") > segment_size)
    )
    if oversized_queues.isEmpty():
        no_rollovers = lit(None).cast("map<int,bigint>")
        segments = _build_segments(ranked_debts).withColumn("rises", no_rollovers)
        results = _simulate_segments(_get_initial_segments(segments), max_months)
    else:
        results = _simulate_payoff_queues(checkpoint(ranked_debts), max_months)
    return results.select("household_id", inline("outcome.debts")).select(
        "debt_id",
        "household_id",
        when(col("balance") == 0, col("months")).alias("payoff_month"),
        from_cents(col("interest")).alias("total_interest"),
        from_cents(col("balance")).alias("remaining_balance"),
    )


def _zero_cents() -> Column:
    return lit(0).cast("long")


def _build_segments(ranked_debts: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``debts`` collected in queue order."""
    accumulator_fields = [_zero_cents().alias("interest"), lit(0).alias("months")]
    debt = struct("place", "debt_id", "rate", "minimum", "balance", *accumulator_fields)
    return ranked_debts.groupBy(_SEGMENT_KEY).agg(
        sort_array(collect_list(debt)).alias("debts")
    )


def _get_initial_segments(segments: DataFrame) -> DataFrame:
    """Return the first segment of each queue, which is at the head from month 0."""
    return segments.filter(col("segment") == 0).withColumns(
        {"entry_month": lit(0), "entry_money": _zero_cents()}
    )


def _simulate_segments(segments: DataFrame, max_months: int) -> DataFrame:
    """Simulate each segment's ``outcome``: its final ``debts``, payoff month and unspent amount.

    A segment reaches the head of the queue in ``entry_month``, if ever, and receives
    ``entry_money`` that month. In later months it receives the full extra payment: its own unused
    minimums plus the rollover from other segments, which is the running sum of its ``rises``.
    """

    def simulate_month(state: Column, month: Column) -> Column:
        rollover = state["from_others"] + zeroifnull(try_element_at("rises", month))

        def allocate_extra_payment(debts: Column) -> Column:
            extra_payment = (
                when(month > col("entry_month"), _sum_unused_minimums(debts) + rollover)
                .when(month == col("entry_month"), col("entry_money"))
                .otherwise(0)
            )
            return let(
                _spend(debts, extra_payment),
                lambda allocation: build_next_state(debts, allocation),
            )

        def build_next_state(debts: Column, allocation: Column) -> Column:
            cleared_month = when(allocation["cleared"] == size(debts), month)
            return _build_state(
                _apply_extra_payment(debts, allocation),
                rollover,
                cleared_month,
                allocation["left"],
            )

        next_state = let(
            transform(state["debts"], _apply_minimum_payment), allocate_extra_payment
        )
        return when(state["cleared_month"].isNull(), next_state).otherwise(state)

    initial_state = _build_state(
        col("debts"), _zero_cents(), lit(None).cast("int"), _zero_cents()
    )
    outcome = aggregate(
        sequence(lit(1), lit(max_months)), initial_state, simulate_month
    )
    return repartition_by_key(segments, *_SEGMENT_KEY).select(
        *_SEGMENT_KEY, outcome.alias("outcome")
    )


def _build_state(
    debts: Column, rollover: Column, cleared_month: Column, remainder: Column
) -> Column:
    return struct(
        debts.alias("debts"),
        rollover.alias("from_others"),
        cleared_month.alias("cleared_month"),
        remainder.alias("left"),
    )


def _apply_minimum_payment(debt: Column) -> Column:
    """Accrue interest and apply the full minimum payment; a negative balance is an overpayment."""
    interest = monthly_interest(debt["balance"], debt["rate"])
    return (
        debt.withField("balance", debt["balance"] + interest - debt["minimum"])
        .withField("interest", debt["interest"] + interest)
        .withField("months", debt["months"] + (debt["balance"] > 0).cast("int"))
    )


def _sum_unused_minimums(debts: Column) -> Column:
    """Sum the portion of the minimum payments that exceeded the amounts owed."""
    return aggregate(
        debts, _zero_cents(), lambda acc, debt: acc - least(debt["balance"], lit(0))
    )


def _spend(debts: Column, amount: Column) -> Column:
    """Allocate ``amount`` in queue order, returning the ``cleared`` count and amount ``left``."""

    def build_allocation(cleared_count: Column, remainder: Column) -> Column:
        return struct(cleared_count.alias("cleared"), remainder.alias("left"))

    def pay_debt(acc: Column, debt: Column) -> Column:
        owed = greatest(debt["balance"], lit(0))
        is_next = debt["place"] == debts[0]["place"] + acc["cleared"]
        after_payoff = build_allocation(acc["cleared"] + 1, acc["left"] - owed)
        return when(is_next & (owed <= acc["left"]), after_payoff).otherwise(acc)

    return aggregate(debts, build_allocation(lit(0), amount), pay_debt)


def _apply_extra_payment(debts: Column, allocation: Column) -> Column:
    """Set the cleared debts' balances to zero and apply the remainder to the next debt."""

    def update_balance(debt: Column, index: Column) -> Column:
        balance = (
            when(index < allocation["cleared"], 0)
            .when(index == allocation["cleared"], debt["balance"] - allocation["left"])
            .otherwise(greatest(debt["balance"], lit(0)))
        )
        return debt.withField("balance", balance)

    return transform(debts, update_balance)


def _simulate_payoff_queues(ranked_debts: DataFrame, max_months: int) -> DataFrame:
    """Simulate all segments iteratively, advancing the head of each queue across its segments.

    Each pass advances every queue by at least one month and covers all segments paid off in that
    month, so there are at most ``max_months`` passes regardless of queue length.
    """
    minimum_schedule = amortize_minimum_payments(
        ranked_debts.filter(col("segment") > 0), max_months
    )
    segment_schedule = checkpoint(
        minimum_schedule.groupBy(*_SEGMENT_KEY, "month_no").agg(
            F.sum("closing").alias("owed"),
            F.sum(col("minimum") - col("payment")).alias("freed_now"),
            F.sum(when(col("closing") == 0, col("payment"))).alias("freed_next"),
        )
    )
    segments = checkpoint(
        _build_segments(ranked_debts).join(
            _compute_rollover_payments(ranked_debts, segment_schedule, max_months),
            _SEGMENT_KEY,
            "left",
        )
    )
    pass_results = [
        checkpoint(_simulate_segments(_get_initial_segments(segments), max_months))
    ]
    while not (
        next_segments := checkpoint(
            _find_next_segments(pass_results[-1], segments, segment_schedule)
        )
    ).isEmpty():
        pass_results.append(
            checkpoint(
                _simulate_segments(
                    segments.join(next_segments, _SEGMENT_KEY), max_months
                )
            )
        )
    return reduce(DataFrame.unionByName, pass_results)


def _compute_rollover_payments(
    ranked_debts: DataFrame, segment_schedule: DataFrame, max_months: int
) -> DataFrame:
    """Build a map per segment from month to the increase in rollover from other segments."""
    segment_asc_window = Window.partitionBy("household_id").orderBy("segment")
    segment_desc_window = Window.partitionBy("household_id", "month_no").orderBy(
        desc("segment")
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    segment_months = (
        ranked_debts.groupBy(_SEGMENT_KEY)
        .agg(F.sum("minimum").alias("fund"))
        .withColumn(
            "fund_ahead",
            F.sum("fund").over(segment_asc_window.rowsBetween(*preceding_frame)),
        )
        .join(segment_schedule.select("household_id").distinct(), "household_id")
        .withColumn("month_no", explode(sequence(lit(1), lit(max_months))))
    )
    month_window = Window.partitionBy(_SEGMENT_KEY).orderBy("month_no")
    freed_payments = zeroifnull("freed_now") + zeroifnull(
        lag("freed_next").over(month_window)
    )
    from_later_segments = zeroifnull(
        F.sum("freed").over(segment_desc_window.rowsBetween(*preceding_frame))
    )
    from_earlier_segments = zeroifnull(when(col("month_no") == 1, col("fund_ahead")))
    rollover_increments = map_from_entries(collect_list(struct("month_no", "rise")))
    return (
        segment_months.join(segment_schedule, [*_SEGMENT_KEY, "month_no"], "left")
        .withColumn("freed", freed_payments)
        .withColumn("rise", from_later_segments + from_earlier_segments)
        .filter(col("rise") != 0)
        .groupBy(_SEGMENT_KEY)
        .agg(rollover_increments.alias("rises"))
    )


def _find_next_segments(
    previous_results: DataFrame, segments: DataFrame, segment_schedule: DataFrame
) -> DataFrame:
    """Find the segments that reach the head of the queue next, with their entry month and amount.

    If the head segment is never paid off, all remaining segments are returned with a null month.
    """
    head_segments = first_per_group(
        previous_results, ["household_id"], [desc("segment")]
    ).select(
        "household_id",
        col("segment").alias("front"),
        col("outcome.cleared_month").alias("month_no"),
        "outcome.left",
    )
    segment_window = Window.partitionBy("household_id").orderBy("segment")
    preceding_owed = F.sum("owed").over(
        segment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.select(_SEGMENT_KEY)
        .join(head_segments, "household_id")
        .filter(col("segment") > col("front"))
        .join(segment_schedule, [*_SEGMENT_KEY, "month_no"], "left")
        .withColumn("entry_money", col("left") - zeroifnull(preceding_owed))
        .filter(col("entry_money") >= 0)
        .select(*_SEGMENT_KEY, col("month_no").alias("entry_month"), "entry_money")
    )
