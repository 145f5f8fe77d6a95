"""Running sums, minima and maxima within groups of any size.

A window sorts each group in a single task, which works for typical groups but fails for one that
holds a third of the table. Such skewed groups are range-partitioned into slices instead: each
slice is windowed independently and then combined with the partial aggregates of the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.skew import MAX_HOT_KEYS, find_hot_keys, key_hash

_SLICE_COLUMN = "_slice"


class Span(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()  # All preceding rows; the ordering must not have ties.
    THROUGH = auto()  # All preceding rows, the current row and its ties.
    WHOLE = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to combine two partial results."""

    value: Column
    span: Span
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column, span: Span) -> RunningAggregate:
    """Define a running sum of ``value``, which is null for an empty frame."""
    return RunningAggregate(value, span, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_count(span: Span) -> RunningAggregate:
    """Define a running row count, which is null for an empty frame."""
    return running_sum(lit(1), span)


def running_min(value: Column, span: Span) -> RunningAggregate:
    """Define a running minimum of ``value``, ignoring nulls."""
    return RunningAggregate(value, span, F.min, least)


def running_max(value: Column, span: Span) -> RunningAggregate:
    """Define a running maximum of ``value``, ignoring nulls."""
    return RunningAggregate(value, span, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
    census: DataFrame | None = None,
) -> DataFrame:
    """Add one column per measure, computed in ``order`` within each non-null ``group``.

    Hot keys are detected in ``rows``, or in ``census`` if given as a cheaper table to scan.
    ``census`` must consist of a subset of the group columns and have at least as many rows per group.
    """
    census = rows.select(*group) if census is None else census
    hot_keys = find_hot_keys(census)
    if not hot_keys:
        return _apply_window_aggregates(rows, group, order, measures)
    if len(hot_keys) >= MAX_HOT_KEYS:
        # The hot key list may be truncated, so treat every group as skewed.
        return _apply_sliced_aggregates(rows, group, order, measures)
    is_hot_key = key_hash(*census.columns).isin(list(hot_keys))
    non_skewed_df = _apply_window_aggregates(
        rows.filter(~is_hot_key), group, order, measures
    )
    return non_skewed_df.unionByName(
        _apply_sliced_aggregates(rows.filter(is_hot_key), group, order, measures)
    )


def _build_window_spec(
    group: Sequence[str], order: Sequence[Column | str], span: Span
) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(*order)
    if span is Span.THROUGH:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    frame_end = -1 if span is Span.BEFORE else Window.unboundedFollowing
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _apply_window_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(
                _build_window_spec(group, order, measure.span)
            )
            for name, measure in measures.items()
        }
    )


def _apply_sliced_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to give both sides of the join the same slices.
    sliced_df = checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    slice_keys = [*group, _SLICE_COLUMN]
    partials_df = sliced_df.groupBy(slice_keys).agg(
        *[
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
    )
    carry_exprs, result_exprs = [], []
    for name, measure in measures.items():
        is_whole_group = measure.span is Span.WHOLE
        slice_window = _build_window_spec(
            group, [_SLICE_COLUMN], Span.WHOLE if is_whole_group else Span.BEFORE
        )
        carry_exprs.append(
            measure.aggregate(col(name)).over(slice_window).alias(f"_carried_{name}")
        )
        carry = col(f"_carried_{name}")
        result_exprs.append(
            (carry if is_whole_group else measure.combine(carry, col(name))).alias(name)
        )
    return (
        _apply_window_aggregates(sliced_df, slice_keys, order, measures)
        .join(partials_df.select(*slice_keys, *carry_exprs), slice_keys)
        .select(*rows.columns, *result_exprs)
    )
