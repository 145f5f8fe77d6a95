"""Exact ranks and quantiles, computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from hearthbook.plans.running import Span, running_sum, with_running_aggregates


def compute_value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return each group's distinct values with ``rows_below`` (zero-based rank) and ``group_size``."""
    value_counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    measures = {
        "rows_through": running_sum(col("ties"), Span.THROUGH),
        "group_size": running_sum(col("ties"), Span.WHOLE),
    }
    census = df.select(*group_cols) if census is None else census
    return with_running_aggregates(
        value_counts_df, group_cols, [value_col], measures, census
    ).select(
        *group_cols,
        value_col,
        (col("rows_through") - col("ties")).alias("rows_below"),
        "group_size"
    )


def compute_quantiles(
    ranks_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return group sizes and named, linearly interpolated quantiles from ``compute_value_ranks``."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("rows_below") <= position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("group_size") - 1) * lit(Decimal(str(probability)))
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * (position % 1)).cast("double")

    return ranks_df.groupBy(*group_cols, "group_size").agg(
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )
