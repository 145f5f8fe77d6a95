"""Top-N rows per group and sequential id assignment across a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hearthbook.plans.lineage import checkpoint
from hearthbook.sources.tables import create_literal_df


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Only each partition's top rows reach the final ranking, so a skewed group costs no more than a
    small one. Spark applies this optimization automatically only for small limits.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*group_cols, "_task").orderBy(*order_by)
        )
        ranked_df = df.withColumn("_task", spark_partition_id()).withColumn(
            "_rank", local_rank
        )
        df = ranked_df.filter(col("_rank") <= limit).drop("_task", "_rank")
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def assign_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start``, sorted by ``order_by``, which must not have ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only one count per
    partition is collected to compute the id offsets. Range bounds are sampled, so the partitions
    are checkpointed before they are counted.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets, next_id = [], start
    for partition_id, min_serial, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_id - min_serial))
        next_id += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(id_col)
    )
