"""Size checks that decide whether a DataFrame can be broadcast."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from hearthbook.sources.folders import HadoopDirectory

MAX_BROADCAST_BYTES_SETTING = "spark.hearthbook.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 10 * 2**20

MAX_BROADCAST_ROWS_SETTING = "spark.hearthbook.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def get_broadcast_limits(spark: SparkSession) -> tuple[int, int]:
    """Return the maximum on-disk size in bytes and the maximum row count for a broadcast."""
    return (
        int(
            spark.conf.get(
                MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        ),
        int(
            spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
        ),
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the source files and checkpoints of ``df`` together fit the broadcast limit.

    Uses measured sizes rather than Spark's estimates for joins and aggregates. A source of
    unknown size, such as a JDBC table, is never broadcastable. Because files are compressed, a
    source whose byte size exceeds the row limit also has its row count checked.
    """
    spark = df.sparkSession
    max_bytes, max_rows = get_broadcast_limits(spark)
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    sizes = [_get_source_bytes(spark, source) for source in sources]
    return sum(sizes) <= max_bytes and all(
        size <= max_rows or _count_source_rows(spark, source) <= max_rows
        for source, size in zip(sources, sizes, strict=True)
    )


@lru_cache(maxsize=64)
def _count_source_rows(spark: SparkSession, source) -> int:
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return dataset_cls.ofRows(spark._jsparkSession, source).count()


def _get_source_bytes(spark: SparkSession, source) -> int:
    if (
        source.nodeName() == "LogicalRDD"
        and source.rdd().getCheckpointFile().isDefined()
    ):
        return HadoopDirectory(spark, source.rdd().getCheckpointFile().get()).size()
    return int(source.stats().sizeInBytes())
