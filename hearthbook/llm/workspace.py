"""Materialize a job's intermediate tables in shared storage so they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthbook.session import ensure_checkpoint_dir
from hearthbook.sources.folders import HadoopDirectory

SaveFn = Callable[[DataFrame], DataFrame]

# Spark config overrides applied while writing a table. They do not affect results.
_WRITE_SETTINGS = {
    # Delete shuffle files when the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch sizes assume narrow rows and would hold tens of megabytes of text.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(7 * 2**20),
}

# Rows can be megabytes wide, so keep row groups small and check their size frequently.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back."""
    with _override_spark_conf(df.sparkSession, _WRITE_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that eagerly materializes a DataFrame and returns the saved copy.

    The saved tables are deleted on exit, so checkpoint any result needed outside the block.
    """
    checkpoint_dir = HadoopDirectory(spark, ensure_checkpoint_dir(spark))
    table_ids = itertools.count()
    with checkpoint_dir.temporary("workspaces") as temp_dir:
        yield lambda df: write_table(
            df, f"{checkpoint_dir.path}/{temp_dir}/{next(table_ids)}"
        )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield
