"""Checkpointing of intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hearthbook.session import ensure_checkpoint_dir
from hearthbook.sources.folders import HadoopDirectory


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame backed by the saved copy."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def columnar_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet, for large data whose later reads benefit from column pruning."""
    spark = rows.sparkSession
    checkpoint_dir = HadoopDirectory(spark, ensure_checkpoint_dir(spark))
    return _round_trip_parquet(
        rows, f"{checkpoint_dir.path}/{checkpoint_dir.until_exit('checkpoints')}/rows"
    )


@contextmanager
def spilled(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Spill ``rows`` to Parquet for a ``with`` block, for wide data that later steps read in part."""
    spark = rows.sparkSession
    checkpoint_dir = HadoopDirectory(spark, ensure_checkpoint_dir(spark))
    with checkpoint_dir.temporary("spills") as temp_dir:
        yield _round_trip_parquet(
            rows, f"{checkpoint_dir.path}/{temp_dir}/rows", *partition_by
        )


def _round_trip_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
