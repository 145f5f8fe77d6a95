"""Write named datasets and compute their control totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from hearthbook.functions.money import sum_or_zero
from hearthbook.sources.folders import HadoopDirectory
from hearthbook.sources.tables import create_literal_df, read_files, write_files

_CONTROL_TOTALS_SCHEMA = "dataset string, row_count bigint, total decimal(22,2)"


@dataclass(frozen=True)
class Dataset:
    """A job output written to the subdirectory ``name``.

    Each file is sorted by household and then by ``order``. The sum of ``control_column`` is the
    control total that consumers can use to verify that the dataset is complete.
    """

    name: str
    build: Callable[[], DataFrame]
    control_column: str
    order: Sequence[Column | str] = ()

    def write(
        self,
        base_dir: str,
        file_format: str = "parquet",
        observation: Observation | None = None,
    ) -> StructType:
        """Write the dataset and return the schema for reading it back.

        If given, ``observation`` collects the control totals during the write.
        """
        df = self.build().sortWithinPartitions("household_id", *self.order)
        if observation is not None:
            df = df.observe(observation, *self._figures())
        write_files(df, f"{base_dir}/{self.name}", file_format)
        return df.schema

    def control_figures(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: StructType,
        file_format: str = "parquet",
        observation: Observation | None = None,
    ) -> DataFrame:
        """Return the control totals as one row with ``dataset``, ``row_count`` and ``total``.

        Uses the metrics from the write's ``observation`` if given, otherwise reads the files back.
        """
        if observation is not None:
            totals_row = (
                self.name,
                observation.get["row_count"],
                observation.get["total"],
            )
            return create_literal_df(spark, [totals_row], _CONTROL_TOTALS_SCHEMA)
        return read_files(spark, f"{base_dir}/{self.name}", schema, file_format).select(
            lit(self.name).alias("dataset"), *self._figures()
        )

    def _figures(self) -> list[Column]:
        return [
            count("*").alias("row_count"),
            sum_or_zero(self.control_column).alias("total"),
        ]


def publish(
    df: DataFrame, base_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``base_dir/name``, overwriting any previous output, and read it back."""
    spark = df.sparkSession
    with HadoopDirectory(spark, base_dir).publishing() as staging_dir:
        write_files(df, f"{staging_dir}/{name}", file_format)
    return read_files(spark, f"{base_dir}/{name}", df.schema, file_format)
