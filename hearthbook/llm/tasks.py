"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthbook.llm.arrays import lengths_to_bounds, changes
from hearthbook.session import make_temp_path
from hearthbook.sources.folders import HadoopDirectory

# Columnar data: one sequence of values per column, in schema order.
Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**9

_ARCHIVE_NAME = "hearthbook.zip"


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into evenly sized chunks of at most ``max_rows`` rows.

    A chunk's ``data`` column can exceed ``max_bytes`` by at most one row.
    """
    for batch in batches:
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["data"]).to_numpy())
        n_slices = byte_offsets[-1] // max_bytes + 1
        slice_ids = byte_offsets[:-1] * n_slices // (byte_offsets[-1] + 1)
        chunk_starts = np.flatnonzero(
            changes(slice_ids) | changes(np.arange(len(batch)) // max_rows)
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches and return the output as a DataFrame."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each chunk of ``rows``, as split by ``iter_chunks``."""
    return map_partitions(rows, lambda batches: map(work, iter_chunks(batches)), schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    weight: Column,
    limit: int,
) -> DataFrame:
    """Repartition by the integer ``key`` and apply ``work`` to batches of complete groups.

    Each batch is sorted by key, and its total ``weight`` can exceed ``limit`` by at most one group.
    The caller is responsible for bounding the group size.
    """
    sorted_df = (
        rows.repartition(key).sortWithinPartitions(key).withColumn("weight", weight)
    )
    return map_partitions(
        sorted_df,
        lambda batches: map(work, _rebatch_by_key(batches, key, limit)),
        schema,
    )


def make_text_udf(
    spark: SparkSession, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> Callable[..., Column]:
    """Wrap ``work`` in an Arrow UDF returning one struct per row. Inputs must include ``data``."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def evaluate(arguments: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.RecordBatch.from_struct_array(arguments)])
        results = [_to_record_batch(work(chunk), arrow_schema) for chunk in chunks]
        return pa.concat_batches(results).to_struct_array()

    return lambda *columns: evaluate(struct(*columns))


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those that start later."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    staging_dir = HadoopDirectory(spark, make_temp_path(spark, "library"))
    staging_dir.write(_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile(f"{staging_dir.path}/{_ARCHIVE_NAME}")


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(changes(rows[key].to_numpy()))
        weight_offsets = lengths_to_bounds(rows["weight"].to_numpy())[group_starts]
        batch_starts = group_starts[changes(weight_offsets // limit)]
        for start, end in zip(batch_starts, batch_starts[1:]):
            yield rows.slice(start, end - start)
        pending = [rows.slice(start) for start in batch_starts[-1:]]
    yield from pending


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
