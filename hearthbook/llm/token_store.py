"""Compressed storage for a tokenized corpus, written in ``doc_id`` order and read in parallel.

A store is a directory of three Parquet tables, so it works on any file system Spark can commit to:

* ``frequencies``: the frequency table shared by all blocks, computed over the whole corpus;
* ``blocks``: independent rANS blocks of complete documents, with their IDs and token counts;
* ``parts``: the global token offset of each sorted partition. This table is written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from hearthbook.llm.arrays import Ragged, lengths_to_bounds
from hearthbook.llm.rans import FrequencyTable, decode_block, encode_block
from hearthbook.llm.rows import text_bytes, deduplicate_columns
from hearthbook.llm.tasks import Columns, iter_chunks, map_partitions
from hearthbook.llm.tokens import Vocabulary
from hearthbook.llm.workspace import workspace, write_table
from hearthbook.sources.tables import create_literal_df

_TOKENIZED_SCHEMA = "doc_id bigint, data binary, token_id bigint, uses bigint"
_FREQUENCIES_SCHEMA = "token_id bigint, frequency bigint"
_BLOCKS_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, data binary"
)
_PARTITIONS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = 2**20
) -> None:
    """Tokenize each ``text`` in full, append the EOS token and write a new store at ``path``.

    Null or empty text is stored as the EOS token alone. Null IDs sort first. Rows with duplicate
    IDs are all stored, in an order that depends only on their tokens. A block can exceed
    ``block_tokens`` by at most one document. Empty input produces an empty store. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    texts_df = deduplicate_columns(docs).select(
        col("doc_id").cast("bigint"), text_bytes().alias("data")
    )
    with workspace(spark) as materialize:
        tokenized_df = map_partitions(
            texts_df, partial(_tokenize, vocabulary), _TOKENIZED_SCHEMA
        )
        # A unique tiebreaker lets range partitioning split large groups of identical rows.
        tokenized_df = materialize(
            tokenized_df.withColumn("serial", monotonically_increasing_id())
        )
        table = FrequencyTable.from_counts(
            _collect_token_counts(tokenized_df, vocabulary.size)
        )
        frequencies = pa.table(
            {"token_id": np.arange(vocabulary.size), "frequency": table.frequencies}
        )
        write_table(
            spark.createDataFrame(frequencies).coalesce(1), f"{path}/frequencies"
        )

        sort_keys = ["doc_id", xxhash64("data"), "serial"]
        encoded_df = tokenized_df.filter(isnull("token_id")).select(
            "doc_id", "data", "serial"
        )
        sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        broadcast_table = spark.sparkContext.broadcast(table)
        compress = partial(
            _compress_blocks, broadcast_table, vocabulary.dtype, block_tokens
        )
        blocks_df = map_partitions(
            sorted_df.withColumn("part", spark_partition_id()), compress, _BLOCKS_SCHEMA
        )
        written_df = write_table(blocks_df, f"{path}/blocks")

    partition_sizes = sorted(
        written_df.groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    offsets = lengths_to_bounds([size for _, size in partition_sizes]).tolist()
    offset_rows = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_sizes, offsets)
    ]
    write_table(
        create_literal_df(spark, offset_rows, _PARTITIONS_SCHEMA).coalesce(1),
        f"{path}/parts",
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` is the global token offset, and ``ids`` holds the token IDs as little-endian unsigned
    32-bit integers. A corrupt block fails the job.
    """
    frequencies = (
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    table = FrequencyTable(frequencies.sort_by("token_id")["frequency"].to_numpy())
    partition_offsets_df = spark.read.schema(_PARTITIONS_SCHEMA).parquet(
        f"{path}/parts"
    )
    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    blocks_with_offsets_df = blocks_df.join(
        broadcast(partition_offsets_df), "part"
    ).select(
        (col("part_start") + col("start_in_part")).alias("start"),
        "doc_ids",
        "doc_tokens",
        "data",
    )
    return map_partitions(
        blocks_with_offsets_df,
        partial(_decompress_blocks, spark.sparkContext.broadcast(table)),
        _DOCUMENTS_SCHEMA,
    )


def _tokenize(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one row per document, then one per observed token with its partition-level count."""
    token_counts = np.zeros(vocabulary.size, np.int64)
    for doc_ids, token_ids in vocabulary.encode(batches):
        token_counts += np.bincount(token_ids.values, minlength=vocabulary.size)
        yield doc_ids, token_ids.to_binary(), pa.nulls(len(token_ids)), pa.nulls(
            len(token_ids)
        )
    seen_ids = np.flatnonzero(token_counts)
    yield pa.nulls(len(seen_ids)), pa.nulls(len(seen_ids)), seen_ids, token_counts[
        seen_ids
    ]


def _collect_token_counts(tokenized_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return corpus-wide token counts, collecting at most one row per token ID to the driver."""
    partial_counts_df = tokenized_df.filter(isnotnull("token_id"))
    totals = (
        partial_counts_df.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _compress_blocks(
    table: Broadcast,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    offset = 0
    for chunk in iter_chunks(
        batches, block_tokens * dtype.itemsize, max_rows=block_tokens
    ):
        token_ids = Ragged.from_arrow(chunk["data"]).view(dtype)
        block = encode_block(token_ids.values, table.value)
        doc_ids = chunk["doc_id"].to_pylist()
        yield chunk["part"][:1], [offset], [len(token_ids.values)], [doc_ids], [
            token_ids.lengths
        ], [block]
        offset += len(token_ids.values)


def _decompress_blocks(
    table: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for offset, doc_ids, doc_lengths, block in zip(*batch.columns):
            bounds = lengths_to_bounds(doc_lengths.values.to_numpy())
            token_ids = Ragged(decode_block(block.as_py(), table.value), bounds)
            yield doc_ids.values, offset.as_py() + bounds[
                :-1
            ], token_ids.lengths, token_ids.to_binary()
