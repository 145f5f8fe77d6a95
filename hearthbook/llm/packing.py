"""Hierarchical packing of documents into training sequences of several context sizes.

Each document is assigned to the shortest context tier that fits it. Tiers are packed from longest
to shortest, and remaining space is filled with pieces from shorter tiers. Sequences with the same
tier and similar attention cost are then grouped into training steps to avoid straggler replicas.

Each task packs its own input in chunks of a few megabytes, so token data is never shuffled. Only
one narrow row per sequence is sorted to build the step schedule.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    inline,
    monotonically_increasing_id,
    pmod,
    substring,
    transform,
)

from hearthbook.llm.arrays import Ragged, lengths_to_bounds, gather_slices
from hearthbook.llm.rows import text_bytes, deduplicate_columns
from hearthbook.llm.tasks import Columns, map_partitions
from hearthbook.llm.tokens import Vocabulary
from hearthbook.llm.workspace import write_table
from hearthbook.plans.ranking import assign_ids
from hearthbook.sources.tables import create_literal_df

_SEQUENCES_SCHEMA = (
    "context int, attention_cost bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_get_length = attrgetter("length")


class Piece(NamedTuple):
    """A contiguous range of tokens from the document at index ``document``."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackedCorpus:
    """The two output tables, joinable on ``sequence_key``.

    ``sequences`` holds each sequence's ``context`` size, its unpadded ``ids`` as little-endian
    unsigned 32-bit integers, and its ``pieces``. ``schedule`` assigns each sequence a zero-based
    ``sequence_id``, a ``step`` and a ``replica``.
    """

    sequences: DataFrame
    schedule: DataFrame

    def manifest(self) -> DataFrame:
        """Return one row per piece with its source, its placement and the CRC-32 of its ids."""

        def with_checksum(piece: Column) -> Column:
            first_byte = 4 * piece["offset"] + 1
            n_bytes = 4 * piece["length"]
            ids = substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
            return piece.withField("ids_crc32", crc32(ids))

        pieces = self.sequences.select(
            "sequence_key", "context", inline(transform("pieces", with_checksum))
        )
        source_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        placement_cols = ["sequence_id", "offset", "context", "step", "replica"]
        return pieces.join(self.schedule, "sequence_key").select(
            *source_cols, *placement_cols
        )


def pack_documents(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    contexts: Sequence[int] = (512, 1024, 2048),
    replicas: int = 8,
) -> PackedCorpus:
    """Pack the tokens of each full ``text``, plus the end id, into a new directory at ``path``.

    Each token belongs to exactly one piece. Documents are split when they exceed the longest
    context, or when no whole document fits the remaining space. Only the last sequence of each
    chunk (a few megabytes) may be underfilled. A null or empty text yields only the end id. Rows
    with null or duplicate ids are packed normally, and ties are broken by input order. Empty input
    produces empty tables; other columns are ignored. A step holds ``replicas`` times the longest
    context in tokens.
    """
    if min(contexts) < 1 or replicas < 1:
        raise ValueError("contexts and replicas must be at least 1")
    texts = deduplicate_columns(docs).select(
        col("doc_id").cast("bigint"), text_bytes().alias("data")
    )
    packed = map_partitions(
        texts, partial(_pack_partition, vocabulary, contexts), _SEQUENCES_SCHEMA
    )
    keyed = packed.withColumn("sequence_key", monotonically_increasing_id())
    sequences = write_table(keyed, f"{path}/sequences")
    schedule = _balance_steps(sequences, max(contexts), replicas)
    return PackedCorpus(sequences, write_table(schedule, f"{path}/schedule"))


def plan_sequences(
    lengths: Sequence[int], contexts: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the context size and pieces of each sequence, given the document lengths."""
    pending = [Piece(length, document, 0) for document, length in enumerate(lengths)]
    tiers = sorted(set(contexts), reverse=True)
    for context, next_context in zip(tiers, [*tiers[1:], 0]):
        pending = sorted(
            part for piece in pending for part in _split_piece(piece, context)
        )
        n_shorter = bisect_right(pending, next_context, key=_get_length)
        pending, tier_pieces = pending[:n_shorter], pending[n_shorter:]
        bins = deque(_best_fit_decreasing(tier_pieces, context))
        while bins:
            gap, pieces = bins.popleft()
            while gap and (pending or bins):
                # Once the shorter tiers are exhausted, take filler from the least-filled sequence.
                pending = pending or sorted(bins.pop()[1])
                pieces.append(_pop_filler_piece(pending, gap))
                gap -= pieces[-1].length
            yield context, pieces
    if pending:
        yield tiers[-1], pending


def _split_piece(piece: Piece, context: int) -> Iterator[Piece]:
    for offset in range(0, piece.length, context):
        yield Piece(
            min(context, piece.length - offset), piece.document, piece.start + offset
        )


def _best_fit_decreasing(
    sorted_pieces: list[Piece], context: int
) -> list[tuple[int, list[Piece]]]:
    """Bin-pack pieces sorted by ascending length; return ``(gap, pieces)``, smallest gap first."""
    sequences, gaps = [], []
    for piece in reversed(sorted_pieces):
        best_fit_idx = bisect_left(gaps, (piece.length, 0))
        if best_fit_idx == len(gaps):
            gaps.append((context, len(sequences)))
            sequences.append([])
        gap, sequence_idx = gaps.pop(best_fit_idx)
        sequences[sequence_idx].append(piece)
        insort(gaps, (gap - piece.length, sequence_idx))
    return [(gap, sequences[sequence_idx]) for gap, sequence_idx in gaps]


def _pop_filler_piece(sorted_pieces: list[Piece], gap: int) -> Piece:
    """Remove and return the longest piece that fits, or a prefix of the shortest if none does."""
    piece = sorted_pieces.pop(
        max(bisect_right(sorted_pieces, gap, key=_get_length) - 1, 0)
    )
    if piece.length <= gap:
        return piece
    insort(sorted_pieces, Piece(piece.length - gap, piece.document, piece.start + gap))
    return piece._replace(length=gap)


def _pack_partition(
    vocabulary: Vocabulary, contexts: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for doc_ids, ids in vocabulary.encode(batches):
        context, sequences = zip(*plan_sequences(ids.lengths.tolist(), contexts))
        length, document, start = np.array(
            [piece for pieces in sequences for piece in pieces]
        ).T
        piece_bounds = lengths_to_bounds([len(pieces) for pieces in sequences])
        tokens = gather_slices(ids.values, ids.bounds[document] + start, length)
        packed = Ragged(tokens.values.astype("<u4"), tokens.bounds[piece_bounds])
        offset = tokens.bounds[:-1] - np.repeat(
            packed.bounds[:-1], np.diff(piece_bounds)
        )
        pieces = pa.StructArray.from_arrays(
            [doc_ids.take(document), start, length, ids.lengths[document], offset],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        # Attention does not cross piece boundaries, so cost is the sum of squared piece lengths.
        cost = np.add.reduceat(length**2, piece_bounds[:-1])
        yield context, cost, packed.to_binary(), pa.ListArray.from_arrays(
            piece_bounds, pieces
        )


def _balance_steps(sequences: DataFrame, max_context: int, replicas: int) -> DataFrame:
    sort_cols = ["context", "attention_cost", "sequence_key"]
    numbered = assign_ids(
        sequences.select(*sort_cols), sort_cols, "sequence_id", start=0
    )
    tiers, first_id, first_step = [], 0, 0
    for context, count in sorted(sequences.groupBy("context").count().collect()):
        per_step = replicas * (max_context // context)
        tiers.append((context, first_id, first_step, per_step))
        first_id = first_id + count
        first_step = first_step + -(-count // per_step)
    tiers_df = create_literal_df(
        sequences.sparkSession,
        tiers,
        "context int, first_id long, first_step long, per_step long",
    )
    return numbered.join(broadcast(tiers_df), "context").select(
        "sequence_key",
        "sequence_id",
        expr("first_step + (sequence_id - first_id) div per_step").alias("step"),
        pmod(col("sequence_id") - col("first_id"), replicas)
        .cast("int")
        .alias("replica"),
    )
