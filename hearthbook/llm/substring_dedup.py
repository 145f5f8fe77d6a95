"""Exact substring deduplication at the word level using recompression (Jeż, 2016).

Each round replaces every run of a repeated symbol with a new symbol (block compression), then
partitions the alphabet into left and right symbols and replaces every left-right pair (pair
compression). A new symbol's ID is a hash of its children, and its side is a hash of its ID. All
tasks therefore build the same grammar without sharing a dictionary, and Spark can run all rounds
in a single stage.

Identical substrings compress to identical symbols except near their boundaries. Each symbol tracks
its context, the range of words that determined it, and is interior to every window containing that
range. A window therefore has the same interior symbols wherever it occurs, and selects a long one
as its anchor. Spark counts anchors across the corpus, and the windows around duplicate anchors are
verified word by word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthbook.llm.arrays import Ragged, changes, gather_slices
from hearthbook.llm.repeats import (
    SHARD_BYTES,
    Anchors,
    get_retained_slices,
    with_repeated_spans,
)
from hearthbook.llm.rows import unnest_with_result
from hearthbook.llm.tasks import Columns, make_text_udf
from hearthbook.llm.text import GOLDEN_RATIO, mix64, hash_words, find_word_runs


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input and all occurrences are removed, including overlapping ones and those
    within a single document. The output ``text`` is the remaining words joined by single spaces.
    Adds ``n_words``, ``n_removed`` and ``removed_spans`` (the maximal removed word index ranges).

    Null or blank text has no words and becomes an empty string. Rows with null or duplicate IDs are
    treated as separate documents, so every copy of a duplicate row loses its words. Other columns
    pass through. ``shard_bytes`` limits how much data is verified at once and does not affect the
    result.
    """
    spans_df = with_repeated_spans(docs, WordWindows(min_words), shard_bytes)
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
    )
    return unnest_with_result(
        spans_df,
        remove_spans_udf("data", "spans").withField("removed_spans", col("spans")),
    )


class Symbols(NamedTuple):
    """Grammar symbols, each covering words ``start:end`` with context ``first_read:end_read``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_read: np.ndarray
    end_read: np.ndarray

    def joined(self, first_indices: np.ndarray, last_indices: np.ndarray) -> "Symbols":
        """Merge each inclusive index range into one symbol, keeping the first symbol's ``name``."""
        return Symbols(
            self.name[first_indices],
            self.start[first_indices],
            self.end[last_indices],
            self.first_read[first_indices],
            self.end_read[last_indices],
        )


@dataclass(frozen=True)
class WordWindows:
    """Sliding word windows, each sharded by one of its long interior symbols."""

    length: int

    def units(self, texts: Ragged) -> Ragged:
        return hash_words(texts)

    def anchors(self, units: np.ndarray) -> Anchors:
        # Each round shrinks the sequence by a quarter, so symbols from later rounds rarely fit.
        levels = recompress(units, rounds=2 * self.length.bit_length())
        symbols = Symbols(*map(np.concatenate, zip(*levels)))
        first_window = np.maximum(symbols.end_read - self.length, 0)
        is_interior = first_window <= symbols.first_read
        candidates = len(units) + np.flatnonzero(is_interior[len(units) :])
        packed_scores = (
            self._suitability(symbols.joined(candidates, candidates)) << 32
        ) | candidates
        word_indices = np.arange(len(units))
        best = _apply_range_max(
            word_indices,
            first_window[candidates],
            symbols.first_read[candidates] + 1,
            packed_scores,
        )
        return Anchors(
            best[: len(units) - self.length + 1].astype(np.uint32), symbols.name
        )

    def _suitability(self, symbols: Symbols) -> np.ndarray:
        """Score each symbol as an anchor candidate, based only on its content.

        A symbol covering a quarter of a window rarely matches by chance. Among symbols of that
        length, the one interior to the most windows produces the fewest segments.
        """
        length_score = np.minimum(
            symbols.end - symbols.start, min(self.length // 4, 64)
        )
        coverage_score = np.minimum(
            self.length - (symbols.end_read - symbols.first_read), 2**16 - 1
        )
        return (
            (length_score << 24)
            | (coverage_score << 8)
            | (symbols.name >> 56).view(np.int64)
        )

    def excerpts(
        self, text: bytes, starts: Sequence[int], ends: Sequence[int]
    ) -> list[bytes]:
        words = text.split()
        return [b" ".join(words[start:end]) for start, end in zip(starts, ends)]

    def classes(self, texts: Ragged) -> Ragged:
        words = find_word_runs(texts)
        class_ids = _dictionary_encode(
            gather_slices(
                texts.values, words.starts, words.ends - words.starts
            ).to_binary()
        )
        prefix_length = 1
        while prefix_length < self.length:
            step = min(prefix_length, self.length - prefix_length)
            class_ids = _dictionary_encode(
                pa.array(class_ids * len(class_ids) + np.roll(class_ids, -step))
            )
            prefix_length += step
        return Ragged(class_ids, words.bounds)


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the terminal symbols (one per word), then the new symbols of each compression step."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    yield symbols
    for side_key in mix64(np.arange(1, rounds + 1, dtype=np.uint64)) | np.uint64(1):
        symbols, new_indices = _compress_runs(symbols, word_hashes)
        yield symbols.joined(new_indices, new_indices)
        symbols, new_indices = _compress_pairs(symbols, side_key)
        yield symbols.joined(new_indices, new_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # Extend the context by one word if that distinguishes the neighbor, else by its full context.
    prev_start, next_end = _neighbour_context_bounds(symbols)
    last_word_differs = changes(word_hashes[symbols.end - 1])
    first_word_differs = np.roll(changes(word_hashes[symbols.start]), -1)
    symbols = symbols._replace(
        first_read=np.minimum(
            symbols.first_read,
            np.where(last_word_differs, symbols.start - 1, prev_start),
        ),
        end_read=np.maximum(
            symbols.end_read, np.where(first_word_differs, symbols.end + 1, next_end)
        ),
    )
    run_starts = np.flatnonzero(changes(symbols.name))
    run_lengths = np.diff(run_starts, append=len(symbols.name))
    compressed = symbols.joined(run_starts, run_starts + run_lengths - 1)
    new_indices = np.flatnonzero(run_lengths > 1)
    compressed.name[new_indices] = _hash_pair(
        compressed.name[new_indices], run_lengths[new_indices].astype(np.uint64)
    )
    return compressed, new_indices


def _compress_pairs(
    symbols: Symbols, side_key: np.uint64
) -> tuple[Symbols, np.ndarray]:
    # Left symbols depend on their successor and right symbols on their predecessor, paired or not.
    prev_start, next_end = _neighbour_context_bounds(symbols)
    is_left = (symbols.name * side_key).view(np.int64) < 0
    symbols = symbols._replace(
        first_read=prev_start + is_left * (symbols.first_read - prev_start),
        end_read=symbols.end_read + is_left * (next_end - symbols.end_read),
    )
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_paired = is_pair_start[starts]
    compressed = symbols.joined(starts, starts + is_paired)
    new_indices = np.flatnonzero(is_paired)
    compressed.name[new_indices] = _hash_pair(
        compressed.name[new_indices], symbols.name[starts[new_indices] + 1]
    )
    return compressed, new_indices


def _neighbour_context_bounds(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next symbol's context end.

    A missing neighbor is represented by an out-of-bounds position.
    """
    prev_start = np.roll(symbols.first_read, 1)
    next_end = np.roll(symbols.end_read, -1)
    prev_start[0], next_end[-1] = -1, symbols.end[-1] + 1
    return prev_start, next_end


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * GOLDEN_RATIO + second)


def _apply_range_max(
    base: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each position, the maximum of ``base`` and all values whose range covers it."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    sparse_table = np.zeros((levels.max(initial=0) + 1, len(base)), np.int64)
    sparse_table[0] = base
    for block_starts in (starts, ends - (1 << levels)):
        np.maximum.at(sparse_table.ravel(), levels * len(base) + block_starts, values)
    for level in reversed(range(len(sparse_table) - 1)):
        children = sparse_table[level]
        parents = sparse_table[level + 1]
        child_size = 2**level
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return sparse_table[0]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    rows = []
    for data, slices in zip(
        chunk["data"].to_pylist(), get_retained_slices(chunk["spans"])
    ):
        words = data.split()
        retained_segments = [words[word_slice] for word_slice in slices]
        text = b" ".join(b" ".join(segment) for segment in retained_segments if segment)
        rows.append(
            (
                text.decode(errors="replace"),
                len(words),
                len(words) - sum(map(len, retained_segments)),
            )
        )
    return list(zip(*rows))
