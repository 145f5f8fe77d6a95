"""Exact substring deduplication at the byte level using the Burrows-Wheeler transform (BWT).

``repeats`` shards the corpus so that identical substrings are co-located. A suffix array and BWT
are built for each shard. Starting from the interval of the empty string, a breadth-first backward
search extends intervals by one byte per level, and the longest common prefix (LCP) at each new
interval boundary equals that level (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search
stops at the minimum match length: suffixes not yet separated by a boundary share a prefix of at
least that many bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, octet_length, when

from hearthbook.llm.arrays import Ragged, lengths_to_bounds, changes
from hearthbook.llm.repeats import (
    SHARD_BYTES,
    Anchors,
    get_retained_slices,
    minimizers,
    with_repeated_spans,
)
from hearthbook.llm.rows import unnest_columns
from hearthbook.llm.tasks import Columns, make_text_udf


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = SHARD_BYTES,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, including
    overlapping ones and those within a single document. Matches never cross document boundaries.
    Adds ``removed_spans`` (the maximal removed byte ranges), ``n_bytes``, ``n_removed`` and
    ``kept_bytes``. The output ``text`` is ``kept_bytes`` with partial UTF-8 characters dropped.

    If ``report_bytes`` is set, a second search reports duplicates down to that length without
    removing them. It adds ``repeated_spans`` and their total byte count as ``n_repeated``; both
    include the removed spans.

    Null or empty texts and those shorter than ``min_bytes`` are unchanged. Rows with null or
    duplicate IDs are treated as separate documents, so every copy of a duplicate row loses its
    text. Other columns pass through. ``shard_bytes`` sets the size of each shard's index and does
    not affect the result.
    """
    spark = docs.sparkSession
    report_windows = None if report_bytes is None else ByteWindows(report_bytes)
    spans_df = with_repeated_spans(
        docs, ByteWindows(min_bytes), shard_bytes, report_windows
    )
    retained_bytes = make_text_udf(spark, _extract_retained_bytes, "kept binary")(
        "data", "spans"
    )["kept"]
    retained_text = make_text_udf(spark, _extract_retained_text, "kept string")(
        "data", "spans"
    )["kept"]
    report_columns = {
        "repeated_spans": col("wider_spans"),
        "n_repeated": _total_span_length("wider_spans"),
    }
    return unnest_columns(
        spans_df,
        text=when(F.size("spans") > 0, retained_text).otherwise(col("row.text")),
        kept_bytes=retained_bytes,
        removed_spans=col("spans"),
        n_bytes=octet_length("data").cast("bigint"),
        n_removed=_total_span_length("spans"),
        **(report_columns if report_windows else {}),
    )


@dataclass(frozen=True)
class ByteWindows:
    """Sliding byte windows, sharded by minimizer and compared using a bounded LCP array."""

    length: int

    def units(self, texts: Ragged) -> Ragged:
        return texts

    def anchors(self, units: np.ndarray) -> Anchors:
        # Longer anchors have fewer chance matches, but produce more and shorter segments.
        return minimizers(self.length, self.length // 3 + 1, units)

    def excerpts(
        self, text: bytes, starts: Sequence[int], ends: Sequence[int]
    ) -> list[bytes]:
        return [text[start:end] for start, end in zip(starts, ends)]

    def classes(self, texts: Ragged) -> Ragged:
        alphabet = np.cumsum(np.bincount(texts.values) > 0).astype(np.int16)
        symbols = np.append(alphabet[texts.values], np.int16(0))
        suffixes = suffix_array(symbols)
        lcp = bounded_lcp_array(symbols[suffixes - 1], self.length)
        class_ids = np.empty_like(suffixes)
        class_ids[suffixes] = np.cumsum(lcp < self.length)
        return Ragged(class_ids[:-1], texts.bounds)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Only the last symbol (the sentinel) may be 0."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    index_bits = size.bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (keys << symbol_bits) | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, index_bits)
        is_group_start = changes(keys)
        order[slots] = suffixes
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (group_ranks[tied] << index_bits) | rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``."""
    search = _BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    starts, ends = np.array([0]), np.array([len(bwt)])
    for length in range(limit):
        starts, ends = search.extend(starts, ends)
        # Prune intervals ending at a known boundary; other intervals find all they would lead to.
        unvisited = np.flatnonzero(lcp[ends] == limit)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]


class _BackwardSearch:
    """Vectorized backward search over a BWT, backed by a wavelet matrix.

    The levels partition by the least significant bit first, so the last level leaves the symbols
    stably sorted, which matches the order of the suffixes that start with them.
    """

    def __init__(self, bwt: np.ndarray):
        self._run = np.cumsum(changes(bwt), dtype=np.int32)
        self._longer_suffix = np.empty(len(bwt), np.int64)
        self._longer_suffix[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        self._zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = (bwt & (1 << bit)) == 0
            self._zeros_before.append(lengths_to_bounds(is_zero).astype(np.int32))
            bwt = np.append(bwt.compress(is_zero), bwt.compress(~is_zero))

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array intervals of all one-symbol left extensions of the inputs."""
        is_single_run = self._run[starts] == self._run[ends - 1]
        single_run = np.flatnonzero(is_single_run)
        multi_run = np.flatnonzero(~is_single_run)
        mapped_starts = self._longer_suffix[starts[single_run]]
        split_intervals = self._split(np.stack([starts[multi_run], ends[multi_run]]))
        return np.append(mapped_starts, split_intervals[0]), np.append(
            mapped_starts + (ends - starts)[single_run], split_intervals[1]
        )

    def _split(self, intervals: np.ndarray) -> np.ndarray:
        for zeros_before in self._zeros_before:
            zero_ranks = zeros_before[intervals]
            children = np.concatenate(
                [zero_ranks, intervals - zero_ranks + zeros_before[-1]], axis=1
            )
            intervals = children.compress(children[0] < children[1], axis=1)
        return intervals


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, packing each pair into one int64 for a faster sort when it fits."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort((keys << value_bits) | values)
    return packed >> value_bits, packed & (2**value_bits - 1)


def _total_span_length(spans_column: str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _extract_retained_bytes(chunk: pa.RecordBatch) -> Columns:
    rows = zip(chunk["data"].to_pylist(), get_retained_slices(chunk["spans"]))
    return [[b"".join(data[s] for s in slices) for data, slices in rows]]


def _extract_retained_text(chunk: pa.RecordBatch) -> Columns:
    rows = zip(chunk["data"].to_pylist(), get_retained_slices(chunk["spans"]))
    return [
        [
            "".join(data[s].decode(errors="ignore") for s in slices)
            for data, slices in rows
        ]
    ]
