"""Find repeated fixed-length windows in a corpus by co-locating their occurrences in small shards.

Texts are sequences of units, such as bytes or words. Each window selects an anchor within itself
based only on its content, so identical windows select identical anchors. Consecutive windows with
the same anchor form a segment. Segments whose anchor occurs only once cannot repeat, so their text
is never shuffled. The rest are sharded by anchor, with identical segments deduplicated into a
single variant with a count.

A common passage causes skew: its anchor gets one variant for every context it appears in. These
variants are re-segmented with longer anchors, and finally with whole-window anchors, which have
one variant by definition. This keeps every shard within its size limit without dropping any
occurrences.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import isqrt
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from hearthbook.llm.arrays import (
    Ragged,
    changes,
    prefix_mask,
    positions_to_rows,
    find_runs,
    iter_overlapping_slices,
)
from hearthbook.llm.rows import nest_columns, content_hash, document_key, text_bytes
from hearthbook.llm.tasks import Columns, map_chunks, map_groups
from hearthbook.llm.text import hash_ngrams
from hearthbook.llm.workspace import SaveFn, workspace
from hearthbook.plans.joins import lookup_join, salted_join
from hearthbook.plans.lineage import checkpoint

SHARD_BYTES = 2**19

# Periodic text keeps selecting the same anchor, so split its segments at about this many windows.
_PERIODIC_WINDOWS = 512

_SEGMENTS_SCHEMA = "key binary, start int, windows int, anchor bigint, uses bigint"
_EXCERPTS_SCHEMA = "key binary, start int, anchor bigint, copies bigint, data binary"
_SPANS_SCHEMA = "key binary, start int, end int"


class Anchors(NamedTuple):
    """Each window's anchor index (``choices``) and each anchor's 64-bit hash (``names``)."""

    choices: np.ndarray
    names: np.ndarray


class WindowStrategy(Protocol):
    """Defines how to split text into units and anchor and compare windows of ``length`` units."""

    length: int

    def units(self, texts: Ragged) -> Ragged:
        """Encode each text as one integer per unit."""

    def anchors(self, units: np.ndarray) -> Anchors:
        """Select an anchor for the window at each position with at least ``length`` units left."""

    def excerpts(
        self, text: bytes, starts: Sequence[int], ends: Sequence[int]
    ) -> list[bytes]:
        """Extract the given unit ranges as texts that are equal if and only if their units are."""

    def classes(self, texts: Ragged) -> Ragged:
        """Return one class id per unit; two windows share an id if and only if they are equal."""


def with_repeated_spans(
    docs: DataFrame,
    method: WindowStrategy,
    shard_bytes: int,
    shorter_method: WindowStrategy | None = None,
) -> DataFrame:
    """Return documents nested by ``nest_columns``, with ``data`` bytes and repeated ``spans``.

    Spans are the maximal ``[start, end)`` unit ranges covered by windows that also occur at
    another position. If ``shorter_method`` defines shorter windows over the same units,
    ``wider_spans`` holds the corresponding ranges for those windows.
    """
    if method.length < 1:
        raise ValueError(f"a window must have at least 1 unit, not {method.length}")
    if shorter_method and not 1 <= shorter_method.length <= method.length:
        raise ValueError(
            f"a shorter window has 1 to {method.length} units, not {shorter_method.length}"
        )
    rows = nest_columns(docs, key=document_key(), data=text_bytes())
    texts = rows.select("key", lit(1).alias("copies"), "data")
    spans = _search_repeats(texts, method, shard_bytes)
    if shorter_method:
        spans = checkpoint(
            _union_spans(
                spans, _search_repeats(texts, shorter_method, shard_bytes, known=spans)
            )
        )
    joined = salted_join(rows, spans, ["key"], "left", spread_by=None)
    return joined.withColumns(
        {name: coalesce(name, array()) for name in spans.columns[1:]}
    )


def get_retained_slices(spans: pa.Array) -> list[list[slice]]:
    """Return the unit slices outside the spans for each row of a ``spans`` column."""
    flat = spans.flatten()
    starts = flat.field("start").to_pylist()
    ends = flat.field("end").to_pylist()
    bounds = (spans.offsets.to_numpy() - spans.offsets[0].as_py()).tolist()
    return [
        list(map(slice, [0, *ends[first:last]], [*starts[first:last], None]))
        for first, last in zip(bounds, bounds[1:])
    ]


def minimizers(length: int, gram: int, units: np.ndarray) -> Anchors:
    """Anchor each window on its minimizer: the n-gram of ``gram`` units with the smallest hash."""
    hashes = hash_ngrams(units, gram)
    rolling_min = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered, width = 1, length - gram + 1
    while covered < width:
        step = min(covered, width - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return Anchors(rolling_min.astype(np.uint32), hashes)


def _search_repeats(
    texts: DataFrame,
    method: WindowStrategy,
    shard_bytes: int,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return checkpointed ``spans`` per ``key``. Repeats inside ``known`` spans may be omitted."""
    gram_sizes = sorted({max(method.length - isqrt(method.length), 1), method.length})
    anchor_fns = [
        method.anchors,
        *[partial(minimizers, method.length, gram) for gram in gram_sizes],
    ]
    with workspace(texts.sparkSession) as save:
        return checkpoint(
            _find_repeated_spans(texts, method, anchor_fns, shard_bytes, save, known)
        )


def _union_spans(spans: DataFrame, other_spans: DataFrame) -> DataFrame:
    """Return ``spans`` per ``key``, plus their union with ``other_spans`` as ``wider_spans``."""
    combined = concat(coalesce("spans", array()), coalesce("more", array()))
    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    sorted_spans = arrays_zip(
        *[sort_array(combined[field]).alias(field) for field in ("start", "end")]
    )
    return (
        salted_join(
            spans, other_spans.toDF("key", "more"), ["key"], "full", spread_by=None
        )
        .withColumn("in_order", sorted_spans)
        .select("key", "spans", _merge_spans(col("in_order")).alias("wider_spans"))
    )


def _find_repeated_spans(
    texts: DataFrame,
    method: WindowStrategy,
    anchor_fns: Sequence[Callable[[np.ndarray], Anchors]],
    shard_bytes: int,
    save: SaveFn,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return repeated ``spans`` per ``key``, where each text in ``data`` occurs ``copies`` times."""
    choose, *fallback_fns = anchor_fns
    excerpts = _find_shared_excerpts(texts, method, choose, save, known)
    variants = save(
        excerpts.groupBy("anchor", "data")
        .agg(F.sum("copies").alias("copies"))
        .withColumns({"key": content_hash(col("data")), "size": octet_length("data")})
    )
    sizes = variants.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors = save(sizes.filter(col("size") > shard_bytes).select("anchor"))
    compare_variants = partial(
        map_groups,
        key="anchor",
        work=partial(_find_shard_repeats, method),
        schema=_SPANS_SCHEMA,
        weight=col("size"),
        limit=shard_bytes,
    )
    if not fallback_fns or skewed_anchors.isEmpty():
        spans = compare_variants(variants)
    else:
        join_skewed = partial(
            lookup_join, variants, skewed_anchors, ["anchor"], spread_by="key"
        )
        skewed_variants = save(join_skewed("left_semi").select("key", "copies", "data"))
        skewed_spans = _find_repeated_spans(
            skewed_variants, method, fallback_fns, shard_bytes, save
        )
        spans = compare_variants(join_skewed("left_anti")).union(
            skewed_spans.select("key", inline("spans"))
        )
    variant_spans = save(spans.toDF("variant", "from", "to"))
    occurrences = excerpts.select("key", "start", "variant")
    start = col("start")
    span = struct(
        (start + col("from")).alias("start"), (start + col("to")).alias("end")
    )
    return (
        salted_join(occurrences, variant_spans, ["variant"], spread_by="key")
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("spans"))
        .select("key", _merge_spans(col("spans")).alias("spans"))
    )


def _find_shared_excerpts(
    texts: DataFrame,
    method: WindowStrategy,
    choose: Callable[[np.ndarray], Anchors],
    save: SaveFn,
    known: DataFrame | None,
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their text and content hash."""
    with workspace(texts.sparkSession) as save_temp:
        segments = save_temp(
            map_chunks(
                texts, partial(_split_into_segments, method, choose), _SEGMENTS_SCHEMA
            )
        )
        anchor_counts = segments.groupBy("anchor").agg(F.sum("uses").alias("uses"))
        shared_anchors = anchor_counts.filter(col("uses") > 1).select("anchor")
        segments = _filter_by_anchors(segments.drop("uses"), shared_anchors)
        if known is not None:
            segments = save_temp(segments.distinct())
            segments = _filter_by_anchors(
                segments, _find_uncovered_anchors(known, segments, method.length)
            )
        sorted_segments = sort_array(collect_set(struct("start", "windows", "anchor")))
        segments_by_key = save_temp(
            segments.groupBy("key").agg(sorted_segments.alias("segments"))
        )
        joined = salted_join(texts, segments_by_key, ["key"], spread_by=None)
        excerpts = map_chunks(
            joined, partial(_extract_excerpts, method), _EXCERPTS_SCHEMA
        )
        return save(excerpts.withColumn("variant", content_hash(col("data"))))


def _filter_by_anchors(segments: DataFrame, anchors: DataFrame) -> DataFrame:
    return salted_join(segments, anchors, ["anchor"], "left_semi", spread_by="key")


def _find_uncovered_anchors(
    known: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return anchors of segments not contained in a ``known`` span; only these can add coverage."""
    combined = segments.unionByName(
        known.select("key", inline("spans")), allowMissingColumns=True
    )
    max_known_end = F.max("end").over(Window.partitionBy("key").orderBy("start"))
    is_uncovered = col("start") + col("windows") + (length - 1) > coalesce(
        max_known_end, lit(0)
    )
    return (
        combined.withColumn("beyond", is_uncovered)
        .filter("beyond")
        .select("anchor")
        .distinct()
    )


def _split_into_segments(
    method: WindowStrategy,
    choose: Callable[[np.ndarray], Anchors],
    chunk: pa.RecordBatch,
) -> Columns:
    units = method.units(Ragged.from_arrow(chunk["data"]))
    n_windows = np.maximum(units.lengths - method.length + 1, 0)
    if not n_windows.any():
        return [], [], [], [], []
    is_window_start = prefix_mask(units.lengths, n_windows)

    def find_anchor_changes(part: slice) -> tuple[np.ndarray, np.ndarray]:
        # An anchor spanning two parts is counted twice, which only causes an extra segment check.
        anchor_indices, hashes = choose(units.values[part])
        is_window = is_window_start[part][: len(anchor_indices)]
        positions = np.flatnonzero(
            is_window & (changes(anchor_indices) | changes(is_window))
        )
        return part.start + positions, hashes[anchor_indices[positions]].view(np.int64)

    parts = iter_overlapping_slices(len(units.values), method.length)
    change_positions, anchor = map(
        np.concatenate, zip(*map(find_anchor_changes, parts))
    )
    row = positions_to_rows(units.bounds, change_positions)
    start = change_positions - units.bounds[row]

    first_indices = np.flatnonzero(
        changes(row) | changes(anchor) | changes(start // _PERIODIC_WINDOWS)
    )
    row = row[first_indices]
    start = start[first_indices]
    anchor = anchor[first_indices]
    is_last = np.roll(changes(row), -1)
    end = np.where(is_last, n_windows[row], np.roll(start, -1))
    anchor_counts = (
        np.diff(first_indices, append=len(change_positions))
        * chunk["copies"].to_numpy()[row]
    )
    return chunk["key"].take(row), start, end - start, anchor, anchor_counts


def _extract_excerpts(method: WindowStrategy, chunk: pa.RecordBatch) -> Columns:
    start, windows, anchor = chunk["segments"].flatten().flatten()
    starts = start.to_pylist()
    ends = (start.to_numpy() + windows.to_numpy() + method.length - 1).tolist()
    counts = chunk["segments"].value_lengths().to_numpy()
    excerpts = []
    for text, count in zip(chunk["data"].to_pylist(), counts):
        row_slice = slice(len(excerpts), len(excerpts) + count)
        excerpts += method.excerpts(text, starts[row_slice], ends[row_slice])
    row = np.repeat(np.arange(len(chunk)), counts)
    return chunk["key"].take(row), start, anchor, chunk["copies"].take(row), excerpts


def _find_shard_repeats(method: WindowStrategy, shard: pa.RecordBatch) -> Columns:
    # A duplicated variant repeats in full, so only anchors with a single-copy variant need an index.
    anchor = shard["anchor"].to_numpy()
    needs_index = np.isin(anchor, anchor[shard["copies"].to_numpy() == 1])
    cases = [(_find_repeated_windows, needs_index), (_full_excerpt_spans, ~needs_index)]
    results = [
        find_spans(method, shard.filter(mask))
        for find_spans, mask in cases
        if mask.any()
    ]
    keys, starts, ends = zip(*results)
    return pa.concat_arrays(keys), np.concatenate(starts), np.concatenate(ends)


def _full_excerpt_spans(method: WindowStrategy, shard: pa.RecordBatch) -> Columns:
    lengths = method.units(Ragged.from_arrow(shard["data"])).lengths
    return shard["key"], np.zeros_like(lengths), lengths


def _find_repeated_windows(method: WindowStrategy, shard: pa.RecordBatch) -> Columns:
    classes = method.classes(Ragged.from_arrow(shard["data"]))
    is_window = prefix_mask(classes.lengths, classes.lengths - method.length + 1)
    copies = np.repeat(shard["copies"].to_numpy(), classes.lengths) * is_window
    is_repeated = np.bincount(classes.values, copies) > 1
    starts, ends, _ = find_runs(is_window & is_repeated[classes.values], classes.bounds)
    row = positions_to_rows(classes.bounds, starts)
    row_offset = classes.bounds[row]
    return (
        shard["key"].take(row),
        starts - row_offset,
        ends - row_offset + method.length - 1,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(spans, lambda span, i: _has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: _has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _has_gap(left: Column, right: Column) -> Column:
    return coalesce(left["end"] < right["start"], lit(True))
