"""Benchmark contamination detection using q-gram filtering (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of ``n`` characters and a text within ``k`` edits of it share at
least ``n + 1 - q * (k + 1)`` q-grams, which lie on ``k + 1`` adjacent diagonals. Shared q-grams
are counted in overlapping diagonal bands. Only passages that reach this threshold in a band are
aligned, and only within that band. The filter has no false negatives.

The benchmark is indexed in shards of about ``INDEX_BYTES``, or a single item if that is larger.
Each shard is broadcast and requires one scan of the documents. A single shard needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from hearthbook.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    changes,
    prefix_mask,
    concat_ranges,
    positions_to_rows,
    iter_overlapping_slices,
)
from hearthbook.llm.rows import (
    nest_columns,
    document_key,
    text_bytes,
    deduplicate_columns,
    unnest_columns,
)
from hearthbook.llm.tasks import Columns, make_text_udf
from hearthbook.llm.text import SPACE, decode_code_points, fold_characters, hash_ngrams
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint

INDEX_BYTES = 2 * 2**20

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)

# Batch sizes for hit expansion and alignment within a task.
_MAX_HITS = 2**19
_MAX_ALIGNMENTS = 2**12

# Separator code points that never occur in normalized text.
_BETWEEN_DOCUMENTS, _BETWEEN_ITEMS = 0, 1


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching documents against benchmark items.

    A document matches an item if it contains any ``passage`` consecutive characters of it. Up to
    ``error_percent`` percent of them may be inserted, deleted or substituted, but always fewer than
    one in ``q``. Shorter items must match in full, and items under ``min_length`` are ignored.
    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    """

    passage: int = 80
    error_percent: int = 10
    min_length: int = 32
    q: int = 7

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.min_length <= self.passage <= 10_000
            or self.error_percent < 0
        ):
            raise ValueError("the rule needs 0 < q <= min_length <= passage <= 10,000")

    def max_edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(length * self.error_percent // 100, length // self.q - 1)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Match each full ``text`` against the benchmark, adding ``contaminated`` and ``matches``.

    ``matches`` has one entry per matched item: its ``item_id``, the edit distance (``edits``) of
    its best passage, and that passage's ``start`` and ``end`` offsets in the text. Ties go to the
    earliest passage, and ``start`` is accurate to within the edit distance.

    Null and empty texts never match, on either side, and an empty benchmark flags no documents.
    Benchmark items are deduplicated; null and duplicate IDs are reported as is. Other columns pass
    through.
    """
    matched_df = _with_matches(docs, benchmark, rule, index_bytes)
    return unnest_columns(
        matched_df, contaminated=size("matches") > 0, matches=sort_array("matches")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    return unnest_columns(
        _with_matches(docs, benchmark, rule, INDEX_BYTES).filter(size("matches") == 0)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, index_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    items = (
        deduplicate_columns(benchmark)
        .select(col("item_id").cast("bigint"), text_bytes())
        .distinct()
    )
    items = items.toDF("item_id", "data")
    n_shards = (
        items.agg(ceil(F.sum(octet_length("data")) / index_bytes)).first()[0] or 1
    )

    def build_shard_search(shard: int) -> tuple[Broadcast, Column]:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "data"), n_shards) == shard
        ).collect()
        index = spark.sparkContext.broadcast(QGramIndex(shard_items, rule))
        return (
            index,
            make_text_udf(spark, partial(_find_chunk_matches, index), _MATCHES_SCHEMA)(
                "data"
            )["matches"],
        )

    if n_shards == 1:
        return nest_columns(docs, data=text_bytes()).withColumn(
            "matches", build_shard_search(0)[1]
        )

    keyed_df = nest_columns(docs, key=document_key(), data=text_bytes())
    match_dfs = []
    for index, matches in map(build_shard_search, range(n_shards)):
        match_dfs.append(
            checkpoint(keyed_df.select("key", explode(matches).alias("match")))
        )
        index.destroy()
    matches_by_key = (
        reduce(DataFrame.union, match_dfs).groupBy("key").agg(collect_set("match"))
    )
    joined = lookup_join(
        keyed_df, matches_by_key.toDF("key", "matches"), ["key"], "left", spread_by=None
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def _find_chunk_matches(index: Broadcast, chunk: pa.RecordBatch) -> Columns:
    return [index.value.matches(Ragged.from_arrow(chunk["data"]))]


class QGramIndex:
    """An inverted index from q-gram hash to positions in the concatenated, normalized items."""

    def __init__(self, items: Sequence[tuple[int | None, bytes]], rule: MatchRule):
        self._rule = rule
        self._item_ids = [item_id for item_id, _ in items]
        item_bytes = Ragged.from_arrow(
            pa.array([data for _, data in items], pa.binary())
        )
        self._items, _ = _normalize_texts(
            decode_code_points(item_bytes), _BETWEEN_ITEMS, gap=1
        )
        lengths = self._items.lengths - 1
        self._passage = np.minimum(lengths, rule.passage)
        self._max_edits = rule.max_edits(self._passage)
        self._min_hits = self._passage + 1 - rule.q * (self._max_edits + 1)
        self._last_start = self._items.bounds[:-1] + lengths - self._passage
        self._fewest_hits = self._min_hits[lengths >= rule.min_length].min(
            initial=rule.passage
        )

        self._overlap = int(rule.max_edits(rule.passage))
        self._band_bits = self._overlap.bit_length() + 1
        self._band_width = 2**self._band_bits + self._overlap

        n_grams = np.where(lengths >= rule.min_length, lengths - rule.q + 1, 0)
        positions = np.flatnonzero(prefix_mask(self._items.lengths, n_grams))
        self._bucket_bits = min(len(positions).bit_length() + 3, 23)
        buckets = self._buckets(self._items.values)[positions]
        self._positions = positions[np.argsort(buckets, kind="stable")]
        bucket_sizes = np.bincount(buckets, minlength=2**self._bucket_bits)
        self._bucket_bounds = lengths_to_bounds(bucket_sizes).astype(np.int32)

    def matches(self, texts: Ragged) -> list[list[tuple[int | None, int, int, int]]]:
        """Return ``(item_id, start, end, edits)`` for every item matched in each UTF-8 text."""
        code_points = decode_code_points(texts)
        # The gap prevents a passage from spanning two documents, or a band from ending in two.
        normalized, keep_masks = _normalize_texts(
            code_points, _BETWEEN_DOCUMENTS, gap=self._band_width
        )
        best_scores = {}
        for segment in iter_overlapping_slices(
            len(normalized.values), self._rule.passage + self._overlap
        ):
            for hits in self._hits_by_band(normalized.values[segment], segment.start):
                self._verify(normalized, *self._candidates(hits), best_scores)

        matches = [[] for _ in range(len(texts))]
        get_source_offsets = cache(lambda row: np.flatnonzero(keep_masks[row]))
        for (row, item), score in best_scores.items():
            edits, end = divmod(int(score), 2**32)
            offsets = get_source_offsets(row)
            last = end - 1 - normalized.bounds[row]
            first, last = offsets.take(
                [last + 1 - self._passage[item], last], mode="clip"
            ).tolist()
            matches[row].append((self._item_ids[item], first, last + 1, edits))
        return matches

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        return (
            hash_ngrams(code_points, self._rule.q) >> (64 - self._bucket_bits)
        ).view(np.int64)

    def _candidates(
        self, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the band, start and edit distance lower bound of each passage with enough hits."""
        q, lag = self._rule.q, self._fewest_hits - 1
        hit_spans = hits[lag:] - hits[: max(len(hits) - lag, 0)]
        dense_idx = np.flatnonzero(hit_spans <= self._rule.passage - q)
        band, first_hit = np.divmod(hits[dense_idx], 2**32)
        item = positions_to_rows(self._items.bounds, first_hit)
        last_idx = dense_idx + self._min_hits[item] - 1
        last_hit = first_hit + hits.take(last_idx, mode="clip") - hits[dense_idx]
        min_start = np.maximum(
            last_hit + q - self._passage[item], self._items.bounds[item]
        )
        counts = np.minimum(first_hit, self._last_start[item]) - min_start + 1
        passages = _union_of_ranges(
            (band << 32) + min_start, counts * (last_idx < len(hits))
        )

        band, start = np.divmod(passages, 2**32)
        n_grams = self._passage[positions_to_rows(self._items.bounds, start)] - q + 1
        n_hits = np.searchsorted(hits, passages + n_grams) - np.searchsorted(
            hits, passages
        )
        return band, start, np.maximum(n_grams - n_hits + q - 1, 0) // q

    def _verify(
        self,
        texts: Ragged,
        band: np.ndarray,
        start: np.ndarray,
        min_edits: np.ndarray,
        best_scores: dict[tuple[int, int], int],
    ) -> None:
        """Align candidates and update ``best_scores``, the lowest ``edits << 32 | end`` per key.

        Keys are ``(text, item)`` index pairs. A copied item yields a candidate for each of its
        passages, so the one with the smallest lower bound is aligned first and the rest are pruned
        unless they could still improve the score.
        """
        item = positions_to_rows(self._items.bounds, start)
        length = self._passage[item]
        min_end = start + (band << self._band_bits) + length
        row = positions_to_rows(texts.bounds, min_end + self._band_width - 1)
        lower_bound = (min_edits << 32) + min_end

        def align_candidates(indices: np.ndarray) -> None:
            for offset in range(0, len(indices), _MAX_ALIGNMENTS):
                batch = indices[offset : offset + _MAX_ALIGNMENTS]
                edits, end = self._align(
                    texts.values, band[batch], start[batch], length[batch]
                )
                is_match = edits <= self._max_edits[item[batch]]
                keys = zip(
                    positions_to_rows(texts.bounds, end[is_match] - 1),
                    item[batch][is_match],
                )
                scores = (edits[is_match].astype(np.int64) << 32) + end[is_match]
                for key, score in zip(keys, scores):
                    best_scores[key] = min(score, best_scores.get(key, score))

        order = np.lexsort((lower_bound, item, row))
        is_first = changes(row[order]) | changes(item[order])
        align_candidates(order[is_first])
        current_scores = [
            best_scores.get(key, 2**62)
            for key in zip(row[order[is_first]], item[order[is_first]])
        ]
        can_improve = (
            lower_bound[order]
            < np.array(current_scores, np.int64)[np.cumsum(is_first) - 1]
        )
        align_candidates(order[~is_first & can_improve])

    def _hits_by_band(self, text: np.ndarray, offset: int) -> Iterator[np.ndarray]:
        """Yield shared q-grams as sorted ``band << 32 | item position``, in overlapping batches."""
        buckets = self._buckets(text)
        bucket_starts = self._bucket_bounds[buckets]
        counts = self._bucket_bounds[1:][buckets] - bucket_starts
        text_positions = np.flatnonzero(counts > 0)
        bucket_starts = bucket_starts[text_positions]
        counts = counts[text_positions]
        batch_starts = np.flatnonzero(
            changes(lengths_to_bounds(counts)[:-1] // _MAX_HITS)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(text_positions)]):
            batch = slice(start, end + self._rule.passage + self._overlap)
            item_positions = self._positions[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]
            diagonal = (
                np.repeat(offset + text_positions[batch], counts[batch])
                - item_positions
            )
            hits = (diagonal >> self._band_bits << 32) | item_positions
            in_previous_band = (diagonal & (2**self._band_bits - 1)) < self._overlap
            hits = np.append(hits, hits.compress(in_previous_band) - 2**32)
            hits.sort()
            # Deduplicate so each item q-gram counts once per band, even in periodic text.
            yield hits.compress(changes(hits))

    def _align(
        self, text: np.ndarray, band: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum banded edit distance and its end position in the text."""
        width = self._band_width
        max_length = int(length.max())
        text_start = start + (band << self._band_bits)
        positions = text_start + np.arange(max_length + width - 1)[:, None]
        text_chars = np.where(
            positions >= 0, text.take(positions, mode="clip"), _BETWEEN_DOCUMENTS
        )
        passage_chars = self._items.values.take(
            start + np.arange(max_length)[:, None], mode="clip"
        )

        costs = np.zeros((width, len(start)), np.int16)
        final_costs = costs.copy()
        for i in range(max_length):
            deletion_costs = costs[1:] + 1
            costs += text_chars[i : i + width] != passage_chars[i]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for n_inserts in (2**bit for bit in range(self._overlap.bit_length())):
                np.minimum(
                    costs[n_inserts:],
                    costs[:-n_inserts] + n_inserts,
                    out=costs[n_inserts:],
                )
            if (is_complete := length == i + 1).any():
                final_costs[:, is_complete] = costs[:, is_complete]
        return final_costs.min(axis=0), text_start + length + final_costs.argmin(axis=0)


def _normalize_texts(texts: Ragged, separator: int, gap: int) -> tuple[Ragged, Ragged]:
    """Return normalized texts, each padded with ``gap`` separators, and masks of kept characters."""
    chars = fold_characters(texts.values, "LMN")
    keep_mask, bounds = _collapse_separators(chars != SPACE, texts.bounds)
    chars = np.concatenate(
        [
            chars[s].compress(keep_mask[s])
            for s in iter_overlapping_slices(len(keep_mask))
        ]
    )
    padded = np.insert(chars, np.repeat(bounds[1:], gap), separator)
    return Ragged(padded, lengths_to_bounds(np.diff(bounds) + gap)), Ragged(
        keep_mask, texts.bounds
    )


def _collapse_separators(
    in_word: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask keeping words and the first separator between them, plus the new row bounds."""
    after_word = np.append(False, in_word)
    after_word[bounds] = False
    keep_mask = in_word | after_word[:-1]
    kept_positions = np.flatnonzero(keep_mask)
    kept_bounds = np.searchsorted(kept_positions, bounds)
    last_positions = kept_positions[kept_bounds[1:][np.diff(kept_bounds) > 0] - 1]
    trailing_separators = last_positions[~in_word[last_positions]]
    keep_mask[trailing_separators] = False
    return keep_mask, kept_bounds - np.searchsorted(trailing_separators, bounds)


def _union_of_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the ranges. Non-empty ranges must be sorted by start."""
    starts, ends = starts[counts > 0], (starts + counts)[counts > 0]
    starts[1:] = np.maximum(starts[1:], np.maximum.accumulate(ends)[:-1])
    return concat_ranges(starts, np.maximum(ends - starts, 0))
