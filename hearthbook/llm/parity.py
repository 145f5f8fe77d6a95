"""Shingle sets, parity sketches, and pairwise comparison of candidate sets within a tile.

Each set is assigned to a size band (its size rounded up to a power of two) and replicated to any
band that could contain a larger similar set. Each band partitions the hash range into blocks. A
shingle toggles one of its block's sixteen bits, so the Hamming distance between two sketches is a
lower bound on the size of their sets' symmetric difference. A block's join key is the XOR of its
full shingle hashes, so unrelated sets do not collide by chance. Sets that differ in at most ``k``
shingles match in at least one of any ``k + 1`` blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthbook.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    changes,
    prefix_mask,
    concat_ranges,
)
from hearthbook.llm.text import hash_ngrams, lower_ascii, mix64, hash_words

_BLOCKS_PER_WORD = 4


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text with no words never matches.
    Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return the distinct shingle hashes of each UTF-8 text, in ascending order."""
        words = hash_words(lower_ascii(texts))
        padding = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        hashes = hash_ngrams(padded, self.shingle_words)
        is_valid = prefix_mask(words.lengths + padding, counts)[: len(hashes)]
        shingles = Ragged(mix64(hashes[is_valid]), lengths_to_bounds(counts))
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = changes(shingles.values) | changes(shingles.owners())
        return Ragged(
            shingles.values[is_first], lengths_to_bounds(is_first)[shingles.bounds]
        )

    def max_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets with this combined size."""
        return (100 - self.percent) * total_size // (100 + self.percent)

    def max_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set for each of the given set sizes."""
        return 100 * sizes // self.percent

    def visits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return arrays of set indices and bands, with one entry per band of each non-empty set."""
        rows = np.flatnonzero(sizes)
        min_band = _band(sizes[rows])
        max_band = _band(self.max_partner(sizes[rows]))
        return np.repeat(rows, max_band - min_band + 1), concat_ranges(
            min_band, max_band - min_band + 1
        )


class Sketches:
    """Block join keys and parity sketches for shingle sets, each assigned to one band."""

    def __init__(self, similarity: JaccardSimilarity, sets: Ragged, bands: np.ndarray):
        max_size = 1 << bands.astype(np.int64)
        # Use 1.5x the blocks the pigeonhole principle requires, so a set can skip its hottest keys.
        n_words = (
            3 * similarity.max_difference(2 * max_size) // 2
        ) // _BLOCKS_PER_WORD + 1
        self.n_blocks = n_words * _BLOCKS_PER_WORD
        max_match_size = np.minimum(max_size, similarity.max_partner(sets.lengths))
        self.n_needed = similarity.max_difference(sets.lengths + max_match_size) + 1

        self._sets, self._bands, self._bounds = (
            sets,
            bands,
            lengths_to_bounds(self.n_blocks),
        )
        block = (
            (sets.values >> 32).view(np.int64) * np.repeat(self.n_blocks, sets.lengths)
        ) >> 32
        block += np.repeat(self._bounds[:-1], sets.lengths)
        self._fullness = np.bincount(block, minlength=self._bounds[-1])

    @cached_property
    def keys(self) -> Ragged:
        """The join key of each block, which also incorporates its band and block index."""
        block_ids = concat_ranges(
            self._bands.astype(np.int64) << 48, self.n_blocks
        ).view(np.uint64)
        return Ragged(
            (self._xor(self._sets.values) ^ mix64(block_ids)).view(np.int64),
            self._bounds,
        )

    def fullest_keys(self) -> Ragged:
        """Return the ``n_needed`` keys with the most shingles. Similar sets share at least one."""
        inverted_counts = 255 - np.minimum(self._fullness, 255)
        sort_keys = np.sort(
            (self.keys.owners() << 48)
            | (inverted_counts << 40)
            | np.arange(len(inverted_counts))
        )
        top_indices = sort_keys[prefix_mask(self.n_blocks, self.n_needed)] & (2**40 - 1)
        return Ragged(self.keys.values[top_indices], lengths_to_bounds(self.n_needed))

    def bits(self) -> Ragged:
        """Return each set's parity sketch as 64-bit words."""
        bit_masks = np.uint16(1) << (self._sets.values & 15).astype(np.uint16)
        return Ragged(self._xor(bit_masks), self._bounds).view(np.uint64)

    def _xor(self, shingle_values: np.ndarray) -> np.ndarray:
        # The sets are sorted by hash, so each block's shingles are contiguous.
        prefix_xor = np.bitwise_xor.accumulate(np.insert(shingle_values, 0, 0))[
            lengths_to_bounds(self._fullness)
        ]
        return prefix_xor[:-1] ^ prefix_xor[1:]


@dataclass
class Tile:
    """Sets from one band, one sketch per row. Sets with the same label are not compared."""

    similarity: JaccardSimilarity
    bits: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    def promising(self) -> np.ndarray:
        """Return a mask of the sets with a candidate that passes the Hamming distance filter."""
        has_candidate = np.zeros(len(self.sizes), bool)
        for row in range(len(self.sizes) - 1):
            candidates = self._candidates_after(row)
            has_candidate[candidates] = True
            has_candidate[row] |= len(candidates) > 0
        return has_candidate

    def links(self, sets: Ragged, spanning: bool) -> Iterator[tuple[int, int, float]]:
        """Yield verified pairs and their similarity; if ``spanning``, only a spanning forest."""
        for row in range(len(self.sizes) - 1):
            for other in self._candidates_after(row).tolist():
                if self.labels[other] == self.labels[row]:
                    continue
                intersection = len(
                    np.intersect1d(sets[row], sets[other], assume_unique=True)
                )
                union = int(self.sizes[row] + self.sizes[other]) - intersection
                if 100 * intersection >= self.similarity.percent * union:
                    yield row, other, intersection / union
                    if spanning:
                        self.labels[self.labels == self.labels[other]] = self.labels[
                            row
                        ]

    def _candidates_after(self, row: int) -> np.ndarray:
        others = row + 1 + np.flatnonzero(self.labels[row + 1 :] != self.labels[row])
        distances = np.bitwise_count(self.bits[others] ^ self.bits[row]).sum(axis=1)
        max_distances = self.similarity.max_difference(
            self.sizes[others] + self.sizes[row]
        )
        return others[distances <= max_distances]


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)
