"""Scan documents for license notices using patience alignment.

Words that occur exactly once in both a text region and a template serve as anchors. Their longest
increasing subsequence is kept, and the gaps between them are aligned recursively, since more words
are unique within a gap. Coverage is the fraction of the template's words that are aligned.

Word counts give an upper bound on coverage, so only the few regions that could reach the
threshold are aligned. Documents are read once and never shuffled.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import takewhile
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthbook.llm.arrays import (
    Ragged,
    Runs,
    changes,
    unique_counts,
    positions_to_rows,
    find_runs,
)
from hearthbook.llm.license_templates import CATEGORIES, STANDARD_TEMPLATES, Template
from hearthbook.llm.rows import nest_columns, text_bytes, unnest_with_result
from hearthbook.llm.tasks import Columns, make_text_udf
from hearthbook.llm.text import SPACE, decode_code_points, fold_characters, hash_spans

_RESULT_SCHEMA = (
    "license string, coverage double, category string, notices array<struct<"
    "license: string, category: string, coverage: double, words: int, start: int, end: int>>"
)


class Notice(NamedTuple):
    """A template match with ``words`` aligned words in the code point range ``start:end``."""

    license: str
    category: str
    coverage: float
    words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each text's ``notices``, best first, and the best match's ``license`` and ``coverage``.

    Matching ignores case and punctuation. A notice must contain its template's keywords, and may
    include runs of other words that are short relative to the template. Overlapping notices are
    resolved by most aligned words, then highest coverage, then license name. ``category`` is the
    most restrictive among a document's notices. Texts with no match, including null or empty
    ones, get nulls, coverage 0 and no notices. Each row's full text is scanned independently, so
    ids, duplicate rows and other columns have no effect.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    scan_udf = make_text_udf(docs.sparkSession, scanner.scan, _RESULT_SCHEMA)
    return unnest_with_result(nest_columns(docs, data=text_bytes()), scan_udf("data"))


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, ascending in both indices."""
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        if not text_range or not template_range:
            continue
        text_index, template_index = _index_unique_words(
            text, text_range
        ), _index_unique_words(template, template_range)
        matches = [
            (pos, template_index[word])
            for word, pos in text_index.items()
            if word in template_index
        ]
        anchors = _longest_increasing_subsequence(matches) or _match_prefix_or_suffix(
            text, text_range, template, template_range
        )
        if anchors:
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(pairs)


# Cache alignments because the same notice appears verbatim in many documents.
_cached_alignment = lru_cache(maxsize=2**9)(patience_alignment)


def _index_unique_words(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _match_prefix_or_suffix(
    text: Sequence[Hashable],
    text_range: range,
    template: Sequence[Hashable],
    template_range: range,
) -> list[tuple[int, int]]:
    """Match a gap's common prefix, or else its suffix, as a fallback when it has no anchors."""

    def take_while_equal(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
        return sorted(takewhile(lambda pair: text[pair[0]] == template[pair[1]], pairs))

    return take_while_equal(zip(text_range, template_range)) or take_while_equal(
        zip(reversed(text_range), reversed(template_range))
    )


class _EncodedTemplate:
    """A template encoded as word ids from the scanner's vocabulary."""

    def __init__(
        self, template: Template, words: np.ndarray, keys: np.ndarray, coverage: float
    ):
        self.template = template
        self.words = tuple(words.tolist())
        self.keys = set(keys.tolist())
        if (
            template.category not in CATEGORIES
            or not self.words
            or self.keys - set(self.words)
        ):
            raise ValueError(
                f"{template.license} needs a known category and its key words"
            )
        self.uses = np.bincount(words, minlength=words.max() + 2)
        self.needed = max(ceil(round(coverage * len(words), 9)), 1)
        self.max_interruption = 3 + len(words) // 4

    def regions(
        self, words: np.ndarray, positions: np.ndarray, rows: np.ndarray
    ) -> Iterator[range]:
        """Return candidate regions that contain enough of the template's words close together."""
        match_indices = np.flatnonzero(self.uses.take(words, mode="clip") > 0)
        words = words[match_indices]
        positions = positions[match_indices]
        is_start = changes(rows[match_indices]) | (
            np.diff(positions, prepend=0) > self.max_interruption + 1
        )
        region_word_keys, counts = unique_counts(
            (np.cumsum(is_start) - 1) * len(self.uses) + words
        )
        region_ids, word_ids = np.divmod(region_word_keys, len(self.uses))
        is_candidate = (
            np.bincount(region_ids, np.minimum(counts, self.uses[word_ids]))
            >= self.needed
        )
        return map(
            range,
            positions[is_start][is_candidate],
            positions[np.roll(is_start, -1)][is_candidate] + 1,
        )

    def aligned(self, words: np.ndarray, region: range) -> Iterator[list[int]]:
        """Yield the positions of the aligned words for each template match in the region.

        A notice that appears twice in a region has no unique words to anchor on. Regions longer
        than the template are therefore also aligned from each occurrence of its first word.
        """
        windows = [region]
        if len(region) > len(self.words):
            start_offsets = np.flatnonzero(
                words[region.start : region.stop] == self.words[0]
            )
            windows += [
                region[offset : offset + len(self.words)] for offset in start_offsets
            ]
        for window in (window for window in windows if len(window) >= self.needed):
            is_short = len(window) <= 2 * len(self.words)
            align = _cached_alignment if is_short else patience_alignment
            pairs = align(tuple(words[window.start : window.stop].tolist()), self.words)
            if len(pairs) >= self.needed and self.keys <= {
                self.words[pos] for _, pos in pairs
            }:
                yield [window[pos] for pos, _ in pairs]


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        texts = [text.encode() for t in templates for text in (t.wording, t.key_words)]
        hashes, spans = _words(
            decode_code_points(Ragged.from_arrow(pa.array(texts, pa.binary())))
        )
        self._vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        encoded_texts = Ragged(word_ids, spans.bounds)
        self._patterns = [
            _EncodedTemplate(
                template, encoded_texts[2 * i], encoded_texts[2 * i + 1], min_coverage
            )
            for i, template in enumerate(templates)
        ]

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        matches_by_row = [set() for _ in range(len(chunk))]
        for row, notice in self._notices(
            decode_code_points(Ragged.from_arrow(chunk["data"]))
        ):
            matches_by_row[row].add(notice)
        notices_by_row = list(map(_drop_overlapping_notices, matches_by_row))
        return (
            [notices[0].license if notices else None for notices in notices_by_row],
            [notices[0].coverage if notices else 0.0 for notices in notices_by_row],
            [
                max((n.category for n in notices), key=CATEGORIES.index, default=None)
                for notices in notices_by_row
            ],
            [list(map(tuple, notices)) for notices in notices_by_row],
        )

    def _notices(self, texts: Ragged) -> Iterator[tuple[int, Notice]]:
        hashes, spans = _words(texts)
        word_ids = (
            pc.index_in(hashes, value_set=pa.array(self._vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        known_ids = word_ids[positions]
        rows = positions_to_rows(spans.bounds, positions)
        present_ids = set(np.unique(known_ids).tolist())
        for pattern in (
            pattern for pattern in self._patterns if pattern.keys <= present_ids
        ):
            for region in pattern.regions(known_ids, positions, rows):
                row = positions_to_rows(spans.bounds, region.start)
                for aligned_positions in pattern.aligned(word_ids, region):
                    yield row, Notice(
                        pattern.template.license,
                        pattern.template.category,
                        coverage=len(aligned_positions) / len(pattern.words),
                        words=len(aligned_positions),
                        start=int(
                            spans.starts[aligned_positions[0]] - texts.bounds[row]
                        ),
                        end=int(spans.ends[aligned_positions[-1]] - texts.bounds[row]),
                    )


def _words(texts: Ragged) -> tuple[np.ndarray, Runs]:
    """Tokenize into lowercased alphanumeric words; return their hashes and code point spans."""
    characters = fold_characters(texts.values, "LMN")
    spans = find_runs(characters != SPACE, texts.bounds)
    char_size = characters.itemsize
    return (
        hash_spans(
            characters.view(np.uint8), char_size * spans.starts, char_size * spans.ends
        ),
        spans,
    )


def _drop_overlapping_notices(notices: set[Notice]) -> list[Notice]:
    selected = []
    covered = bytearray(max((notice.end for notice in notices), default=0))
    ranked_notices = sorted(
        notices, key=lambda n: (-n.words, -n.coverage, n.license, n.end, -n.start)
    )
    for notice in ranked_notices:
        if not any(covered[notice.start : notice.end]):
            selected.append(notice)
            covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
    return selected
