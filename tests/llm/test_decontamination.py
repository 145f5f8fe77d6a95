"""Test q-gram filtering and banded alignment against brute-force edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import arrays, decontamination, queries
from hearthbook.llm.arrays import Ragged
from hearthbook.llm.decontamination import (
    QGramIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from hearthbook.llm.tables import BENCHMARK_SCHEMA, read_benchmark, read_documents
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEMS = [(n, generate_text(n, 30, "south")) for n in range(4)]


def normalized(text):
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def min_substring_edit_distance(passage, text):
    positions = np.arange(len(text) + 1)
    chars = np.array(list(text), str)
    costs = np.zeros(len(positions), int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def expected_edits(text, items, rule):
    edits_by_item = {}
    for item_id, item in enumerate(map(normalized, items)):
        size = min(len(item), rule.passage)
        passages = [item[start : start + size] for start in range(len(item) - size + 1)]
        edits = min(
            min_substring_edit_distance(passage, normalized(text))
            for passage in passages
        )
        if size >= rule.min_length and edits <= rule.max_edits(size):
            edits_by_item[item_id] = edits
    return edits_by_item


def assert_edits_match_reference(texts, items, rule):
    index = QGramIndex([(n, item.encode()) for n, item in enumerate(items)], rule)
    matches_per_text = index.matches(
        Ragged.from_arrow(pa.array([t.encode() for t in texts], pa.binary()))
    )
    actual = [
        {item_id: edits for item_id, _, _, edits in matches}
        for matches in matches_per_text
    ]
    assert actual == [expected_edits(text, items, rule) for text in texts]


def add_typos(text, seed, num_edits):
    rng, chars = random.Random(seed), list(text)
    edit_types = rng.choice(["i", "d", "r", "idr"])
    for pos in (rng.randrange(len(text) - num_edits) for _ in range(num_edits)):
        chars[pos : pos + 1] = {"i": ["x", chars[pos]], "d": [], "r": ["x"]}[
            rng.choice(edit_types)
        ]
    return "".join(chars)


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.text("abB .", max_size=40), max_size=3)] * 2)
def test_matches_equal_brute_force_on_small_alphabet(texts, items):
    assert_edits_match_reference(
        texts, items, MatchRule(passage=12, error_percent=25, min_length=4, q=2)
    )


def test_adjacent_short_texts_match_independently():
    assert_edits_match_reference(
        ["kato nami"] * 9, ["kato nami"], MatchRule(min_length=7)
    )


@pytest.mark.parametrize("max_hits, stretch", [(2**19, 2**19), (40, 2**19), (2**19, 7)])
def test_matches_up_to_max_edits_regardless_of_chunking(monkeypatch, max_hits, stretch):
    monkeypatch.setattr(decontamination, "_MAX_HITS", max_hits)
    monkeypatch.setattr(arrays, "STRETCH", stretch)
    items = [generate_text(1, 30)[:90], generate_text(2, 30)[:45]]
    texts = [
        f"{generate_text(9, n)} {add_typos(items[n % 2], n, n // 4)} {generate_text(8, 3)}"
        for n in range(60)
    ]
    assert_edits_match_reference(
        [*texts, items[0][:45], items[0][45:]], items, MatchRule()
    )


@pytest.mark.parametrize("index_bytes", [2**20, 300])
def test_flags_and_drops_only_contaminated_documents(spark, index_bytes):
    prefix = f"{generate_text(7, 30_000)} — "
    contaminated_docs = [
        (1, prefix + BENCHMARK_ITEMS[0][1]),
        (2, BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n  ")),
        (
            2,
            f"{add_typos(BENCHMARK_ITEMS[2][1], 1, 9)} and {BENCHMARK_ITEMS[3][1][20:110]}",
        ),
        (None, generate_text(20, 30, "east")),
    ]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (None, generate_text(20, 30, "east")),
        (7, None),
        (8, ""),
        (9, "ka"),
    ]
    docs_df = make_documents_df(spark, contaminated_docs + make_edge_case_documents())
    benchmark_df = create_literal_df(spark, items, BENCHMARK_SCHEMA)
    rows = find_contamination(docs_df, benchmark_df, index_bytes=index_bytes).collect()

    assert len(rows) == docs_df.count()
    flagged = [
        (row.doc_id, *[m.item_id for m in row.matches])
        for row in rows
        if row.contaminated
    ]
    assert to_multiset(flagged) == to_multiset(
        [(1, 0), (2, 1), (2, 2, 3), (None, None)]
    )
    assert [row.matches for row in rows if row.doc_id == 1] == [
        [(0, len(prefix), len(prefix) + 80, 0)]
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df).select("doc_id", "text")
    assert to_multiset(clean_df.collect()) == to_multiset(make_edge_case_documents())


def test_handles_empty_benchmark_and_empty_documents(spark):
    empty_benchmark_df, benchmark_df = (
        create_literal_df(spark, items, BENCHMARK_SCHEMA)
        for items in ([], BENCHMARK_ITEMS)
    )
    assert (
        not find_contamination(
            make_documents_df(spark, BENCHMARK_ITEMS), empty_benchmark_df
        )
        .filter("contaminated")
        .collect()
    )
    assert not find_contamination(make_documents_df(spark, []), benchmark_df).collect()


def test_query_flags_exact_matches_and_requires_long_common_substring(
    spark, small_folder
):
    items = [
        normalized(row.text) for row in read_benchmark(spark, small_folder).collect()
    ]
    substrings = {item[n : n + 40] for item in items for n in range(len(item) - 39)}
    result_df = queries.benchmark_contamination(spark, small_folder)
    rows = result_df.join(read_documents(spark, small_folder), "doc_id").collect()
    assert any(row.contaminated for row in rows)
    for row in rows:
        text = normalized(row.text)
        assert (
            any(i in text for i in items)
            <= row.contaminated
            <= any(s in text for s in substrings)
        )
