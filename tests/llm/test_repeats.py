"""Test byte- and word-level substring deduplication and their helpers against brute force."""

import hashlib
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.catalog import get_reference_sql
from hearthbook.llm import queries
from hearthbook.llm.arrays import STRETCH
from hearthbook.llm.substring_dedup import (
    WordWindows,
    recompress,
    remove_repeated_words,
)
from hearthbook.llm.suffix_dedup import (
    ByteWindows,
    bounded_lcp_array,
    remove_repeated_bytes,
    suffix_array,
)
from hearthbook.llm.text import mix64
from tests.llm.corpus import (
    to_multiset,
    apply_word_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

small_alphabet_sequences = st.lists(st.integers(1, 3), max_size=70)


def expected_keep_masks(texts, length):
    windows = [
        [text[n : n + length] for n in range(len(text) - length + 1)] for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    masks = [np.ones(len(text), bool) for text in texts]
    for mask, doc_windows in zip(masks, windows):
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                mask[start : start + length] = False
    return masks


def removed_spans(kept):
    runs = [
        list(positions) for _, positions in groupby(range(len(kept)), kept.__getitem__)
    ]
    return tuple(
        (positions[0], positions[-1] + 1)
        for positions in runs
        if not kept[positions[0]]
    )


def make_repetitive_corpus():
    passage = generate_text(1, 30, "south")
    original = generate_text(2, 150)
    texts = [
        f"{generate_text(10 + n, n)} {passage} {generate_text(100 + n, 40 - n)}"
        for n in range(40)
    ]
    texts += [apply_word_edits(original, seed, 3) for seed in range(10)]
    texts += [
        "ab " * 700,
        "ab cd ef " * 30,
        "é" * 20,
        f"{generate_text(3, 20)} x\n{generate_text(3, 20)}",
    ]
    texts += [
        generate_text(4, 20),
        generate_text(4, 20).replace(" ", " \t\n"),
        generate_text(4, 20).upper(),
    ]
    # These contain a duplicate passage only if a window crosses the document boundary.
    texts += [
        f"{generate_text(5, 30)} one two three four",
        f" five six seven eight {generate_text(6, 30)}",
    ]
    texts += ["one two three four five six seven eight"]
    # The shared byte range starts and ends in the middle of a multi-byte UTF-8 character.
    texts += [f"à{generate_text(7, 20)}é", f"Ġ{generate_text(7, 20)}è"]
    return list(enumerate(texts)) + make_edge_case_documents()


@given(small_alphabet_sequences, st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_array_match_brute_force(sequence, limit):
    text = [*sequence, 0]
    suffix_order = suffix_array(np.array(text, np.int16))
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:])
    ]
    actual = bounded_lcp_array(np.array(text, np.int16)[suffix_order - 1], limit)
    assert actual.tolist() == [0, *[min(length, limit) for length in lcp_lengths]]


@pytest.mark.parametrize("windows", [ByteWindows, WordWindows])
@settings(deadline=None, max_examples=300)
@given(
    small_alphabet_sequences,
    small_alphabet_sequences.filter(len),
    small_alphabet_sequences,
)
def test_window_anchor_is_independent_of_context(windows, prefix, window, suffix):
    def get_anchor(units, start):
        anchor_indices, anchor_hashes = windows(len(window)).anchors(
            mix64(np.array(units, np.uint64))
        )
        return anchor_hashes[anchor_indices[start]]

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


@given(small_alphabet_sequences.filter(len))
def test_recompressed_symbol_always_expands_to_same_words(sequence):
    expansions = {}
    for symbols in recompress(mix64(np.array(sequence, np.uint64)), rounds=12):
        for name, start, end in zip(symbols.name, symbols.start, symbols.end):
            assert (
                expansions.setdefault(name, sequence[start:end]) == sequence[start:end]
            )


@pytest.mark.parametrize("shard_bytes", [2**19, 300])
def test_removes_all_occurrences_of_repeated_bytes(spark, shard_bytes):
    documents = make_repetitive_corpus()
    texts = [(text or "").encode() for _, text in documents]
    expected = [
        (
            doc_id,
            len(text),
            int((~keep_mask).sum()),
            removed_spans(keep_mask),
            bytes(compress(text, keep_mask)),
        )
        for (doc_id, _), text, keep_mask in zip(
            documents, texts, expected_keep_masks(texts, 36)
        )
    ]
    rows = remove_repeated_bytes(
        make_documents_df(spark, documents), 36, shard_bytes
    ).collect()
    assert to_multiset(expected) == to_multiset(
        (r.doc_id, r.n_bytes, r.n_removed, tuple(r.removed_spans), r.kept_bytes)
        for r in rows
    )
    for row in rows:
        assert (row.text or "") == row.kept_bytes.decode(
            errors="ignore"
        ) or row.text == ""
        assert row.key == "given"
    assert [row.text for row in rows if row.doc_id in (60, 61)] == ["", ""]
    assert [row.text for row in rows if row.doc_id == 9001] == [None]


def test_shorter_repeats_are_reported_but_not_removed(spark):
    # The last document repeats only a substring of the passage removed from the previous two.
    passage = generate_text(8, 60)
    documents = [
        *make_repetitive_corpus(),
        (101, passage),
        (102, passage),
        (103, passage[100:130]),
    ]
    texts = [(text or "").encode() for _, text in documents]
    masks = zip(expected_keep_masks(texts, 36), expected_keep_masks(texts, 24))
    expected = [
        (
            doc_id,
            bytes(compress(text, keep_mask)),
            removed_spans(unique_mask),
            int((~unique_mask).sum()),
        )
        for (doc_id, _), text, (keep_mask, unique_mask) in zip(documents, texts, masks)
    ]
    rows = remove_repeated_bytes(
        make_documents_df(spark, documents), 36, 300, report_bytes=24
    ).collect()
    assert to_multiset(expected) == to_multiset(
        (r.doc_id, r.kept_bytes, tuple(r.repeated_spans), r.n_repeated) for r in rows
    )


@pytest.mark.parametrize("report_bytes", [0, 37])
def test_rejects_out_of_range_report_bytes(spark, report_bytes):
    with pytest.raises(ValueError, match="1 to 36 units"):
        remove_repeated_bytes(
            make_documents_df(spark, []), 36, report_bytes=report_bytes
        )


@pytest.mark.parametrize("shard_bytes", [2**19, 300])
def test_removes_all_occurrences_of_repeated_words(spark, shard_bytes):
    documents = make_repetitive_corpus()
    texts = [tuple(split_words(text)) for _, text in documents]
    expected = [
        (
            doc_id,
            len(text),
            int((~keep_mask).sum()),
            removed_spans(keep_mask),
            " ".join(compress(text, keep_mask)),
        )
        for (doc_id, _), text, keep_mask in zip(
            documents, texts, expected_keep_masks(texts, 8)
        )
    ]
    rows = remove_repeated_words(
        make_documents_df(spark, documents), 8, shard_bytes
    ).collect()
    assert to_multiset(expected) == to_multiset(
        (r.doc_id, r.n_words, r.n_removed, tuple(r.removed_spans), r.text) for r in rows
    )


def test_salted_joins_preserve_results(spark, crowded):
    documents = make_repetitive_corpus()[:50]
    masks = expected_keep_masks([tuple(text.split()) for _, text in documents], 8)
    rows = (
        remove_repeated_words(make_documents_df(spark, documents), 8)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row.removed_spans) for row in rows] == list(map(removed_spans, masks))


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []


def test_suffix_dedup_query_matches_brute_force(spark, small_folder):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet").collect()
    texts = [row.text.encode() for row in documents]
    expected = [
        (
            row.doc_id,
            len(text),
            int((~keep_mask).sum()),
            len(removed_spans(keep_mask)),
            hashlib.sha256(bytes(compress(text, keep_mask))).hexdigest(),
            int((~unique_mask).sum()),
        )
        for row, text, keep_mask, unique_mask in zip(
            documents,
            texts,
            expected_keep_masks(texts, 400),
            expected_keep_masks(texts, 250),
        )
    ]
    assert to_multiset(
        queries.suffix_dedup(spark, small_folder).collect()
    ) == to_multiset(expected)


def test_suffix_dedup_query_reports_repeats_below_removal_threshold(spark, tmp_path):
    passage = generate_text(1, 51)
    assert len(passage) < 400
    documents = [
        (1, f"({passage}) {generate_text(2, 90)}"),
        (2, f"[{passage}]"),
        (3, generate_text(3, 200)),
    ]
    docs_df = spark.createDataFrame(documents, "doc_id bigint, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.suffix_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated"
    )
    assert sorted(result_df.collect()) == [
        (1, 0, len(passage)),
        (2, 0, len(passage)),
        (3, 0, 0),
    ]


def test_substring_dedup_query_matches_reference_sql(spark, small_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(get_reference_sql(queries.substring_dedup)).fetchall()
    assert to_multiset(
        queries.substring_dedup(spark, small_folder).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "remove, gap", [(remove_repeated_bytes, ""), (remove_repeated_words, " ")]
)
def test_finds_repeat_spanning_chunk_boundary(spark, remove, gap):
    units = list(np.random.default_rng(1).bytes(STRETCH + 100).hex())
    start, end = STRETCH - 1, STRETCH + 35
    documents = [(1, gap.join(units)), (2, gap.join(units[start:end]))]
    actual = (
        remove(make_documents_df(spark, documents), 36)
        .select("doc_id", "removed_spans")
        .collect()
    )
    assert sorted(actual) == [(1, [(start, end)]), (2, [(0, 36)])]
