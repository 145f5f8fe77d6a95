"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import queries
from hearthbook.llm.arrays import Ragged, lengths_to_bounds
from hearthbook.llm.components import find_component_roots
from hearthbook.llm.jaccard import (
    _SketchJoin,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from hearthbook.llm.parity import JaccardSimilarity, Sketches
from hearthbook.llm.workspace import workspace
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import (
    to_multiset,
    apply_word_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def all_links(documents, similarity):
    shingle_sets = [
        make_shingles(text, similarity.shingle_words) for _, text in documents
    ]
    edges = []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            edges.append((i, j))
    return shingle_sets, edges


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted([labels[src], labels[dst]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def expected_clusters(documents, similarity):
    shingle_sets, edges = all_links(documents, similarity)
    labels = label_connected_components(len(documents), edges)
    for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(documents, labels)
            if other_label == label
        ]
        yield doc_id, len(shingles), min(
            (n for n in member_ids if n is not None), default=None
        ), len(member_ids)


def make_near_duplicate_corpus():
    texts = [
        apply_word_edits(generate_text(1, 200), seed, seed % 9) for seed in range(60)
    ]
    texts += [
        apply_word_edits(generate_text(size, size), n, n)
        for size in range(20, 150, 9)
        for n in (0, 1)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(300 + n, 2 + n)}" for n in range(30)
    ]
    edited_text = generate_text(3, 120)
    for step in range(25):
        texts.append(edited_text := apply_word_edits(edited_text, step, 1))
    texts += [
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "É",
        "é",
        generate_text(4, 50),
        generate_text(4, 50).upper(),
    ]
    # With 4-word shingles, the first pair has a Jaccard similarity of exactly 85%, the second just below.
    texts += [
        " ".join(f"{prefix}{n}" for n in range(k)) for prefix in "u" for k in (23, 20)
    ]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(k)) for prefix in "v" for k in (22, 19)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(30, 100)
)
def test_sketches_bound_symmetric_difference_and_similar_sets_share_a_key(
    overlap, left_only, right_only, percent
):
    hashes = np.random.default_rng(overlap).integers(
        2**64, size=left_only + overlap + right_only, dtype="u8"
    )
    sizes = np.array([left_only + overlap, overlap + right_only])
    sets = Ragged(
        np.append(np.sort(hashes[: sizes[0]]), np.sort(hashes[left_only:])),
        lengths_to_bounds(sizes),
    )
    similarity = JaccardSimilarity(percent=percent)
    bits = Sketches(similarity, sets, np.array([9, 9])).bits()
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= left_only + right_only
    if 100 * overlap >= percent * len(hashes):
        rows, bands = similarity.visits(sizes)
        keys = Sketches(similarity, sets.take(rows), bands).fullest_keys().values
        assert len(set(keys)) < len(keys)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(199, n) for n in range(100, 199)], (7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    with workspace(spark) as save:
        roots = find_component_roots(
            create_literal_df(spark, edges, "a bigint, b bigint"), save
        ).collect()
    assert to_multiset(roots) == to_multiset(
        row
        for row in enumerate(label_connected_components(300, edges))
        if row[0] != row[1]
    )


def test_clusters_are_connected_components_of_similarity_graph(spark):
    documents = make_near_duplicate_corpus() + make_edge_case_documents()
    similarity = JaccardSimilarity(4, 85)
    actual = cluster_near_duplicates(
        make_documents_df(spark, documents), similarity
    ).collect()
    assert to_multiset(actual) == to_multiset(expected_clusters(documents, similarity))


def test_tiling_and_salting_preserve_clusters(spark, crowded):
    documents = make_near_duplicate_corpus()
    similarity = JaccardSimilarity()
    actual = cluster_near_duplicates(
        make_documents_df(spark, documents), similarity, tile_shingles=1_000
    ).collect()
    assert to_multiset(actual) == to_multiset(expected_clusters(documents, similarity))


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark):
    documents = [
        (n, f"{generate_text(1, 200)} {generate_text(10 + n, 30, 'south')}")
        for n in range(300)
    ]
    with workspace(spark) as save:
        candidates_df = _SketchJoin(
            make_documents_df(spark, documents), JaccardSimilarity(), 2_000, save
        ).guests
        assert (
            max(
                count
                for *_, count in candidates_df.groupBy("hub", "band").count().collect()
            )
            < 16
        )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    documents = make_near_duplicate_corpus() + [(500, None)]
    similarity = JaccardSimilarity(3, 70)
    shingle_sets, edges = all_links(documents, similarity)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, documents), similarity, tile_shingles=2_000
    )
    first_index = [shingle_sets.index(shingles) for shingles in shingle_sets]
    assert to_multiset(pairs_df.collect()) == to_multiset(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if (first_index[a], first_index[b]) == (a, b)
    )
    degree = Counter(node for edge in edges for node in edge)
    expected = [
        (doc_id, documents[first_index[i]][0], degree[i])
        for i, (doc_id, _) in enumerate(documents)
    ]
    assert to_multiset(members_df.collect()) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    documents = [
        (None, text),
        (5, apply_word_edits(text, 1, 1)),
        (3, text),
        (3, text),
        (3, other_text),
    ]
    documents += [(None, generate_text(3, 9)), (8, None), (9, None)]
    actual = (
        drop_near_duplicates(make_documents_df(spark, documents))
        .select("doc_id", "text", "key")
        .collect()
    )
    assert to_multiset(actual) == to_multiset(
        (*document, "given") for document in documents[3:]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardSimilarity(percent=0)


def test_query_matches_brute_force(spark, medium_folder):
    docs_df = spark.read.parquet(f"{medium_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    expected = expected_clusters(docs_df.collect(), JaccardSimilarity(4, 85))
    assert to_multiset(
        queries.jaccard_classes(spark, medium_folder).collect()
    ) == to_multiset(expected)
