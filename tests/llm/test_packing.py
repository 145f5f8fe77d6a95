"""Test that tiered packing places each token once, fills sequences and balances training steps."""

import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthbook.llm import queries
from hearthbook.llm.packing import Piece, pack_documents, plan_sequences
from hearthbook.llm.tokens import Vocabulary, vocabulary_path
from tests.llm.corpus import make_documents_df, make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(
    st.lists(st.integers(1, 150)), st.sets(st.integers(1, 64), min_size=1, max_size=4)
)
def test_plan_places_each_token_once_and_fills_all_but_last_sequence(
    lengths, context_lengths
):
    plan = list(plan_sequences(lengths, context_lengths))
    placed_tokens = [
        (p.document, p.start + n)
        for _, pieces in plan
        for p in pieces
        for n in range(p.length)
    ]
    assert sorted(placed_tokens) == [
        (d, n) for d, length in enumerate(lengths) for n in range(length)
    ]
    padding = [
        context - sum(piece.length for piece in pieces) for context, pieces in plan
    ]
    assert min(padding, default=0) >= 0
    assert not any(padding[:-1])


def test_fills_gaps_from_shorter_tiers_without_unnecessary_splits():
    assert list(plan_sequences([13, 3, 2, 2], [4, 16])) == [
        (16, [Piece(13, 0, 0), Piece(3, 1, 0)]),
        (4, [Piece(2, 3, 0), Piece(2, 2, 0)]),
    ]


def test_packing_preserves_all_tokens_and_balances_replicas(
    spark, tmp_path, vocabulary, ids_of
):
    documents = [
        (n, generate_text(n, 1 + n % 40)) for n in range(200)
    ] + make_edge_case_documents()
    packed = pack_documents(
        make_documents_df(spark, documents), str(tmp_path), vocabulary, (32, 128), 4
    )
    rows = (
        packed.sequences.join(packed.schedule, "sequence_key")
        .orderBy("sequence_id")
        .collect()
    )

    token_counts = Counter()
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in row.pieces) <= row.context
        for piece in row.pieces:
            piece_tokens = ids[piece.offset : piece.offset + piece.length]
            token_counts.update(
                (piece.doc_id, *token) for token in enumerate(piece_tokens, piece.start)
            )
    assert token_counts == Counter(
        (n, *t) for n, text in documents for t in enumerate(ids_of(text))
    )

    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert rows == sorted(rows, key=lambda row: (row.context, row.attention_cost))
    steps = [list(step) for _, step in groupby(rows, lambda row: row.step)]
    assert all(len({row.context for row in step}) == 1 for step in steps)
    replica_loads = [
        [sum(r.context for r in step if r.replica == n) for n in range(4)]
        for step in steps
    ]
    assert sum(load != [128] * 4 for load in replica_loads) <= 2


def test_empty_input_returns_empty_manifest(spark, tmp_path, vocabulary):
    assert (
        pack_documents(make_documents_df(spark, []), str(tmp_path), vocabulary)
        .manifest()
        .collect()
        == []
    )


def test_query_returns_contiguous_pieces_with_valid_checksums(
    spark, small_folder, ids_of
):
    documents = spark.read.parquet(f"{small_folder}/documents.parquet").collect()
    ids_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in documents}
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.tiered_packing(spark, small_folder).orderBy("offset").collect()
    ):
        token_ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, ids_by_doc.values()))
    assert (
        sum(length not in (512, 1024, 2048) for length in sequence_lengths.values())
        <= 1
    )
