"""Round-trip tests for word-level tokenization, the block codec and the token store."""

import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from hearthbook.llm import queries, tokens
from hearthbook.llm.arrays import Ragged, lengths_to_bounds
from hearthbook.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from hearthbook.llm.token_store import read_token_store, write_token_store
from hearthbook.llm.tokens import Vocabulary, WordEncoder, vocabulary_path
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

FRAGMENTS = [*" \n\t\r.,'!aZs7é漢́  　\x85\x1cΣİ", "'ll", "<|endoftext|>", "the"]


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def encoder(name):
    return WordEncoder(tokenizer(name).to_str(), np.dtype("uint16"))


def assert_encoding_matches_reference(word_encoder, reference_tokenizer, texts):
    raw = [text.encode() for text in texts]
    data = Ragged(
        np.frombuffer(b"".join(raw), np.uint8), lengths_to_bounds([len(r) for r in raw])
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert word_encoder.encode(data).to_lists().to_pylist() == expected


def generate_skewed_ids(count):
    return np.minimum(np.random.default_rng(count).zipf(1.3, count), 999).astype(
        np.uint16
    )


def build_frequency_table(ids):
    return FrequencyTable.from_counts(np.bincount(ids, minlength=1000))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_word_level_encoding_matches_full_text_encoding(name, texts):
    assert_encoding_matches_reference(encoder(name), tokenizer(name), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_trailing_whitespace_is_encoded_independently_of_next_text(name):
    texts = ["", "\n\n", "0", "end\n\n", "", "next  ", "x", " ", "y \n"]
    assert_encoding_matches_reference(encoder(name), tokenizer(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    word_encoder = WordEncoder(prefix_tokenizer.to_str(), np.dtype("uint16"))
    assert_encoding_matches_reference(
        word_encoder, prefix_tokenizer, ["a, b.\nc", "", "d"]
    )


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 200)
    for seed in range(3):
        assert_encoding_matches_reference(
            encoder("byte_bpe_50k.json"), tokenizer(), [generate_text(seed, 100)]
        )


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 511, 512, 5_000, 1_300_000])
def test_block_supports_full_and_range_decoding(count):
    ids = generate_skewed_ids(count)
    table = build_frequency_table(ids)
    block = encode_block(ids, table)
    assert np.array_equal(decode_block(block, table), ids)
    start, stop = 2 * count // 3, 3 * count // 4
    assert np.array_equal(decode_block(block, table, start, stop), ids[start:stop])


def test_block_size_is_near_entropy_for_skewed_and_constant_ids():
    ids = generate_skewed_ids(200_000)
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(encode_block(ids, build_frequency_table(ids))) < 1.07 * entropy_bytes
    constant_ids = np.full(3_000, 7)
    block = encode_block(constant_ids, build_frequency_table(constant_ids))
    assert len(block) < 200
    assert np.array_equal(
        decode_block(block, build_frequency_table(constant_ids)), constant_ids
    )


def test_corruption_is_detected_and_does_not_affect_other_checkpoints():
    ids = generate_skewed_ids(5_000)
    table = build_frequency_table(ids)
    block = encode_block(ids, table)
    # Simulate corruption: a flipped byte, a truncated block and an invalid header.
    flipped = block[:-200] + bytes([block[-200] ^ 0xFF]) + block[-199:]
    for corrupted in (flipped, block[:-400], b"JUNK" + block[4:], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupted, table)
    assert np.array_equal(decode_block(flipped, table, 0, 100), ids[:100])


def test_rejects_id_missing_from_frequency_table():
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.array([1, 2]), build_frequency_table(np.array([1])))


def test_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path, crowded):
    documents = [
        (n * 7 % 60, generate_text(n, 5 * n)) for n in range(60)
    ] + make_edge_case_documents()
    vocabulary = Vocabulary.load(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    write_token_store(
        make_documents_df(spark, documents),
        f"{tmp_path}/store",
        vocabulary,
        block_tokens=900,
    )
    rows = read_token_store(spark, f"{tmp_path}/store").orderBy("start").collect()

    stored = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_multiset(stored) == to_multiset(
        (n, *tokenizer().encode(text or "").ids, 0) for n, text in documents
    )
    assert [row.start for row in rows] == list(
        lengths_to_bounds([row.n_tokens for row in rows])[:-1]
    )
    non_null_ids = sorted(n for n, _ in documents if n is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]


def test_empty_input_produces_empty_store(spark, tmp_path):
    vocabulary = Vocabulary.load(spark, vocabulary_path("byte_bpe_50k.json"), end_id=0)
    write_token_store(make_documents_df(spark, []), f"{tmp_path}/store", vocabulary)
    assert read_token_store(spark, f"{tmp_path}/store").collect() == []


def test_token_blocks_query_matches_reference_tokenizer(spark, small_folder):
    expected, start = [], 0
    for row in (
        spark.read.parquet(f"{small_folder}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ):
        ids = np.array([*tokenizer().encode(row.text).ids, 0], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(
        queries.token_blocks(spark, small_folder).collect()
    ) == to_multiset(expected)
