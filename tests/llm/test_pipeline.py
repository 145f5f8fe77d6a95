"""Test the corpus pipeline on synthetic documents, edge cases and empty input."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hearthbook.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, read_documents
from hearthbook.llm.tokens import vocabulary_path
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    apply_word_edits,
    generate_text,
)

PASSAGE = generate_text(50, 60)
ITEM = generate_text(51, 30)
INPUT_DOCUMENTS = [
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300)),
    (3, apply_word_edits(generate_text(1, 300), 1, 2)),
    (4, f"{generate_text(4, 100)}.{PASSAGE}"),
    (5, f"{PASSAGE}!{generate_text(5, 100)}"),
    (6, f"{generate_text(6, 100)} {ITEM}"),
    (7, None),
    (8, ""),
    (9, "1 + 1 = 2"),
    (10, generate_text(10, 40_000)),
    (11, generate_text(11, 80)),
    (11, generate_text(11, 80)),
    (None, generate_text(12, 80)),
    (13, PASSAGE),
]
UNKNOWN_SCRIPT_DOCUMENT = (14, generate_text(14, 80, "east"), None, None, None)
EXPECTED_DOCUMENTS = [
    (1, generate_text(1, 300)),
    (4, f"{generate_text(4, 100)}."),
    (5, f"!{generate_text(5, 100)}"),
    (10, generate_text(10, 40_000)),
    (11, generate_text(11, 80)),
    (None, generate_text(12, 80)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "north", None, len(text or ""))
        for doc_id, text in INPUT_DOCUMENTS
    ]
    docs_df = create_literal_df(
        spark, [*rows, UNKNOWN_SCRIPT_DOCUMENT], DOCUMENTS_SCHEMA
    )
    docs_df.coalesce(2).write.parquet(f"{path}/documents.parquet")
    create_literal_df(spark, [(1, ITEM)], BENCHMARK_SCHEMA).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    docs_df = read_documents(spark, folder)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        extra_columns = [
            lit(1).alias(n)
            for n in (*CONFLICTING_COLUMN_NAMES, "score", "n_removed", "matches")
        ]
        stage(spark, docs_df.select("*", *extra_columns), folder).write.parquet(
            f"{tmp_path}/{name}"
        )
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        removed_rows = (
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")).collect()
        )
        docs_df, removed_by_stage[name] = output_df, sorted(
            doc_id for (doc_id,) in removed_rows
        )
    assert removed_by_stage == {
        "language_id": [7, 8, 9, 14],
        "near_duplicates": [2, 3, 11],
        "repeated_passages": [13],
        "decontamination": [6],
    }
    remaining_rows = docs_df.select("doc_id", "text", "n_chars").collect()
    assert to_multiset(remaining_rows) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in EXPECTED_DOCUMENTS
    )


def test_run_packs_exactly_the_remaining_documents(spark, folder, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    token_counts_df = (
        corpus_pipeline.run(spark, folder, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
    )
    assert to_multiset(token_counts_df.collect()) == to_multiset(
        (n, len(tokenizer.encode(t)) + 1) for n, t in EXPECTED_DOCUMENTS
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "manifest",
        "schedule",
        "sequences",
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    unlabelled_df = read_documents(spark, folder).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, unlabelled_df, folder)
    assert {row.doc_id for row in unlabelled_df.subtract(filtered_df).collect()} == {
        7,
        8,
        9,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert (
        stage(spark, create_literal_df(spark, [], DOCUMENTS_SCHEMA), folder).collect()
        == []
    )
