"""Test rank-order language identification against a reference implementation and held-out data."""

from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from hearthbook.llm import queries
from hearthbook.llm.arrays import STRETCH
from hearthbook.llm.language import identify_language, learn_profiles
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

PROFILE_SIZE = 60
LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(5)
]


def build_ngram_profile(texts):
    counts = Counter()
    for text in texts:
        for word in regex.findall(
            r"[\p{L}\p{M}]+", "".join(c.lower()[0] for c in text)
        ):
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:PROFILE_SIZE]


def nearest(text, profiles):
    if not any(character.isalpha() for character in text or ""):
        return "und", 0.0
    doc_profile = build_ngram_profile([text])
    distance, lang = min(
        (
            sum(
                abs(profile.index(g) - rank) if g in profile else PROFILE_SIZE
                for rank, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "west"), ("1234", "west"), (generate_text(1, 50), None)]
    return learn_profiles(
        create_literal_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA),
        PROFILE_SIZE,
    )


def test_profiles_contain_most_frequent_ngrams_per_language(profiles):
    expected = {
        name: build_ngram_profile(t for t, lang in TRAINING_ROWS if lang == name)
        for name in SYLLABLES
    }
    assert profiles.ngrams == expected


def test_predicts_nearest_language_for_every_row(spark, profiles):
    documents = [
        (n, generate_text(50 + n, 3 + n, lang).title())
        for n in range(20)
        for lang in SYLLABLES
    ]
    documents += [*make_edge_case_documents(), (77, "́́")]
    predictions_df = identify_language(
        make_documents_df(spark, documents).withColumn("score", lit("x")), profiles
    )
    rows = predictions_df.collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert (row.lang_pred, row.score) == nearest(row.text, profiles.ngrams)
        assert row.data == row["a.b"] == "given"


def test_ngrams_spanning_chunk_boundaries_are_counted_once(spark):
    texts = [
        " " * (STRETCH - shift) + "abcd efgh" + "." * STRETCH + "ef"
        for shift in range(7)
    ]
    labelled_df = create_literal_df(
        spark, [(text, str(n)) for n, text in enumerate(texts)], LABELLED_SCHEMA
    )
    ngrams_by_lang = learn_profiles(labelled_df, PROFILE_SIZE).ngrams
    assert list(ngrams_by_lang.values()) == [
        build_ngram_profile(["abcd efgh ef"])
    ] * len(texts)


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = learn_profiles(
        create_literal_df(spark, [("kato", "b"), ("kato", "a")], LABELLED_SCHEMA)
    )
    row = identify_language(
        make_documents_df(spark, [(1, "Kato!")]), tied_profiles
    ).first()
    assert (row.lang_pred, row.score) == ("a", 1.0)


def test_handles_empty_documents_and_empty_training_data(spark, profiles):
    assert identify_language(make_documents_df(spark, []), profiles).collect() == []
    empty_profiles = learn_profiles(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(make_documents_df(spark, [(1, "kato")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_accuracy_on_held_out_documents(spark, medium_folder):
    ground_truth_df = spark.read.parquet(f"{medium_folder}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, medium_folder)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out_df.collect()]
    assert len(is_correct) > 200
    assert sum(is_correct) / len(is_correct) > 0.99
