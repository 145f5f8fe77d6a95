"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, concat

from hearthbook.llm.fingerprints import (
    estimate_containment,
    merge_sketches,
    merge_sketches_by_group,
    downsample_sketch,
    sketch,
    with_fingerprints,
)
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import (
    apply_word_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

LEFT, RIGHT = "left", "right"


def make_shingles(text):
    words = split_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def sketch_pairs(spark, pairs, scale=8):
    pairs_df = create_literal_df(spark, pairs, "left string, right string")
    return pairs_df.select(
        [sketch(col(side), scale=scale).alias(side) for side in (LEFT, RIGHT)]
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_min_hash(spark):
    documents = (
        [(n, generate_text(n, n)) for n in range(30)]
        + [(30, "a b " * 50)]
        + make_edge_case_documents()
    )
    full_sketch = sketch(col("text"), scale=1)
    rows = with_fingerprints(
        make_documents_df(spark, documents).withColumnRenamed("size", "sketch")
    )
    rows = rows.withColumns(
        {"all": full_sketch, "coarser": downsample_sketch(full_sketch, 8)}
    ).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert len(row.all) == len(make_shingles(row.text))
        assert (
            row.sketch
            == row.coarser
            == ([h for h in row.all if h < 2**60] or row.all[:1])
        )
        assert row.fingerprint == ",".join(f"{h:X}" for h in row.sketch)


@pytest.mark.parametrize(("scale", "error"), [(1, 1e-9), (8, 0.12)])
def test_estimates_containment_for_texts_of_very_different_lengths(spark, scale, error):
    short_text = generate_text(1, 1_000)
    long_text = generate_text(2, 30_000)
    pairs = [
        (short_text, f"{long_text} {apply_word_edits(short_text, 1, edits)}")
        for edits in (0, 20, 100, 300)
    ]
    pairs += [(f"{long_text} {short_text}", short_text), (short_text, long_text)]
    result_df = sketch_pairs(spark, pairs, scale).select(
        estimate_containment(col(LEFT), col(RIGHT))
    )
    expected = [
        len(make_shingles(a) & make_shingles(b)) / len(make_shingles(a))
        for a, b in pairs
    ]
    assert [containment for (containment,) in result_df.collect()] == pytest.approx(
        expected, abs=error
    )
    assert result_df.first()[0] == 1.0


def test_empty_and_short_texts_match_only_identical_word_sequences(spark):
    pairs = [(None, " "), (None, "a"), ("a", None), ("a  b", "a\nb"), ("a b", "b a")]
    result_df = sketch_pairs(spark, pairs).select(
        estimate_containment(col(LEFT), col(RIGHT))
    )
    assert [containment for (containment,) in result_df.collect()] == [
        1.0,
        0.0,
        0.0,
        1.0,
        0.0,
    ]


def test_merged_sketch_equals_sketch_of_union(spark):
    pairs = [(generate_text(n, n), generate_text(50 + n, 40 - n)) for n in range(41)]
    left, right = col(LEFT), col(RIGHT)
    result_df = sketch_pairs(spark, pairs, scale=1).select(
        merge_sketches(downsample_sketch(left, 8), downsample_sketch(right, 4)),
        downsample_sketch(concat(left, right), 8),
    )
    assert all(merged == expected for merged, expected in result_df.collect())


def test_merge_by_group_returns_one_row_per_group_and_hash(spark):
    documents = [(n % 2 or None, generate_text(n // 4, 3 * n)) for n in range(20)]
    sketches_df = with_fingerprints(make_documents_df(spark, documents))
    expected = {
        (row.doc_id, h)
        for row in sketches_df.collect()
        for h in row.sketch
        if h < 2**60
    }
    assert sorted(
        map(str, map(tuple, merge_sketches_by_group(sketches_df, "doc_id").collect()))
    ) == sorted(map(str, expected))


def test_sketch_plan_has_no_python_udf_or_shuffle(spark):
    sketches_df = with_fingerprints(
        spark.range(0).select(col("id").cast("string").alias("text"))
    )
    plan = sketches_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert sketches_df.collect() == []
