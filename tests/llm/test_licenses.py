"""Test patience alignment and detection of license notices embedded in synthetic text."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthbook.llm import queries
from hearthbook.llm.license_templates import STANDARD_TEMPLATES, Template
from hearthbook.llm.licenses import patience_alignment, scan_licenses
from hearthbook.llm.tables import read_documents
from tests.llm.corpus import (
    apply_word_edits,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

MIT = " ".join(
    max((t.wording for t in STANDARD_TEMPLATES if t.license == "MIT"), key=len).split()
)


def longest_common_subsequence(text, template):
    lengths = [0] * (len(template) + 1)
    for word in text:
        prev_lengths = lengths.copy()
        for n, template_word in enumerate(template):
            lengths[n + 1] = max(
                lengths[n],
                prev_lengths[n + 1],
                prev_lengths[n] + (word == template_word),
            )
    return lengths[-1]


def scan(spark, texts, **options):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    return scan_licenses(docs_df, **options).orderBy("doc_id").collect()


@given(*[st.lists(st.integers(0, 8), max_size=30)] * 2)
def test_alignment_pairs_equal_words_in_order_and_fully_aligns_identical_texts(
    text, template
):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


def test_alignment_without_unique_words_uses_common_prefix_or_suffix():
    assert patience_alignment("abc" * 1_000, "abc") == [(0, 0), (1, 1), (2, 2)]
    assert patience_alignment("xabcabc", "abc") == [(4, 0), (5, 1), (6, 2)]


@given(*[st.lists(st.integers(0, 30), unique=True)] * 2)
def test_alignment_of_unique_words_is_longest_common_subsequence(text, template):
    assert len(patience_alignment(text, template)) == longest_common_subsequence(
        text, template
    )


def test_aligns_repeated_words_between_anchors():
    text = "x the cat and y the dog".split()
    template = "the cat and the dog".split()
    assert patience_alignment(text, template) == [
        (1, 0),
        (2, 1),
        (3, 2),
        (5, 3),
        (6, 4),
    ]


def test_identifies_every_standard_template(spark):
    prefix = f"{generate_text(1, 40, 'east')}\n"
    texts = [
        f"{prefix}{t.wording.strip()}\n{generate_text(2, 40)}"
        for t in STANDARD_TEMPLATES
    ]
    for template, row in zip(STANDARD_TEMPLATES, scan(spark, texts), strict=True):
        assert (row.license, row.category, row.coverage) == (*template[:2], 1.0)
        (notice,) = row.notices
        assert row.text[notice.start : notice.end] == template.wording.strip().rstrip(
            "."
        )


def test_edited_repeated_partial_and_scattered_notices(spark):
    words = MIT.split()
    edited, repeated, mixed, truncated, reversed_, scattered, other_version = scan(
        spark,
        [
            f"{generate_text(1, 50_000)} {apply_word_edits(MIT, 1, 8).upper()}",
            f"{MIT} {MIT} All rights reserved. All rights reserved.",
            f"Released under the MIT License. {generate_text(1, 9)} Pictures: CC BY-NC 4.0",
            " ".join(words[:45]),
            " ".join(reversed(words)),
            f"all {generate_text(1, 9)} rights {generate_text(2, 9)} reserved",
            "under the GNU General Public License, version 1",
        ],
    )
    assert edited.license == "MIT" and 0.85 < edited.coverage < 1
    assert [notice.coverage for notice in repeated.notices] == [1.0] * 4
    assert {notice.license for notice in mixed.notices} == {"MIT", "CC-BY-NC-4.0"}
    assert mixed.category == "restricted"
    assert truncated.notices == reversed_.notices == scattered.notices == []
    assert [notice.license for notice in other_version.notices] == ["LicenseRef-GPL"]


def test_breaks_ties_by_license_name(spark):
    tied_templates = [
        Template(name, "permissive", "do as you like") for name in ("B", "A")
    ]
    assert scan(spark, ["Do as you like!"], templates=tied_templates)[0].license == "A"


def test_rejects_template_missing_its_keywords(spark):
    with pytest.raises(ValueError, match="key words"):
        scan(
            spark,
            [],
            templates=[Template("A", "permissive", "do as you like", "please")],
        )


def test_finds_no_license_in_edge_cases_or_empty_input(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents()).withColumnRenamed(
        "size", "license"
    )
    rows = scan_licenses(docs_df).collect()
    results = [(row.license, row.coverage, row.category, row.notices) for row in rows]
    assert results == [(None, 0.0, None, [])] * len(make_edge_case_documents())
    assert scan(spark, []) == []


def test_query_matches_substring_search(spark, medium_folder):
    phrase_by_license = {
        "MIT": "under the mit license",
        "Apache-2.0": "apache license, version 2.0",
        "GPL-3.0": "general public license, version 3",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    result_df = queries.license_scan(spark, medium_folder)
    for row in result_df.join(read_documents(spark, medium_folder), "doc_id").collect():
        expected = {
            name
            for name, phrase in phrase_by_license.items()
            if phrase in row.text.lower()
        }
        assert {notice.license for notice in row.notices} == expected
