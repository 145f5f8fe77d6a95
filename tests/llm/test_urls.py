"""Test URL rules on hand-computed cases and trust propagation against its linear system."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hearthbook.llm import queries
from hearthbook.llm.tables import PAGES_SCHEMA
from hearthbook.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from hearthbook.sources.tables import create_literal_df
from tests.llm.corpus import to_multiset


def make_page(host, *linked_hosts):
    """Build a synthetic page row with a link to each of the linked hosts."""
    return (
        0,
        f"https://{host}/",
        "".join(f'<a href="http://{target}/x">x</a>' for target in linked_hosts),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("https://Shop.COM/A?b#c", "shop.com", "/A", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://a.net/fr/?u=http://b.com/", "a.net", "/fr/", "net/fr/", BLOCK),
        ("http://a.net/fr/?u=http://b.com/", "a.net", "/fr/", "net/fr/", BLOCK),
        ("http://a.net/de/", "a.net", "/de/", None, BLOCK),
        ("http://b.net/de/", "b.net", "/de/", None, ALLOW),
        ("http://shop.com?/en/", "shop.com", "", None, ALLOW),
        ("http://É.com:80/\nx", "É.com:80", "/\nx", None, ALLOW),
        ("file:///es/", "", "/es/", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = create_literal_df(
        spark, [(None, case[0], None) for case in cases], PAGES_SCHEMA
    )
    name_collision_df = pages.withColumns(
        {name: lit(1) for name in ("host", "Rule", "row", "source")}
    )
    classified_df = classify_urls(name_collision_df, queries.URL_RULES)
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_multiset(cases)


def test_tied_rules_resolve_to_block_and_unknown_verdicts_are_rejected(spark):
    pages = create_literal_df(spark, [make_page("a.test")], PAGES_SCHEMA)
    conflicting_rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")]
    assert classify_urls(pages, conflicting_rules).first().verdict == BLOCK
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages, [Rule("maybe", "a.test")])


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        """<A class=x HREF='//B.test'><a href=https://c.test?q><a href="/local">"""
        """<a href="http://a.test/self"><img src="http://d.test/"><a data-href="http://e.test">"""
        f"""<a href="http://b.test/again">{"x" * 500_000}<a href="http://f.test">"""
    )
    pages = create_literal_df(
        spark, [(1, "http://a.test/", html), (2, None, html)], PAGES_SCHEMA
    )
    assert to_multiset(extract_host_links(pages).collect()) == to_multiset(
        ("a.test", f"{n}.test") for n in "bcf"
    )


def test_distrust_propagates_along_backlinks_unless_outweighed_by_trust(spark):
    pages = [
        make_page("spam.test", "victim.test"),
        make_page("feeder.test", "spam.test"),
        make_page("second.test", "feeder.test"),
        make_page("reporter.test", "spam.test"),
        make_page("good.test", "reporter.test"),
        make_page("victim.test"),
        make_page("alone.test"),
    ]
    rules = [Rule(BLOCK, "spam.test"), Rule(ALLOW, "good.test")]
    blocked_df = classify_urls(
        create_literal_df(spark, pages, PAGES_SCHEMA), rules
    ).filter(col("verdict") == BLOCK)
    assert {row.host for row in blocked_df.collect()} == {
        "spam.test",
        "feeder.test",
        "second.test",
    }


def test_scores_match_exact_pagerank_with_salted_hubs(spark, crowded):
    rng, num_hosts = random.Random(3), 30
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)}
    links |= {(n, 0) for n in range(1, 20)} | {(1, n) for n in range(10, num_hosts)}
    seeds = np.zeros((num_hosts, 2))
    seeds[[1, 5], 0], seeds[[0, 7], 1] = (1, 0.5), (1, 0.25)
    scores = propagate_trust(
        create_literal_df(spark, sorted(links), "source int, target int"),
        create_literal_df(
            spark,
            [(n, *seeds[n]) for n in range(num_hosts)],
            "host int, trust double, distrust double",
        ),
        PropagationConfig(damping=0.4, tolerance=1e-4),
    )
    actual = np.zeros((num_hosts, 2))
    for host, *host_scores in scores.collect():
        actual[host] = host_scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for column, edges in enumerate([adjacency, adjacency.T]):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.4 * transition.T, seeds[:, column]
        )
        assert actual[:, column] == pytest.approx(expected, abs=2e-4)


def test_hub_split_across_adjacency_lists_distributes_weight_evenly(spark, crowded):
    num_links = 5_000
    links = spark.range(1, num_links + 1).select(
        col("id").alias("source"), lit(0).alias("target")
    )
    seeds = create_literal_df(
        spark, [(0, 0.0, 1.0)], "host long, trust double, distrust double"
    )
    scores = propagate_trust(links, seeds, PropagationConfig(damping=0.5))
    expected = [
        (0, 0.0, 1.0),
        *[(host, 0.0, 0.5 / num_links) for host in range(1, num_links + 1)],
    ]
    assert to_multiset(scores.collect()) == to_multiset(expected)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(create_literal_df(spark, [], PAGES_SCHEMA), []).collect() == []


def test_url_verdicts_query_classifies_every_page(spark, medium_folder):
    rows = queries.url_verdicts(spark, medium_folder).collect()
    assert len(rows) == spark.read.parquet(f"{medium_folder}/pages.parquet").count()
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert all(row.verdict == verdicts[row.rule] for row in rows if row.rule)
    assert {row.verdict for row in rows if not row.rule} == {ALLOW, BLOCK}
