"""Test the query plan helpers against brute-force reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit

from hearthbook.plans import running
from hearthbook.plans.forest import traverse_to_roots, find_cycles, sum_subtrees
from hearthbook.plans.lineage import columnar_checkpoint
from hearthbook.plans.ranking import assign_ids, top_per_group
from hearthbook.plans.running import (
    Span,
    running_count,
    running_min,
    running_sum,
    with_running_aggregates,
)
from hearthbook.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_sorted_rows


def make_edges_df(spark, parents):
    return create_literal_df(spark, list(parents.items()), "node bigint, parent bigint")


def trace_ancestors(parents, node):
    """Return the path upward from `node` and what ended it: None, a missing node or a repeat."""
    visited = {}
    while node in parents and node not in visited:
        visited[node] = None
        node = parents[node]
    return list(visited), node


@pytest.fixture(scope="module")
def tangle():
    """Build a random parent map with roots, orphans and cycles, plus a long chain and cycle."""
    rng = random.Random(3)
    parents = {node: rng.choice([None, -1, *range(200)]) for node in range(200)}
    parents |= {1000: None} | {node: node - 1 for node in range(1001, 1300)}
    parents |= {node: 2000 + (node + 1) % 50 for node in range(2000, 2050)}
    return parents | {node: node + 1 for node in range(1900, 2000)} | {3000: 3000}


def test_traversal_and_subtree_sums_handle_any_depth(spark, tangle):
    traces = {node: trace_ancestors(tangle, node) for node in tangle}
    root_paths = {
        node: path for node, (path, stop_node) in traces.items() if stop_node is None
    }
    edges = make_edges_df(spark, tangle).withColumn("label", col("node").cast("string"))
    traversal = traverse_to_roots(edges, label="label")
    expected = [
        (node, len(path) - 1, [str(n) for n in reversed(path)])
        for node, path in root_paths.items()
    ]
    assert_same_rows(collect_sorted_rows(traversal.rooted), expected)

    unit_sizes = traversal.rooted.select("node", lit(1).alias("size"))
    expected_sizes = Counter(
        ancestor for path in root_paths.values() for ancestor in path
    )
    assert_same_rows(
        collect_sorted_rows(sum_subtrees(unit_sizes, traversal, [], ["size"])),
        expected_sizes.items(),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5])
def test_traversal_does_not_stop_early_when_graph_has_cycle(spark, length):
    parents = {0: None, 100: 100} | {node: node - 1 for node in range(1, length)}
    rooted = traverse_to_roots(make_edges_df(spark, parents)).rooted
    assert collect_sorted_rows(rooted, "node", "level") == [
        (node, node) for node in range(length)
    ]


def test_columnar_checkpoint_supports_column_pruning(spark):
    df = columnar_checkpoint(spark.range(3).withColumn("wide", lit("text"))).select(
        "id"
    )
    assert (
        "ReadSchema: struct<id:bigint>"
        in df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_find_cycles_handles_long_cycles_and_tails(spark, tangle):
    expected = []
    for node in tangle:
        path, stop_node = trace_ancestors(tangle, node)
        if stop_node in path:
            cycle = path[path.index(stop_node) :]
            expected.append((node, min(cycle), len(cycle), node in cycle))
    assert_same_rows(
        collect_sorted_rows(find_cycles(make_edges_df(spark, tangle))), expected
    )


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("listed_groups", [1, 1000])
def test_running_aggregates_are_exact_when_hot_keys_are_split(
    spark, monkeypatch, listed_groups
):
    monkeypatch.setattr(running, "MAX_HOT_KEYS", listed_groups)
    rng = random.Random(5)
    rows = [
        (rng.choice([0, 0, 1, n]), n, rng.choice([None, *range(9)])) for n in range(300)
    ]
    aggregates = {
        "before": running_sum(col("value"), Span.BEFORE),
        "lowest": running_min(col("value"), Span.THROUGH),
        "size": running_count(Span.WHOLE),
    }
    df = create_literal_df(spark, rows, "group int, position int, value int")
    expected = []
    for group, position, value in rows:
        group_rows = [row for row in rows if row[0] == group]
        preceding = [v for _, p, v in group_rows if p > position and v is not None]
        min_value = min((v for v in [*preceding, value] if v is not None), default=None)
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding) if preceding else None,
                min_value,
                len(group_rows),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            with_running_aggregates(df, ["group"], [desc("position")], aggregates)
        ),
        expected,
    )


@pytest.mark.usefixtures("crowded")
@pytest.mark.parametrize("files", [1, 13])
def test_assigned_ids_follow_sort_order_regardless_of_partitioning(spark, files):
    keys = sorted({-(2**63), 2**63 - 1, *(n**3 for n in range(-200, 800))})
    shuffled = random.Random(files).sample(keys, len(keys))
    df = create_literal_df(
        spark, [(key,) for key in shuffled], "key bigint"
    ).repartition(files)
    result = assign_ids(df, ["key"], "id", start=50)
    assert collect_sorted_rows(result) == [
        (key, row_id) for row_id, key in enumerate(keys, 50)
    ]


def test_top_per_group_requires_positive_limit(spark):
    with pytest.raises(ValueError, match="at least 1"):
        top_per_group(spark.range(1), ["id"], ["id"], 0)
