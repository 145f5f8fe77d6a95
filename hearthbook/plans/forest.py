"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Uses pointer jumping: each iteration joins every node to its current ancestor and merges in that
ancestor's state. The distance covered doubles, so a chain of a million nodes takes twenty joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    countDistinct,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.sizes import is_broadcastable
from hearthbook.plans.skew import get_shuffle_partitions


@dataclass(frozen=True)
class AncestorTraversal:
    """The result of ``traverse_to_roots``.

    ``rooted`` has ``node``, ``level`` and ``path`` for the nodes that reach a root.
    ``hops[k]`` maps each ``node`` to its ``ancestor`` 2**k levels up.
    """

    rooted: DataFrame
    hops: list[DataFrame]


def traverse_to_roots(
    edges_df: DataFrame, label: str | None = None
) -> AncestorTraversal:
    """Follow the (``node``, ``parent``) edges up to the roots, whose parent is null.

    ``path`` lists the ``label`` values from the root down to the node, or is empty if no ``label``
    is given. Nodes in or below a cycle, or below a missing parent, are excluded from ``rooted``.
    """
    initial_df = edges_df.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).alias("length"),
        (array() if label is None else array(label))
        .cast("array<string>")
        .alias("path"),
    )
    at_root = col("ancestor").isNull()
    rooted_df = initial_df.filter(at_root)
    pending_df = initial_df.filter(~at_root)
    hops = []
    while True:
        next_df = checkpoint(
            _with_ancestor_state(pending_df, rooted_df.unionByName(pending_df)).select(
                "node",
                "above.ancestor",
                (col("length") + col("above.length")).alias("length"),
                concat("above.path", "path").alias("path"),
            )
        )
        max_rooted_length_expr = F.max(when(at_root, col("length")))
        max_length, pending_count = next_df.agg(
            max_rooted_length_expr, count_if(~at_root)
        ).first()
        if max_length:
            hops.append(pending_df.select("node", "ancestor"))
            rooted_df = rooted_df.unionByName(next_df.filter(at_root))
            pending_df = next_df.filter(~at_root)
        # Any deeper rooted node would have an ancestor at this iteration's maximum path length.
        if max_length != 2 ** len(hops) or not pending_count:
            return AncestorTraversal(
                rooted_df.select("node", (col("length") - 1).alias("level"), "path"),
                hops,
            )


def sum_subtrees(
    df: DataFrame,
    traversal: AncestorTraversal,
    group_cols: Sequence[str],
    measure_cols: Sequence[str],
) -> DataFrame:
    """Sum ``measure_cols`` over each rooted ``node`` and its descendants, per ``group_cols``.

    Any other columns of ``df`` are summed over the node's own rows only.

    Propagating each node's partial sum to its ancestors 1, 2, 4, ... levels up reaches every
    ancestor exactly once, without materializing the transitive closure.
    """
    sum_fields = [
        field for field in df.schema if field.name not in ("node", *group_cols)
    ]
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in sum_fields
    ]
    is_self = col("receiver") == col("node")
    self_only_exprs = {
        f.name: when(is_self, col(f.name))
        for f in sum_fields
        if f.name not in measure_cols
    }
    completed_df, pending_df = df.limit(0), df
    for hop_df in traversal.hops:
        joined_df = checkpoint(
            lookup_join(pending_df, hop_df, ["node"], "left", spread_by=None)
        )
        completed_df = completed_df.unionByName(
            joined_df.filter(col("ancestor").isNull()).drop("ancestor")
        )
        pending_df = (
            joined_df.filter(col("ancestor").isNotNull())
            .withColumn("receiver", explode(array("node", "ancestor")))
            .withColumns(self_only_exprs)
            .groupBy(col("receiver").alias("node"), *group_cols)
            .agg(*sum_exprs)
        )
    return (
        completed_df.unionByName(pending_df)
        .groupBy("node", *group_cols)
        .agg(*sum_exprs)
    )


def find_cycles(edges_df: DataFrame) -> DataFrame:
    """Return the nodes in or below a cycle, with ``cycle_id``, ``cycle_length`` and ``on_cycle``.

    ``cycle_id`` is the smallest node of the cycle that the node belongs to or leads into.
    """
    state_df = edges_df.filter(col("parent").isNotNull()).select(
        "node", col("parent").alias("ancestor"), col("node").alias("lowest")
    )
    prev_ancestor_count = None
    while True:
        # A node on an acyclic chain eventually has no matching ancestor and is dropped by the join.
        next_df = checkpoint(
            _with_ancestor_state(state_df, state_df).select(
                "node",
                "above.ancestor",
                least("lowest", "above.lowest").alias("lowest"),
                (col("above.lowest") < col("lowest")).alias("lowered"),
            )
        )
        state_df = next_df.drop("lowered")
        ancestor_count, updated_count = next_df.agg(
            countDistinct("ancestor"), count_if("lowered")
        ).first()
        # Once the set of ancestors stops shrinking, it contains exactly the nodes on cycles.
        if ancestor_count == prev_ancestor_count and not updated_count:
            break
        prev_ancestor_count = ancestor_count

    cycle_nodes_df = state_df.select(col("ancestor").alias("node")).distinct()
    members_df = state_df.join(cycle_nodes_df, "node").select(
        "node", col("lowest").alias("cycle_id")
    )
    lengths_df = members_df.groupBy("cycle_id").agg(
        count("*").cast("int").alias("cycle_length")
    )
    cycles_df = lookup_join(members_df, lengths_df, ["cycle_id"], spread_by="node")
    cycle_lookup_df = cycles_df.withColumnRenamed("node", "ancestor")
    return (
        lookup_join(state_df, cycle_lookup_df, ["ancestor"], spread_by="node")
        .join(cycle_nodes_df.withColumn("on_cycle", lit(True)), "node", "left")
        .select(
            "node",
            "cycle_id",
            "cycle_length",
            col("on_cycle").isNotNull().alias("on_cycle"),
        )
    )


def _with_ancestor_state(nodes_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Add the state of each node's ancestor as ``above``, dropping nodes without a match."""
    state_struct = struct(*(name for name in state_df.columns if name != "node"))
    ancestors_df = state_df.select(
        col("node").alias("ancestor"), state_struct.alias("above")
    )
    if is_broadcastable(nodes_df):
        # Few nodes are pending after the first iterations; broadcast them to avoid shuffling the rest.
        joined_df = broadcast(nodes_df).join(ancestors_df, "ancestor")
        return joined_df.coalesce(get_shuffle_partitions(nodes_df.sparkSession))
    return lookup_join(nodes_df, ancestors_df, ["ancestor"], spread_by="node")
