"""Category hierarchy paths, cycle detection and spending rollups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count

from hearthbook.functions.money import coalesce_zero, sum_or_zero
from hearthbook.functions.transactions import is_debit, transaction_month
from hearthbook.ledger import Ledger
from hearthbook.plans.forest import traverse_to_roots, find_cycles, sum_subtrees
from hearthbook.plans.joins import lookup_join

PATH_SEPARATOR = " > "


def category_hierarchy(ledger: Ledger) -> DataFrame:
    """Return each category connected to a root, with its ``full_path`` and zero-based ``level``.

    Categories in or below a cycle have no path and are excluded; see ``category_cycles``.
    """
    rooted_nodes = traverse_to_roots(
        _get_parent_edges(ledger), label="category_name"
    ).rooted
    return ledger.categories.join(
        _rename_node_to_category_id(rooted_nodes), "category_id"
    ).select(
        "category_id",
        "household_id",
        "category_name",
        "parent_category_id",
        "category_type",
        array_join("path", PATH_SEPARATOR).alias("full_path"),
        "level",
    )


def category_cycles(ledger: Ledger) -> DataFrame:
    """Return categories excluded from the hierarchy because their parent chain has a cycle."""
    cycles_df = _rename_node_to_category_id(find_cycles(_get_parent_edges(ledger)))
    return ledger.categories.join(cycles_df, "category_id").select(
        "category_id",
        "household_id",
        "category_name",
        "cycle_id",
        "cycle_length",
        "on_cycle",
    )


def category_rollup(ledger: Ledger) -> DataFrame:
    """Return monthly debit totals per category in the hierarchy, with and without descendants."""
    traversal = traverse_to_roots(_get_parent_edges(ledger))
    direct_spend = (
        ledger.transactions.filter(is_debit() & col("category_id").isNotNull())
        .groupBy(col("category_id").alias("node"), transaction_month())
        .agg(
            sum_or_zero("amount").alias("total_spend"), count("*").alias("total_count")
        )
        .withColumn("own_spend", col("total_spend"))
    )
    rollup_df = sum_subtrees(
        direct_spend, traversal, ["month"], ["total_spend", "total_count"]
    )
    hierarchy_df = ledger.categories.join(
        _rename_node_to_category_id(traversal.rooted), "category_id"
    )
    return lookup_join(
        _rename_node_to_category_id(rollup_df),
        hierarchy_df,
        ["category_id"],
        spread_by=None,
    ).select(
        "category_id",
        "household_id",
        "category_name",
        "level",
        "month",
        coalesce_zero("own_spend").alias("own_spend"),
        "total_spend",
        "total_count",
    )


def with_parent_name(categories: DataFrame) -> DataFrame:
    """Add ``parent_category``, the name of the direct parent, or null if there is none."""
    parents = categories.select(
        col("category_id").alias("parent_category_id"),
        col("category_name").alias("parent_category"),
    )
    return lookup_join(
        categories, parents, ["parent_category_id"], "left", spread_by="category_id"
    )


def filter_subcategories(categories: DataFrame) -> DataFrame:
    """Return categories with a non-null ``parent_category_id``."""
    return categories.filter(col("parent_category_id").isNotNull())


def _get_parent_edges(ledger: Ledger) -> DataFrame:
    return ledger.categories.withColumnsRenamed(
        {"category_id": "node", "parent_category_id": "parent"}
    )


def _rename_node_to_category_id(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "category_id")
