"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hearthbook.llm.workspace import SaveFn
from hearthbook.plans.joins import lookup_join


def find_component_roots(edge_list: DataFrame, save: SaveFn) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node of its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in component size.
    A node's neighbours are only aggregated or used in salted joins, never collected into a list.
    """
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "node", "root"
    )
    edges = save(edges.distinct())
    while not _is_star_forest(edges):
        edges = save(_small_star(save(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = lookup_join(edges, min_neighbours, ["root"], "left", spread_by="node")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, ["node"], spread_by="root")
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
