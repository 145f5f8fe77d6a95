"""Cluster households by their spending distribution over category names.

Category cardinality is unbounded, so k-means runs on a sparse representation: centroids are stored
in a table with one row per category name, and each iteration is a join and two aggregations.
Multiple runs with different initializations are computed together in each iteration.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    countDistinct,
    expr,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.money import sum_or_zero
from hearthbook.functions.transactions import is_debit
from hearthbook.ledger import Ledger
from hearthbook.operators.totals import with_category
from hearthbook.plans.joins import lookup_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.sources.tables import create_literal_df

# A single initialization can waste a segment on an outlier, so keep the best of several runs.
NUM_INITIALIZATIONS = 6
MAX_ITERATIONS = 20

# Stop once no run reduces its inertia (within-cluster sum of squares) by more than this fraction.
CONVERGENCE_TOLERANCE = 0.01


class _Centroids(NamedTuple):
    """Centroids of all k-means runs, indexed consecutively across runs.

    ``sums`` holds, per ``category_name``, an array of each segment's summed shares. ``sizes`` and
    ``lengths`` have one row per run and hold each segment's member count and squared centroid norm.
    """

    sums: DataFrame
    sizes: np.ndarray
    lengths: np.ndarray


def household_segments(
    ledger: Ledger, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each household's k-means ``segment`` and its ``distance`` from the centroid.

    A household's profile is the share of its positive debit spend in each category name.
    """
    profiles = checkpoint(_profiles(ledger))
    assignments = _assign_segments(profiles, num_segments, seed)
    members = lookup_join(
        profiles, assignments, ["household_id"], spread_by="category_name"
    )
    return _with_centroid_distances(checkpoint(members))


def _profiles(ledger: Ledger) -> DataFrame:
    spend_by_id = (
        ledger.transactions.filter(is_debit() & (col("amount") > 0))
        .groupBy("household_id", "category_id")
        .agg(sum_or_zero("amount").alias("spent"))
    )
    spend_by_name = checkpoint(
        with_category(spend_by_id, ledger.categories, "category_name")
        .groupBy("household_id", "category_name")
        .agg(sum_or_zero("spent").alias("spent"))
    )
    totals = spend_by_name.groupBy("household_id").agg(
        sum_or_zero("spent").alias("total_spent")
    )
    share = col("spent").cast("double") / col("total_spent")
    return lookup_join(
        spend_by_name, totals, ["household_id"], spread_by="category_name"
    ).select("household_id", "total_spent", "category_name", share.alias("share"))


def _assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign segments from the run with the most non-empty segments, then the lowest inertia."""
    sum_of_squares = profiles.agg(F.sum(F.pow("share", 2))).first()[0]
    if sum_of_squares is None:
        return profiles.select("household_id", lit(0).alias("segment"))
    centroids, inertia = _init_centroids(profiles, num_segments, seed), np.full(
        NUM_INITIALIZATIONS, np.inf
    )
    for _ in range(MAX_ITERATIONS):
        assignments = _find_nearest_centroids(profiles, centroids).select(
            "household_id", "nearest.segment"
        )
        centroids, prev_inertia = (
            _compute_centroids(profiles, assignments, num_segments),
            inertia,
        )
        inertia = (
            sum_of_squares - (centroids.sizes * centroids.lengths).sum(axis=1)
        ).round(9)
        if (prev_inertia - inertia <= CONVERGENCE_TOLERANCE * inertia).all():
            break
    best_run = min(
        range(NUM_INITIALIZATIONS),
        key=lambda run: (-np.count_nonzero(centroids.sizes[run]), inertia[run]),
    )
    return assignments.select("household_id", col("segment")[best_run].alias("segment"))


def _init_centroids(profiles: DataFrame, num_segments: int, seed: int) -> _Centroids:
    """Initialize with k-means++: sample households by squared distance to the nearest centroid."""
    sampled, centroids = {}, None
    for segment in range(num_segments):
        if centroids is None:
            distances = profiles.select(
                "household_id", lit([1.0] * NUM_INITIALIZATIONS).alias("distance")
            )
        else:
            distances = _find_nearest_centroids(profiles, centroids).select(
                "household_id", "nearest.distance"
            )
        sample_exprs = []
        for run in range(NUM_INITIALIZATIONS):
            hash_value = xxhash64("household_id", lit([seed, segment, run]))
            uniform = (shiftrightunsigned(hash_value, 12) + 0.5) / 2**52
            priority = col("distance")[run] / -log(uniform)
            sample_exprs.append(F.max(struct(priority, "household_id"))["household_id"])
        for run, household_id in enumerate(distances.agg(*sample_exprs).first()):
            segment_by_run = sampled.setdefault(
                household_id, [None] * NUM_INITIALIZATIONS
            )
            segment_by_run[run] = (
                segment if segment_by_run[run] is None else segment_by_run[run]
            )
        assignments = create_literal_df(
            profiles.sparkSession,
            list(sampled.items()),
            "household_id bigint, segment array<int>",
        )
        centroids = _compute_centroids(profiles, assignments, num_segments)
    return centroids


def _compute_centroids(
    profiles: DataFrame, assignments: DataFrame, num_segments: int
) -> _Centroids:
    """Compute centroids from ``assignments``, whose ``segment`` array has one entry per run."""
    indices = range(NUM_INITIALIZATIONS * num_segments)
    share_exprs = [
        f"sum(if(segment[{i // num_segments}] = {i % num_segments}, share, 0))"
        for i in indices
    ]
    sums = checkpoint(
        lookup_join(profiles, assignments, ["household_id"], spread_by="category_name")
        .groupBy("category_name")
        .agg(array(*map(expr, share_exprs)).alias("sums"))
    )
    # Each household's shares sum to 1, so a segment's shares sum to its member count.
    total_exprs = [f"sum(pow(sums[{i}], {power}))" for power in (1, 2) for i in indices]
    sizes, sum_of_squares = np.reshape(
        sums.selectExpr(*total_exprs).first(), (2, NUM_INITIALIZATIONS, num_segments)
    )
    return _Centroids(
        sums, sizes.round(), sum_of_squares / np.maximum(sizes.round(), 1) ** 2
    )


def _find_nearest_centroids(profiles: DataFrame, centroids: _Centroids) -> DataFrame:
    """Return each household's ``nearest`` array of (squared ``distance``, ``segment``) per run."""
    num_segments = centroids.sizes.shape[1]
    dot_products = [
        expr(f"sum(share * sums[{i}])") for i in range(centroids.sizes.size)
    ]
    sizes, squared_norms = (
        lit(values.ravel()) for values in (centroids.sizes, centroids.lengths)
    )

    def build_candidate(dot_product: Column, i: Column) -> Column:
        distance = (
            col("own_length") - 2 * try_divide(dot_product, sizes[i]) + squared_norms[i]
        )
        distance_or_inf = coalesce(distance, lit(float("inf")))
        return struct(
            distance_or_inf.alias("distance"), (i % num_segments).alias("segment")
        )

    run_offsets = lit(
        list(range(1, NUM_INITIALIZATIONS * num_segments + 1, num_segments))
    )
    nearest = transform(
        run_offsets, lambda offset: array_min(F.slice("options", offset, num_segments))
    )
    return (
        lookup_join(
            profiles,
            centroids.sums,
            ["category_name"],
            "left",
            spread_by="household_id",
        )
        .groupBy("household_id")
        .agg(
            F.sum(F.pow("share", 2)).alias("own_length"),
            array(dot_products).alias("products"),
        )
        .withColumn(
            "options",
            transform("products", lambda p, i: build_candidate(zeroifnull(p), i)),
        )
        .select("household_id", nearest.alias("nearest"))
    )


def _with_centroid_distances(members: DataFrame) -> DataFrame:
    """Compute each household's exact Euclidean distance from its segment's centroid.

    The squared distance is the centroid's squared norm (its squared distance from a zero vector)
    plus a correction for each category the household uses, so profiles can stay sparse.
    """
    # sizes and squared_norms have one row per segment, so they are safe to broadcast.
    sizes = members.groupBy("segment").agg(
        countDistinct("household_id").alias("households")
    )
    centroids = (
        members.groupBy("segment", "category_name")
        .agg(F.sum("share").alias("shares"))
        .join(broadcast(sizes), "segment")
        .select(
            "segment",
            "category_name",
            (col("shares") / col("households")).alias("mean"),
        )
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(F.pow("mean", 2)).alias("squared_length")
    )
    correction = F.pow(col("share") - col("mean"), 2) - F.pow("mean", 2)
    squared_distance = greatest(col("squared_length") + col("correction"), lit(0.0))
    return (
        lookup_join(
            members, centroids, ["segment", "category_name"], spread_by="household_id"
        )
        .groupBy("household_id", "total_spent", "segment")
        .agg(F.sum(correction).alias("correction"))
        .join(broadcast(squared_norms), "segment")
        .select(
            "household_id",
            "total_spent",
            "segment",
            sqrt(squared_distance).alias("distance"),
        )
    )
