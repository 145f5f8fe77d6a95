"""Exact Jaccard similarity self-join of word shingle sets using parity sketches.

1. Deduplicate identical sets. Prune a set if none of its fullest blocks occurs in another set,
   since it cannot have a match.
2. Keep the rarest blocks of each remaining set, as many as the pigeonhole principle requires.
   Blocks that are frequent because of boilerplate are thus used only by sets with few others.
3. Assign all sets that share a block to a hub, the most typical set among them. A set is assigned
   to a hub once, however many of its blocks map to it. Oversized hubs drop sets with too many
   exclusive shingles to match any other member, and are partitioned into tiles of bounded size.
4. Within each tile, filter candidate pairs by the Hamming distance of their sketches, then verify
   the remaining pairs against the full sets.

For clustering, each set is first compared only with its primary hub. This connects a group of
near-duplicates in linear time; a second pass compares only sets that are not yet connected.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.llm.arrays import Ragged, changes
from hearthbook.llm.components import find_component_roots
from hearthbook.llm.parity import JaccardSimilarity, Sketches, Tile
from hearthbook.llm.rows import (
    nest_columns,
    document_key,
    text_bytes,
    deduplicate_columns,
    unnest_columns,
)
from hearthbook.llm.tasks import Columns, map_chunks, map_groups
from hearthbook.llm.workspace import SaveFn, workspace
from hearthbook.plans.joins import lookup_join, salted_join
from hearthbook.plans.lineage import checkpoint
from hearthbook.plans.ranking import first_per_group

# A tile pairs two buckets of roughly this many shingles each. Small sets are given a minimum
# weight, which also bounds the number of sets per tile.
TILE_SHINGLES = 2**18
_MIN_WEIGHT = 256

_PROFILES_SCHEMA = (
    "key binary, doc_id bigint, set_key binary, n_shingles bigint, "
    "n_blocks bigint, blocks array<bigint>"
)
_SKETCHES_SCHEMA = (
    "set_no bigint, band int, size bigint, spare int, bits binary, blocks array<bigint>"
)
_TILE_ASSIGNMENTS_SCHEMA = (
    "tile bigint, set_no bigint, band int, size bigint, label bigint"
)
_EDGES_SCHEMA = "one bigint, other bigint, similarity double"


class SimilarPairs(NamedTuple):
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets.

    ``pairs`` lists each pair once, as ``doc_id``, ``other_id`` and ``similarity``; a set is
    represented by its minimum id. ``members`` has each input row's ``doc_id``, its
    ``representative_id`` and ``n_links``, the number of other rows similar to it.
    """

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Clusters are the connected components of the full-text similarity graph; the threshold is
    inclusive. ``component_id`` is the component's minimum ``doc_id``, or null if all its ids are
    null. A null or blank text forms a singleton component. Rows with duplicate ids are each
    compared by their own text. Other columns are ignored. ``tile_shingles`` does not affect the
    result.
    """
    clusters = _compute_clusters(docs, similarity, tile_shingles)
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``cluster_near_duplicates`` cluster.

    Rows with the same id and text are deduplicated. Otherwise, all texts without words are kept.
    """
    duplicate_keys = (
        _compute_clusters(docs, similarity, TILE_SHINGLES)
        .filter("is_surplus")
        .select("key")
    )
    rows = nest_columns(docs, key=document_key()).dropDuplicates(["key"])
    return unnest_columns(
        lookup_join(
            rows, duplicate_keys.distinct(), ["key"], "left_anti", spread_by=None
        )
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Find all similar pairs, not just enough to connect each cluster.

    Exact duplicates are not expanded into pairs, but a group of distinct near-duplicates produces
    a quadratic number of pairs. Edge cases are handled as in ``cluster_near_duplicates``.
    """
    with workspace(docs.sparkSession) as save:
        join = _SketchJoin(docs, similarity, tile_shingles, save)
        candidates = join.guests.withColumns(
            {"label": col("set_no"), "loose": lit(True)}
        )
        edges = save(
            join.verify(join.screen(join.tiles(candidates)), spanning=False).distinct()
        )
        symmetric_edges = edges.union(edges.select("other", "one", "similarity"))
        other_sets = join.sets.select("set_no", "least_id", "copies").toDF(
            "other", "other_id", "n"
        )
        enriched_edges = lookup_join(
            symmetric_edges, other_sets, ["other"], spread_by="one"
        )
        neighbors = save(enriched_edges.withColumnRenamed("one", "set_no"))
        unique_edges = neighbors.filter(col("set_no") < col("other"))
        ids = sort_array(array("least_id", "other_id"))
        pairs = lookup_join(
            unique_edges, join.sets, ["set_no"], spread_by="other"
        ).select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")
        neighbor_counts = neighbors.groupBy("set_no").agg(F.sum("n").alias("linked"))
        members = join.per_row(
            join.sets.join(neighbor_counts, "set_no", "left")
        ).select(
            "doc_id",
            coalesce("least_id", "doc_id").alias("representative_id"),
            (zeroifnull(col("copies") - 1) + zeroifnull("linked")).alias("n_links"),
        )
        return SimilarPairs(checkpoint(pairs), checkpoint(members))


def _compute_clusters(
    docs: DataFrame, similarity: JaccardSimilarity, tile_shingles: int
) -> DataFrame:
    with workspace(docs.sparkSession) as save:
        join = _SketchJoin(docs, similarity, tile_shingles, save)
        sets = save(_with_component_label(join.sets, join.roots(), "set_no", "label"))
        clusters = sets.groupBy("label").agg(
            F.min("least_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
            _key_of_min_doc_id("least_id").alias("kept_key"),
        )
        labels = sets.select("set_key", "label")
        set_clusters = lookup_join(labels, clusters, ["label"], spread_by="set_key")
        return checkpoint(
            join.per_row(set_clusters).select(
                "key",
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("component_size", lit(1)).alias("component_size"),
                (col("key") != col("kept_key")).alias("is_surplus"),
            )
        )


class _SketchJoin:
    """The materialized intermediate tables of a similarity self-join.

    ``sets`` has one row per distinct shingle set, identified by ``set_no``. ``guests`` holds the
    hub assignments: one row per set, band and hub to which the set is assigned.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: JaccardSimilarity,
        tile_shingles: int,
        save: SaveFn,
    ):
        self._similarity = similarity
        self._tile_shingles = tile_shingles
        self._save = save
        texts = deduplicate_columns(docs).select(
            document_key().alias("key"),
            col("doc_id").cast("bigint"),
            text_bytes().alias("data"),
        )
        self._profiles = save(
            map_chunks(texts, partial(_profile_documents, similarity), _PROFILES_SCHEMA)
        )
        self.sets = save(self._distinct_sets())

        candidate_sets = self.sets.filter("shares_a_block").select("key", "set_no")
        candidate_texts = salted_join(
            texts, candidate_sets, ["key"], spread_by=None
        ).select("set_no", "data")
        unique_texts = candidate_texts.dropDuplicates(["set_no"])
        shingle_fn = partial(_compute_shingle_sets, similarity)
        self._shingles = save(
            map_chunks(unique_texts, shingle_fn, "set_no bigint, data binary")
        )
        self._sketches = save(
            map_chunks(
                self._shingles, partial(_compute_sketches, similarity), _SKETCHES_SCHEMA
            )
        )
        self.guests = self._hopeful(
            save(self._guests_by_hub(save(self._rarest_blocks())))
        )

    def per_row(self, set_attributes: DataFrame) -> DataFrame:
        """Left join each input row to ``set_attributes`` on ``set_key``; empty sets get nulls."""
        rows = self._profiles.select("key", "doc_id", "n_shingles", "set_key")
        return lookup_join(
            rows, set_attributes.drop("key"), ["set_key"], "left", spread_by="key"
        )

    def roots(self) -> DataFrame:
        """Return the ``find_component_roots`` result for the similarity graph over ``set_no``."""
        is_hub = col("set_no") == col("hub")
        primary_assignments = first_per_group(
            self.guests, ["set_no", "band"], [desc("blocks"), "hub"]
        )
        star_assignments = primary_assignments.filter(~is_hub).unionByName(
            self.guests.filter(is_hub)
        )
        star_assignments = self._save(
            star_assignments.withColumns({"label": col("set_no"), "loose": is_hub})
        )
        star_edges = self.verify(self.tiles(star_assignments), spanning=True).drop(
            "similarity"
        )
        roots = find_component_roots(star_edges, self._save)

        labelled = _with_component_label(
            _with_component_label(self.guests, roots, "hub", "main"),
            roots,
            "set_no",
            "label",
        )
        labelled = self._save(labelled.withColumn("loose", col("label") != col("main")))
        remaining_edges = self.verify(
            self.screen(self.tiles(labelled)), spanning=True
        ).drop("similarity")
        return find_component_roots(roots.union(remaining_edges), self._save)

    def tiles(self, hub_assignments: DataFrame) -> DataFrame:
        """Assign sets to tiles so each ``loose`` set shares one with every other set in its hub."""

        def count_buckets(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, _weight()).otherwise(0)) / self._tile_shingles
            )

        is_loose = col("loose")
        n_loose = col("n_loose")
        n_settled = col("n_settled")
        hubs = hub_assignments.groupBy("hub", "band").agg(
            count_buckets(is_loose).alias("n_loose"),
            count_buckets(~is_loose).alias("n_settled"),
            count("*").alias("n"),
        )
        active_hubs = hubs.filter((n_loose > 0) & (col("n") > 1))
        set_hash = xxhash64("set_no")
        bucket = when(is_loose, pmod(set_hash, n_loose)).otherwise(
            n_loose + pmod(set_hash, n_settled)
        )
        n_replicas = when(is_loose, n_loose + n_settled).otherwise(n_loose)
        replicated = lookup_join(
            hub_assignments, active_hubs, ["hub", "band"], spread_by="set_no"
        ).select(
            "*",
            bucket.alias("own"),
            explode(sequence(lit(0), n_replicas - 1)).alias("met"),
        )
        # A tile compares all of its sets, so pair a bucket with itself only if it is the only one.
        replicated = replicated.filter(
            (col("own") != col("met")) | (n_loose + n_settled == 1)
        )
        pair_hash = xxhash64("hub", least("own", "met"), greatest("own", "met"))
        tile_id = shiftleft(pair_hash, 6).bitwiseOR(col("band"))
        return replicated.select(
            tile_id.alias("tile"), "set_no", "band", "size", "label"
        )

    def screen(self, places: DataFrame) -> DataFrame:
        """Prefilter tile assignments using only the sketches, so fewer full sets are fetched."""
        bits = self._sketches.select("set_no", "band", "bits")
        with_sketches = places.join(bits, ["set_no", "band"])
        return self._map_tiles(
            with_sketches,
            partial(_filter_candidates, self._similarity),
            _TILE_ASSIGNMENTS_SCHEMA,
        )

    def verify(self, places: DataFrame, spanning: bool) -> DataFrame:
        """Return each tile's edges between different labels: all, or only a ``spanning`` subset."""
        verify_fn = partial(_verify, self._similarity, spanning)
        return self._map_tiles(
            places.join(self._shingles, "set_no"), verify_fn, _EDGES_SCHEMA
        )

    def _map_tiles(self, places: DataFrame, work: partial, schema: str) -> DataFrame:
        return map_groups(
            places, "tile", work, schema, weight=col("size"), limit=TILE_SHINGLES
        )

    def _distinct_sets(self) -> DataFrame:
        set_hash = xxhash64("set_key").alias("tag")
        blocks = self._profiles.select(set_hash, explode("blocks").alias("block"))
        exclusive_counts = _count_exclusive_items(blocks, "block", "tag")
        sets = (
            self._profiles.filter(col("n_shingles") > 0)
            .groupBy("set_key", "n_blocks")
            .agg(
                F.min("doc_id").alias("least_id"),
                count("*").alias("copies"),
                _key_of_min_doc_id("doc_id").alias("key"),
            )
        )
        sets_with_counts = sets.select("*", set_hash).join(
            exclusive_counts, "tag", "left"
        )
        return sets_with_counts.select(
            monotonically_increasing_id().alias("set_no"),
            "set_key",
            "key",
            "least_id",
            "copies",
            (~col("n_unshared").eqNullSafe(col("n_blocks"))).alias("shares_a_block"),
        )

    def _rarest_blocks(self) -> DataFrame:
        """Return each sketch's shared blocks, excluding the ``spare`` most frequent ones.

        ``typical`` is the total frequency of the retained blocks and is used to choose hubs.
        """
        sketch_cols = ["set_no", "band", "size", "spare"]
        blocks = self._sketches.select(*sketch_cols, explode("blocks").alias("block"))
        shared_blocks = blocks.groupBy("block").count().filter(col("count") > 1)
        by_frequency = sort_array(collect_list(struct("count", "block")))
        rarest = F.slice(
            by_frequency, 1, greatest(F.size(by_frequency) - col("spare"), lit(0))
        )
        rarest_per_sketch = (
            salted_join(blocks, shared_blocks, ["block"], spread_by="set_no")
            .groupBy(*sketch_cols)
            .agg(rarest.alias("rarest"))
        )
        total_frequency = aggregate(
            "rarest.count", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return rarest_per_sketch.withColumn("typical", total_frequency).select(
            "set_no", "band", "size", "typical", explode("rarest.block").alias("block")
        )

    def _hopeful(self, hub_assignments: DataFrame) -> DataFrame:
        """Prune sets that share too few shingles to match even an oversized hub's smallest set.

        Without this, texts that fill in the same template differently would be compared pairwise.
        """
        hub_keys = ["hub", "band"]
        hub_sizes = hub_assignments.groupBy(hub_keys).agg(
            F.sum(_weight()).alias("n"), F.min("size").alias("least")
        )
        oversized_hubs = self._save(
            hub_sizes.filter(col("n") > 2 * self._tile_shingles).drop("n")
        )
        if oversized_hubs.isEmpty():
            return hub_assignments
        with_min_size = lookup_join(
            hub_assignments, oversized_hubs, hub_keys, "left", spread_by="set_no"
        )
        sets_to_check = self._shingles.join(
            with_min_size.filter(isnotnull("least")), "set_no", "left_semi"
        )
        shingles = map_chunks(
            sets_to_check, _explode_shingles, "set_no bigint, shingle bigint"
        )
        exclusive_counts = _count_exclusive_items(shingles, "shingle", "set_no")
        percent = self._similarity.percent
        size = col("size")
        max_overlap = size - zeroifnull("n_unshared")
        can_match = (100 + percent) * max_overlap >= percent * (size + col("least"))
        candidates = with_min_size.join(exclusive_counts, "set_no", "left").filter(
            isnull("least") | can_match | (col("set_no") == col("hub"))
        )
        return self._save(candidates.select(hub_assignments.columns))

    @staticmethod
    def _guests_by_hub(blocks: DataFrame) -> DataFrame:
        hubs = blocks.groupBy("block").agg(
            max_by("set_no", struct("typical", "set_no")).alias("hub"),
            count("*").alias("n"),
        )
        blocks_with_hub = lookup_join(
            blocks, hubs.filter(col("n") > 1), ["block"], spread_by="set_no"
        )
        return blocks_with_hub.groupBy("hub", "band", "set_no", "size").agg(
            count("*").alias("blocks")
        )


def _with_component_label(
    df: DataFrame, roots: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    joined = lookup_join(
        df, roots.toDF(node_col, label_col), [node_col], "left", spread_by="set_no"
    )
    return joined.withColumn(label_col, coalesce(label_col, node_col))


def _count_exclusive_items(df: DataFrame, item_col: str, owner_col: str) -> DataFrame:
    """Count the items exclusive to each owner as ``n_unshared``, omitting owners with none."""
    return (
        df.groupBy(item_col)
        .agg(F.min(owner_col).alias(owner_col), F.max(owner_col).alias("last_owner"))
        .filter(col(owner_col) == col("last_owner"))
        .groupBy(owner_col)
        .agg(count("*").alias("n_unshared"))
    )


def _weight() -> Column:
    return greatest("size", lit(_MIN_WEIGHT))


def _key_of_min_doc_id(id_col: str) -> Column:
    return min_by("key", struct(isnull(id_col), id_col, "key"))


def _profile_documents(similarity: JaccardSimilarity, chunk: pa.RecordBatch) -> Columns:
    sets = similarity.shingle_sets(Ragged.from_arrow(chunk["data"]))
    set_keys = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
    rows, bands = similarity.visits(sets.lengths)
    block_keys = Sketches(similarity, sets.take(rows), bands).fullest_keys()
    blocks = Ragged(
        block_keys.values,
        block_keys.bounds[np.searchsorted(rows, np.arange(len(sets) + 1))],
    )
    return (
        chunk["key"],
        chunk["doc_id"],
        set_keys,
        sets.lengths,
        blocks.lengths,
        blocks.to_lists(),
    )


def _compute_shingle_sets(
    similarity: JaccardSimilarity, chunk: pa.RecordBatch
) -> Columns:
    return (
        chunk["set_no"],
        similarity.shingle_sets(Ragged.from_arrow(chunk["data"])).to_binary(),
    )


def _explode_shingles(chunk: pa.RecordBatch) -> Columns:
    sets = Ragged.from_arrow(chunk["data"]).view(np.int64)
    return chunk["set_no"].take(sets.owners()), sets.values


def _compute_sketches(similarity: JaccardSimilarity, chunk: pa.RecordBatch) -> Columns:
    sets = Ragged.from_arrow(chunk["data"]).view(np.uint64)
    rows, bands = similarity.visits(sets.lengths)
    sketches = Sketches(similarity, sets.take(rows), bands)
    return (
        chunk["set_no"].take(rows),
        bands,
        sets.lengths[rows],
        sketches.n_blocks - sketches.n_needed,
        sketches.bits().to_binary(),
        sketches.keys.to_lists(),
    )


def _filter_candidates(
    similarity: JaccardSimilarity, places: pa.RecordBatch
) -> Columns:
    bits = Ragged.from_arrow(places["bits"]).view(np.uint64)
    is_candidate = np.concatenate(
        [tile.promising() for _, tile in _iter_tiles(similarity, places, bits)]
    )
    return (
        places.select(["tile", "set_no", "band", "size", "label"])
        .filter(is_candidate)
        .columns
    )


def _verify(
    similarity: JaccardSimilarity, spanning: bool, places: pa.RecordBatch
) -> Columns:
    sets = Ragged.from_arrow(places["data"]).view(np.uint64)
    set_ids = places["set_no"].to_pylist()
    bits = Sketches(similarity, sets, places["band"].to_numpy()).bits()
    edges = [
        (*sorted([set_ids[offset + left], set_ids[offset + right]]), jaccard)
        for offset, tile in _iter_tiles(similarity, places, bits)
        for left, right, jaccard in tile.links(
            Ragged(sets.values, sets.bounds[offset:]), spanning
        )
    ]
    return list(zip(*edges)) or [[], [], []]


def _iter_tiles(
    similarity: JaccardSimilarity, places: pa.RecordBatch, bits: Ragged
) -> Iterator[tuple[int, Tile]]:
    """Yield the starting row offset and the ``Tile`` for each tile in the batch."""
    sizes = places["size"].to_numpy()
    labels = places["label"].to_numpy().copy()
    bounds = [*np.flatnonzero(changes(places["tile"].to_numpy())).tolist(), len(places)]
    for start, end in zip(bounds, bounds[1:]):
        sketch_words = bits.values[bits.bounds[start] : bits.bounds[end]].reshape(
            end - start, -1
        )
        yield start, Tile(similarity, sketch_words, sizes[start:end], labels[start:end])
