"""Verify links within candidate clusters by exact Jaccard similarity on the full shingle sets.

A cluster that fits in one tile is processed there, returning only a spanning forest of its links.
Larger clusters are split into slices that are each compared with the anchor, which resolves most
members. Unresolved members with too many exclusive shingles to reach the similarity threshold are
pruned. Only the remaining members are compared with every slice.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starcast.llm.batches import (
    Batches,
    coalesce_batches,
    iter_groups,
    sizes_to_offsets,
)
from starcast.llm.shingles import Similarity, find_component_roots, weight
from starcast.operators.joins import lookup_join, prefilter_by_keys
from starcast.scratch import materialize
from starcast.session import shuffle_partitions

_SET_TYPE = "struct<doc_id: bigint, set_id: bigint>"
_FOREST_SCHEMA = (
    "cluster bigint, set_id bigint, doc_id bigint, root_set bigint, root_doc bigint"
)


def find_verified_links(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``struct<doc_id, set_id>`` pairs with the same connectivity as the verified links.

    Both inputs must be materialized. ``members`` has ``cluster``, ``set_id`` and ``size``, and
    ``sets`` has ``set_id``, ``doc_id``, ``size`` and ``shingles``.
    """
    cluster_stats = members.groupBy("cluster").agg(
        _required_slice_count(similarity).alias("slices"),
        F.min("size").alias("smallest"),
    )
    large_clusters = materialize(cluster_stats.filter("slices > 1"))
    sliced = lookup_join(members, large_clusters, "cluster").withColumn(
        "tile", _assign_slice_id("slices")
    )
    anchors = large_clusters.select(
        "cluster",
        F.col("cluster").alias("set_id"),
        _explode_slice_ids("slices", "tile"),
    )
    forest = _build_spanning_forest(
        sliced.select(*anchors.columns).union(anchors), sets, similarity
    )
    if not large_clusters.isEmpty():
        large_cluster_members = materialize(sliced.filter("slices > 1"))
        member_sets = prefilter_by_keys(sets, large_cluster_members, "set_id")
        forest = forest.union(
            _link_remaining_members(
                large_cluster_members, forest, member_sets, similarity
            )
        )
    endpoints = struct("doc_id", "set_id"), struct("root_doc", "root_set")
    return forest.select(
        *(
            col.cast(_SET_TYPE).alias(name)
            for col, name in zip(endpoints, ("one", "other"))
        )
    )


def _link_remaining_members(
    members: DataFrame, forest: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each large cluster's unresolved candidates with all of its other members."""
    member_keys = ["cluster", "set_id"]
    resolved = forest.filter("root_set = cluster")
    unresolved = members.filter("set_id != cluster").join(resolved, member_keys, "anti")
    max_intersection = F.col("size") - coalesce("private", lit(0))
    min_union = (
        F.col("size") + greatest("smallest", max_intersection) - max_intersection
    )
    candidates = materialize(
        unresolved.join(_count_exclusive_shingles(members, sets), member_keys, "left")
        .filter(100 * max_intersection >= similarity.percent * min_union)
        .select(*member_keys, "size", "slices")
    )
    if candidates.isEmpty():
        return forest.limit(0)

    band_counts = materialize(
        candidates.groupBy("cluster").agg(
            _required_slice_count(similarity).alias("bands")
        )
    )
    candidate_tiles = lookup_join(candidates, band_counts, "cluster", "inner").select(
        *member_keys,
        "bands",
        _assign_slice_id("bands").alias("band"),
        _explode_slice_ids("slices", "tile")
    )
    member_tiles = lookup_join(members, band_counts, "cluster", "inner").select(
        *member_keys, "bands", _explode_slice_ids("bands", "band"), "tile"
    )
    tiles = candidate_tiles.union(member_tiles).selectExpr(
        *member_keys, "tile * bands + band AS tile"
    )
    return _build_spanning_forest(tiles, sets, similarity)


def _count_exclusive_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Count each member's shingles that occur in neither the anchor nor another cluster member."""
    anchors = sets.selectExpr("set_id AS cluster", "shingles AS common")
    anchors = materialize(
        anchors.join(members.select("cluster").distinct(), "cluster", "semi")
    )
    member_sets = members.select("cluster", "set_id").join(sets, "set_id")
    return (
        lookup_join(member_sets, anchors, "cluster", "inner")
        .selectExpr(
            "cluster", "set_id", "explode(array_except(shingles, common)) AS shingle"
        )
        .groupBy("cluster", "shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("cluster", "set_id")
        .agg(count("*").alias("private"))
    )


def _build_spanning_forest(
    tiles: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Map each linked set to its component root within its tile, preferring the anchor as root."""
    # A large cluster's tiles are all full, so partition them round-robin to avoid skew.
    n_partitions = shuffle_partitions(tiles.sparkSession)
    partition_id = pmod(F.hash("cluster") + F.col("tile"), lit(n_partitions)).cast(
        "int"
    )
    return materialize(
        tiles.join(sets.drop("size"), "set_id")
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(
            "cluster", "tile", expr("set_id != cluster"), "doc_id", "set_id"
        )
        .mapInArrow(
            partial(_find_tile_components, percent=similarity.percent), _FOREST_SCHEMA
        )
    )


def _find_tile_components(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    def link_to_roots(tile: pa.RecordBatch) -> dict:
        roots = _find_exact_roots(tile["shingles"], percent)
        columns = {
            name: tile[name].to_numpy() for name in ("cluster", "set_id", "doc_id")
        }
        columns |= {
            "root_set": columns["set_id"][roots],
            "root_doc": columns["doc_id"][roots],
        }
        is_non_root = columns["set_id"] != columns["root_set"]
        return {name: values[is_non_root] for name, values in columns.items()}

    return coalesce_batches(map(link_to_roots, iter_groups(batches, "cluster", "tile")))


def _find_exact_roots(sets: pa.ListArray, percent: int) -> np.ndarray:
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    encoded = sets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)

    def get_neighbor_mask(index: int) -> np.ndarray:
        in_set = np.zeros(len(encoded.dictionary), dtype=bool)
        in_set[codes[offsets[index] : offsets[index + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_set[codes], offsets[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= percent * (
            sizes + sizes[index] - intersection_sizes
        )

    return find_component_roots(len(sizes), get_neighbor_mask)


def _required_slice_count(similarity: Similarity) -> Column:
    return ceil(F.sum(weight(F.col("size"))) / similarity.node_size)


def _assign_slice_id(slice_count_col: str) -> Column:
    return pmod(xxhash64("set_id"), coalesce(slice_count_col, lit(1)))


def _explode_slice_ids(slice_count_col: str, output_col: str) -> Column:
    return explode(sequence(lit(0), F.col(slice_count_col) - 1)).alias(output_col)
