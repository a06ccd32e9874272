"""Generate set similarity join candidates with chosen-path trees (Christiani et al., 2018).

Each node selects two MinHash functions and routes each of its sets to the two children keyed by the
set's MinHash values. Two sets take the same branch with probability equal to their Jaccard
similarity. Enough independent trees are built for a pair at the threshold to share a leaf with the
target recall. All trees are expanded together, level by level, as rows of ``(node, set_id)``.

A node becomes a leaf when it is small, and its sets are then compared pairwise by signature. It
also becomes a leaf when it is dense: it retains most of its parent's sets, so splitting would only
duplicate it.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from starcast.llm.batches import Batches, coalesce_batches, iter_groups
from starcast.llm.shingles import MINHASHES, Similarity, find_component_roots, weight
from starcast.operators.joins import lookup_join
from starcast.scratch import materialize

# A child is dense if it retains at least this fraction of its parent's sets.
DENSE_SHARE = 0.6
# Fraction of the false negative budget allocated to signature comparison.
SIGNATURE_MISS_RATE = 0.05
MAX_TREES = MINHASHES // 2

_MEMBERSHIP_SCHEMA = "anchor bigint, anchor_reach bigint, set_id bigint"


def minhash_match_probabilities(percent: int) -> list[float]:
    """Return the probabilities that two sets of this similarity match in 0, 1, 2, ... minhashes."""
    p = percent / 100
    return [
        comb(MINHASHES, n) * p**n * (1 - p) ** (MINHASHES - n)
        for n in range(MINHASHES + 1)
    ]


def min_matching_minhashes(similarity: Similarity) -> int:
    """Return the minimum number of matching minhashes for a pair to remain a candidate."""
    max_miss_rate = SIGNATURE_MISS_RATE * (1 - similarity.recall)
    return sum(
        cdf <= max_miss_rate
        for cdf in accumulate(minhash_match_probabilities(similarity.percent))
    )


def required_tree_count(similarity: Similarity) -> int:
    """Return the number of trees needed to reach the target recall at any depth.

    With two branches that each succeed with probability p, the extinction probability of a pair's
    shared paths is ((1 - p) / p) ** 2.
    """
    max_miss_rate = (1 - SIGNATURE_MISS_RATE) * (1 - similarity.recall)
    match_probs = minhash_match_probabilities(similarity.percent)
    extinction_probs = [
        min((MINHASHES - n) / max(n, 1), 1) ** 2 for n in range(MINHASHES + 1)
    ]
    for num_trees in range(1, MAX_TREES + 1):
        if (
            sum(
                p_match * p_miss**num_trees
                for p_match, p_miss in zip(match_probs, extinction_probs)
            )
            <= max_miss_rate
        ):
            return num_trees
    raise ValueError(f"{MINHASHES} minhashes cannot reach {similarity}")


def candidate_clusters(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(cluster, set_id)`` rows in which similar sets share a cluster at the target recall.

    ``sets`` is a materialized table of distinct sets with ``set_id``, ``size`` and ``minhashes``.
    Returning clusters avoids a quadratic number of pairs among near-duplicates. Each cluster is
    identified by the id of its anchor, a set that is likely to be similar to most of its members.
    """
    tree_ids = explode(sequence(lit(0), lit(required_tree_count(similarity) - 1)))
    null_long = lit(None).cast("long")
    roots = sets.withColumns({"members": null_long, "reach": null_long}).withColumn(
        "node", tree_ids
    )
    # Nearly every set shares a single token by chance, so start counting members at depth 2.
    levels = [_summarize_shared_nodes(_build_child_rows(_assign_child_nodes(roots)))]
    # Reach, the total size of a set's depth-2 nodes, estimates its centrality among similar sets.
    reach = levels[0].groupBy("set_id").agg(F.sum("members").alias("reach"))
    signatures = materialize(
        sets.select("set_id", "size", "minhashes").join(reach, "set_id")
    )

    is_small = col("load") <= similarity.node_size
    is_dense = (col("members") >= DENSE_SHARE * col("parent_members")).eqNullSafe(True)
    while not (frontier := levels[-1].filter(~is_small & ~is_dense)).isEmpty():
        children = _build_child_rows(frontier.join(signatures, "set_id")).persist()
        try:
            levels.append(_summarize_shared_nodes(children))
        finally:
            children.unpersist()

    nodes = reduce(DataFrame.union, levels)
    small_groups = _split_leaves_by_signature(
        nodes.filter(is_small), signatures, min_matching_minhashes(similarity)
    )
    dense_groups = nodes.filter(~is_small & is_dense).select(*small_groups.columns)
    return _merge_groups(materialize(small_groups.union(dense_groups).distinct()))


def _assign_child_nodes(df: DataFrame) -> DataFrame:
    """Route each set from its ``node`` to the two children keyed by its MinHash values."""
    hash_index = pmod("node", lit(MAX_TREES)).cast("int") * 2
    branches = df.withColumn("function", explode(array(hash_index, hash_index + 1)))
    minhash = col("minhashes")[col("function")]
    return branches.withColumn("node", xxhash64("node", "function", minhash)).drop(
        "function"
    )


def _build_child_rows(df: DataFrame) -> DataFrame:
    return _assign_child_nodes(df).select(
        "node",
        "set_id",
        "reach",
        weight(col("size")).alias("weight"),
        col("members").alias("parent_members"),
    )


def _summarize_shared_nodes(children: DataFrame) -> DataFrame:
    """Drop singleton nodes and add each node's ``members``, ``load``, ``content`` and ``anchor``."""
    # Pack the sort key into one number, since a struct would prevent hash aggregation.
    by_reach_then_id = expr(
        "CAST(reach AS decimal(16)) * 10000000000000000000BD + set_id"
    )
    # Join on an aggregated copy of the key so both sides read directly from a shuffle, which
    # lets adaptive query execution split skewed nodes.
    node_stats = children.groupBy(col("node").alias("key")).agg(
        F.max("node").alias("node"),
        count("*").alias("members"),
        F.sum("weight").alias("load"),
        bit_xor(xxhash64("set_id")).alias("content"),
        max_by("set_id", by_reach_then_id).alias("anchor"),
        F.max("reach").alias("anchor_reach"),
    )
    shared_nodes = node_stats.filter("members > 1").drop("key")
    return materialize(
        children.select("node", "set_id", "parent_members").join(shared_nodes, "node")
    )


def _split_leaves_by_signature(
    leaves: DataFrame, signatures: DataFrame, agreement: int
) -> DataFrame:
    """Split each small node into connected components by signature similarity."""
    # Many leaves contain the same sets, so deduplicate them to avoid repeated comparisons.
    unique_leaves = leaves.select("content", "set_id").repartition("set_id").distinct()
    sketch = transform("minhashes", lambda value: (value % 127).cast("tinyint"))
    return (
        unique_leaves.join(
            signatures.select("set_id", "reach", sketch.alias("sketch")), "set_id"
        )
        .repartition("content")
        .sortWithinPartitions("content", desc("reach"), desc("set_id"))
        .mapInArrow(
            partial(_find_similar_groups, agreement=agreement), _MEMBERSHIP_SCHEMA
        )
    )


def _find_similar_groups(batches: Batches, agreement: int) -> Iterator[pa.RecordBatch]:
    def split_leaf(leaf: pa.RecordBatch) -> dict:
        ids = leaf["set_id"].to_numpy()
        reach = leaf["reach"].to_numpy()
        sketches = leaf["sketch"].flatten().to_numpy().reshape(-1, MINHASHES)
        roots = find_component_roots(
            len(ids), lambda i: (sketches == sketches[i]).sum(1) >= agreement
        )
        has_match = np.bincount(roots)[roots] > 1
        anchors = roots[has_match]
        return {
            "anchor": ids[anchors],
            "anchor_reach": reach[anchors],
            "set_id": ids[has_match],
        }

    return coalesce_batches(map(split_leaf, iter_groups(batches, "content")))


def _merge_groups(memberships: DataFrame) -> DataFrame:
    """Merge each group into its anchor's highest-reach group to reduce the clusters per set."""
    anchor_clusters = memberships.groupBy(col("set_id").alias("anchor")).agg(
        F.max(struct("anchor_reach", "anchor"))["anchor"].alias("cluster")
    )
    return (
        lookup_join(memberships, anchor_clusters, "anchor", "inner")
        .select("cluster", "set_id")
        .distinct()
    )
