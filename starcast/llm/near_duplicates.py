"""Cluster near-duplicate documents using a chosen-path similarity join on their shingle sets.

Identical sets are deduplicated first. :mod:`starcast.llm.chosen_path` generates candidates among
the distinct sets, :mod:`starcast.llm.set_links` verifies them, and the connected components form
the clusters. Only the text of candidate documents is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    monotonically_increasing_id,
    when,
)

from starcast.llm.chosen_path import candidate_clusters
from starcast.llm.rows import doc_key, doc_text, unwrap_rows, wrap_rows
from starcast.llm.set_links import find_verified_links
from starcast.llm.shingles import Similarity, compute_shingle_sets, compute_signatures
from starcast.operators.components import connected_components
from starcast.operators.joins import (
    left_join_sparse,
    lookup_join,
    split_by_likely_match,
)
from starcast.scratch import materialize


def find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer words than the shingle
    size forms a single shingle. The component ID is the smallest ``doc_id`` in the connected
    component, and that document is the one kept. Every link is verified against the full sets.

    Rows with a null ID, null text or no words are never linked and are always kept. Rows that share
    an ID are each evaluated on their own text. Empty input returns no rows.
    """
    return _assign_components(docs, similarity).select(
        "doc_key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_clusters`, deduplicated on ID and text."""
    decisions = _assign_components(docs, similarity).groupBy("doc_key", "kept").count()
    duplicate_keys = materialize(
        decisions.filter("NOT kept OR count > 1").drop("count")
    )
    joined = left_join_sparse(wrap_rows(docs, doc_key()), duplicate_keys, "doc_key")
    deduplicated = joined.filter("kept IS NULL")
    if not duplicate_keys.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("kept").dropDuplicates(["doc_key"])
        )
    return unwrap_rows(deduplicated)


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = docs.select(doc_key(), doc_text())
    signatures = materialize(compute_signatures(texts, similarity.words))
    has_id = col("doc_key.doc_id").isNotNull()
    signatures = signatures.withColumn("fingerprint", when(has_id, col("fingerprint")))
    sets = _distinct_sets(signatures)

    clusters = candidate_clusters(sets, similarity)
    members = materialize(
        clusters.join(sets.select("set_id", "doc_key", "size"), "set_id")
    )
    candidates = _load_candidate_sets(texts, members, similarity.words)
    roots = connected_components(
        find_verified_links(members.drop("doc_key"), candidates, similarity)
    )

    set_roots = roots.selectExpr("node.set_id", "root.doc_id AS root")
    components = sets.join(set_roots, "set_id", "left").selectExpr(
        "fingerprint", "coalesce(root, doc_key.doc_id) AS root"
    )
    component_id = coalesce("root", "doc_key.doc_id")
    return lookup_join(signatures.drop("minhashes"), components, "fingerprint").select(
        "doc_key",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_key.doc_id")).alias("kept"),
    )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a ``set_id`` and its smallest ``doc_key``."""
    sets = (
        signatures.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_key").alias("doc_key"), first("minhashes").alias("minhashes"))
    )
    return materialize(sets.withColumn("set_id", monotonically_increasing_id()))


def _load_candidate_sets(
    texts: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    """Rescan the texts to compute the full shingle sets of the candidate cluster members."""
    likely_matches, _ = split_by_likely_match(texts, members, "doc_key")
    matched = likely_matches.dropDuplicates(["doc_key"]).join(
        members.dropDuplicates(["doc_key"]), "doc_key"
    )
    return materialize(
        compute_shingle_sets(
            matched.select("set_id", "doc_key.doc_id", "size", "text"), shingle_size
        )
    )
