"""Co-rating computation for pairs of businesses rated by the same users.

A *co-rating* is a row with two rating cells from one user, in columns suffixed ``_a`` and ``_b``.
There are two ways to compute them. A self-join on the user is cheapest for a typical history, but
quadratic in its length. A lookup starts from the requested business pairs, and its cost does not
depend on history length. When only some pairs are needed, regular users are self-joined, hot users
are looked up, and the two results are combined into exact sums. Both strategies shuffle the
co-ratings, so sums over most of a matrix are computed from its tiles instead.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from starcast.functions.weights import MEANS, centred_sums
from starcast.operators.joins import (
    JoinSize,
    lookup_join,
    lookup_join_all,
    split_by_likely_match,
    tiled_join,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.pair_tiles import PairTiles
from starcast.schemas import BUSINESS_PAIR
from starcast.scratch import materialize
from starcast.session import tile_rows

SIDE_COLUMNS = ("business", "stars", *MEANS)


def pair_all_cells(cells: DataFrame, join_size: JoinSize | None = None) -> DataFrame:
    """Self-join ``cells`` on user to get all co-ratings, with ``business_a < business_b``."""
    joined = tiled_join(
        _select_side(cells, "a"), _select_side(cells, "b"), "user", join_size
    )
    return joined.filter("business_a < business_b")


def compute_all_pair_sums(matrix: RatingMatrix, means: Sequence[str]) -> DataFrame:
    """Compute sums centred on ``means`` for all co-rated id pairs (``business_a < business_b``)."""
    centres = dict.fromkeys(means, "stars")
    return restore_business_ids(
        matrix.tiles("business_id", *centres).sums(centres, ["business_id"])
    )


def restore_business_ids(sums: DataFrame) -> DataFrame:
    """Rename the tiles' ``business_id`` columns to ``business_a`` and ``business_b``."""
    return sums.withColumnsRenamed(
        {f"business_id_{side}": f"business_{side}" for side in "ab"}
    )


def aggregate_pair_sums(co_ratings: DataFrame) -> DataFrame:
    """Aggregate ``co_raters`` and the centred sums per pair. Spark prunes any unused sums."""
    return co_ratings.groupBy(*BUSINESS_PAIR).agg(
        count("*").alias("co_raters"),
        *(term for mean in MEANS for term in centred_sums(mean)),
    )


def compute_sums_for_pairs(
    matrix: RatingMatrix,
    pairs: DataFrame,
    targets: DataFrame,
    pair_count: float = math.inf,
) -> DataFrame:
    """Compute exact sums for the encoded ``pairs``; callers must ignore rows for other pairs.

    Each pair must have ``business_a < business_b``, with at least one side among the ``business``
    codes in ``targets``. Histories longer than one tile use a lookup instead of the self-join. If
    ``pair_count`` is small enough for a Bloom filter, other co-ratings are dropped pre-shuffle.
    """
    max_history = tile_rows(matrix.spark)
    is_hot = col("history") > max_history
    co_ratings = pair_target_cells(
        matrix.cells.filter(~is_hot), targets, matrix.self_join_size(max_history)
    )
    co_ratings, _ = split_by_likely_match(
        co_ratings, pairs, BUSINESS_PAIR, pair_count, coarse=True
    )
    if matrix.longest_history > max_history:
        unique_pairs = (
            pairs.select(*BUSINESS_PAIR).filter("business_a < business_b").distinct()
        )
        co_ratings = co_ratings.unionByName(
            lookup_co_ratings(matrix.cells.filter(is_hot), materialize(unique_pairs))
        )
    return aggregate_pair_sums(co_ratings)


def compute_supported_sums(
    matrix: RatingMatrix, min_co_raters: int, means: Sequence[str] = MEANS
) -> DataFrame:
    """Compute the sums for all encoded pairs with at least ``min_co_raters`` common raters."""
    tiles, threshold, dominant_cells = _exclude_dominant_users(
        matrix, min_co_raters, means
    )
    sums = tiles.sums(dict.fromkeys(means, "stars"), min_co_raters=threshold)
    sums = sums.drop(*(f"{mean}_raters" for mean in means))
    if dominant_cells is None:
        return sums
    candidates = materialize(sums)
    dominant_sums = aggregate_pair_sums(
        lookup_co_ratings(dominant_cells, candidates.select(*BUSINESS_PAIR))
    ).select(candidates.columns)
    agg_exprs = (
        (F.max if name.endswith(("_a", "_b")) else F.sum)(name).alias(name)
        for name in candidates.columns
        if name not in BUSINESS_PAIR
    )
    combined = candidates.union(dominant_sums).groupBy(*BUSINESS_PAIR).agg(*agg_exprs)
    return combined.filter(col("co_raters") >= min_co_raters)


def find_supporting_raters(matrix: RatingMatrix, min_co_raters: int) -> DataFrame:
    """``(user, business_a, business_b)`` for all pairs with ``min_co_raters`` common raters.

    If some users dominate the work, there are rows for pairs that narrowly miss, too.
    """
    tiles, threshold, dominant_cells = _exclude_dominant_users(matrix, min_co_raters)
    if dominant_cells is None:
        return tiles.raters(threshold)
    regular_raters = materialize(tiles.raters(threshold))
    candidates = materialize(regular_raters.select(*BUSINESS_PAIR).distinct())
    return regular_raters.union(
        lookup_co_ratings(dominant_cells, candidates).select(regular_raters.columns)
    )


def find_dominant_users(matrix: RatingMatrix, at_most: int) -> list[int]:
    """Return up to ``at_most`` users who dominate the self-join, longest history first.

    Users are selected while excluding the remaining candidates would more than halve the join size.
    """
    limit = tile_rows(matrix.spark)
    if matrix.longest_history <= limit:
        return []
    hot_users = matrix.users.filter(col("history") > limit).orderBy(
        desc("history"), "user"
    )
    top_users = hot_users.take(min(at_most, limit))
    total_rows = matrix.self_join_size().rows
    remaining_rows = [
        total_rows - excluded
        for excluded in accumulate((row.history**2 for row in top_users), initial=0)
    ]
    return [
        row.user
        for row, join_rows in zip(top_users, remaining_rows)
        if join_rows > 2 * remaining_rows[-1]
    ]


def lookup_co_ratings(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Look up the co-ratings in ``cells`` for encoded ``pairs`` that are distinct and materialized.

    Each rater of the less rated business is looked up in the other, so the cost of a pair is
    bounded by the smaller rater count, however popular the other business is.
    """
    rater_counts = materialize(cells.groupBy("business").count())
    pairs_with_counts = lookup_join_all(
        pairs,
        {
            column: rater_counts.toDF(column, f"{column}_raters")
            for column in BUSINESS_PAIR
        },
        "inner",
    )
    keep_order = "business_a_raters <= business_b_raters"
    smaller_first = pairs_with_counts.selectExpr(
        f"if({keep_order}, business_a, business_b) AS business_a",
        f"if({keep_order}, business_b, business_a) AS business_b",
    )
    raters = tiled_join(smaller_first, _select_side(cells, "a"), "business_a")
    # Both inputs come directly from a shuffle, so AQE can split a partition skewed by a hot cell.
    return _normalize_pair_order(
        raters.join(_select_side(cells, "b"), ["user", "business_b"])
    )


def pair_target_cells(
    cells: DataFrame, targets: DataFrame, join_size: JoinSize | None = None
) -> DataFrame:
    """Return the rows of :func:`pair_all_cells` that involve a ``business`` in ``targets``."""
    target_flags = (
        targets.select("business").distinct().withColumn("is_target", lit(True))
    )
    cells = lookup_join(cells, target_flags, "business")
    sides = _select_side(cells.filter("is_target"), "a"), _select_side(
        cells, "b", "is_target"
    )
    joined = tiled_join(*sides, "user", join_size)
    # Deduplicate pairs of two targets, which the join emits once in each order.
    return _normalize_pair_order(
        joined.filter("is_target IS NULL OR business_a < business_b")
    )


def _exclude_dominant_users(
    matrix: RatingMatrix, min_co_raters: int, means: Sequence[str] = ()
) -> tuple[PairTiles, int, DataFrame | None]:
    """Return the tiles to search, the adjusted co-rater threshold and any excluded cells.

    Up to ``min_co_raters - 1`` users cannot meet the threshold on their own. If that few users
    dominate the self-join, they are excluded from the search and looked up only for the pairs that
    could reach the threshold with their ratings.
    """
    tiles = matrix.tiles(
        *means, where=(col("raters") >= min_co_raters) & (col("history") > 1)
    )
    if not (dominant_users := find_dominant_users(matrix, min_co_raters - 1)):
        return tiles, min_co_raters, None
    is_dominant = col("user").isin(dominant_users)
    self_join_rows = (
        matrix.cells.filter(~is_dominant).agg(F.sum("history")).first()[0] or 0
    )
    regular_tiles = replace(
        tiles, cells=tiles.cells.filter(~is_dominant), squares=self_join_rows
    )
    return (
        regular_tiles,
        min_co_raters - len(dominant_users),
        tiles.cells.filter(is_dominant),
    )


def _suffix_columns(cells: DataFrame, suffix: str) -> list[str]:
    return [
        f"{name} AS {name}_{suffix}" for name in SIDE_COLUMNS if name in cells.columns
    ]


def _select_side(cells: DataFrame, suffix: str, *extra_cols: str) -> DataFrame:
    return cells.selectExpr("user", *_suffix_columns(cells, suffix), *extra_cols)


def _normalize_pair_order(co_ratings: DataFrame) -> DataFrame:
    return co_ratings.selectExpr(
        "user",
        *(
            f"if(business_a < business_b, {name}_{side}, {name}_{other_side}) AS {name}_{side}"
            for side, other_side in ("ab", "ba")
            for name in SIDE_COLUMNS
            if f"{name}_a" in co_ratings.columns
        ),
    )
