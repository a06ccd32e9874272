"""Prune nearest-neighbour candidates for users with very long histories.

A target's *reach* is the total length of its raters' histories, an upper bound on the number of
businesses that share a rater with it. The weight of any other business depends only on its mean, so
the top ``k`` of those are within the first ``k + reach`` of the history ordered by that weight. The
cost of a request thus scales with its reach and the number of distinct means, not history length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from starcast.functions.weights import mean_ratio
from starcast.operators.joins import lookup_join, tiled_join
from starcast.operators.ranking import row_number_by_group
from starcast.scratch import materialize


def with_reach(requests: DataFrame, cells: DataFrame) -> DataFrame:
    reach_by_business = cells.groupBy("business").agg(F.sum("history").alias("reach"))
    return materialize(
        lookup_join(requests, materialize(reach_by_business), "business")
    )


def shortlists(
    requests: DataFrame, cells: DataFrame, mean_col: str, k: int
) -> DataFrame:
    """Return distinct ``(request, neighbor)`` candidates covering each request's ``k`` nearest.

    Some candidates may be outside the user's history.
    """
    candidates = _co_rated_candidates(requests, cells).union(
        _closest_mean_candidates(requests, cells, mean_col, k)
    )
    return materialize(candidates.distinct())


def _co_rated_candidates(requests: DataFrame, cells: DataFrame) -> DataFrame:
    rated = cells.select("user", "business")
    raters = materialize(
        tiled_join(requests.select("request", "business"), rated, "business")
    )
    return tiled_join(raters, rated.toDF("user", "neighbor"), "user").select(
        "request", "neighbor"
    )


def _closest_mean_candidates(
    requests: DataFrame, cells: DataFrame, mean_col: str, k: int
) -> DataFrame:
    """Return the businesses in each requester's history whose means are closest to the target's.

    Businesses in one history with equal means form a ``tie`` group, ordered by ascending id.
    """
    histories = lookup_join(
        cells, materialize(requests.select("user").distinct()), "user", "left_semi"
    )
    tie_members = histories.select(
        struct("user", col(mean_col).alias("mean")).alias("tie"), "business"
    )
    ranked = row_number_by_group(tie_members, "tie", ["business"])
    tie_counts = materialize(
        ranked.groupBy("tie").count().select("tie.user", "tie", "count")
    )

    request_depths = requests.select(
        "user", "request", mean_col, (col("reach") + k).alias("depth")
    )
    ratio_window = Window.partitionBy("request").orderBy(desc("ratio"))
    # Different means may round to the same weight, so only strictly higher weights count as ahead.
    peer_window = ratio_window.rangeBetween(Window.currentRow, Window.currentRow)
    candidate_ranks = (
        tiled_join(request_depths, tie_counts, "user")
        .withColumn("ratio", mean_ratio(col(mean_col), col("tie.mean")))
        .withColumn(
            "ahead",
            F.sum("count").over(ratio_window) - F.sum("count").over(peer_window),
        )
        .filter("ahead < depth")
        .selectExpr(
            "request",
            "tie",
            "explode(sequence(1, least(count, depth - ahead))) AS rank",
        )
    )
    return lookup_join(materialize(candidate_ranks), ranked, ["tie", "rank"]).select(
        "request", "business"
    )
