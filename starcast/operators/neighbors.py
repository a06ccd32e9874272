"""Nearest-neighbor search for the businesses in a user's history most similar to a target.

*Requests* must be warm (known user and business) and cheap to re-read. Their columns are a unique
``request`` id, the ``user`` and ``business`` codes, the user's ``history`` length and the
business's two means.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    rint,
    when,
)

from starcast.functions.weights import WEIGHT_DECIMALS, Similarity, mean_ratio
from starcast.operators import co_ratings
from starcast.operators.joins import (
    JoinSize,
    hint_hash_join_if_small,
    find_hot_keys,
    largest_group,
    lookup_join,
    tiled_join,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.pair_tiles import PairTiles
from starcast.operators.ranking import top_k
from starcast.operators.shortlists import shortlists, with_reach
from starcast.schemas import BUSINESS_PAIR
from starcast.scratch import materialize
from starcast.session import run_concurrently, hot_key_rows, tile_rows

# Below this many candidates per cell, as in a micro-batch, most of the matrix is unused.
SMALL_DEMAND = 0.01
# Shortlists require extra scans of the cells, which only pay off above this many candidates per cell.
LARGE_DEMAND = 10


def neighbor_average(k: int) -> Column:
    """Aggregate the weighted mean rating of the top ``k`` neighbors with positive weight."""
    # Integer-valued weights sum exactly, so the score does not depend on row order.
    scaled_weight = rint(col("weight") * 10.0**WEIGHT_DECIMALS)
    weight = when((col("neighbor_rank") <= k) & (col("weight") > 0), scaled_weight)
    return F.sum(weight * col("stars")) / F.sum(weight)


class _Demand(NamedTuple):
    """Request statistics: max requests per user and per target, and max and total history length."""

    per_user: int
    per_target: int
    longest_history: int
    candidates: int

    @classmethod
    def of(cls, requests: DataFrame) -> "_Demand":
        per_user, per_target, history_stats = run_concurrently(
            requests.sparkSession,
            lambda: largest_group(requests, "user"),
            lambda: largest_group(requests, "business"),
            requests.selectExpr(
                "coalesce(max(history), 0)", "coalesce(sum(history), 0)"
            ).first,
        )
        return cls(per_user, per_target, *history_stats)


@dataclass(frozen=True)
class NeighborSearch:
    """Finds neighbors, computing weights only for the business pairs that the requests need."""

    matrix: RatingMatrix
    similarity: Similarity

    def nearest(
        self, requests: DataFrame, k: int, only_positive: bool = False
    ) -> DataFrame:
        """Return ``(request, neighbor, weight, stars, neighbor_rank)`` for the top ``k`` weights."""

        def search_tiles(
            tiles: PairTiles, batch: DataFrame, candidates: int
        ) -> DataFrame:
            return tiles.nearest(batch, candidates, self.similarity, k, only_positive)

        result = self._search(requests, k, search_tiles, lambda neighbors: neighbors)
        return result.filter("weight > 0") if only_positive else result

    def scores(self, requests: DataFrame, k: int) -> DataFrame:
        """Return ``(request, score)`` for each request that has a :func:`neighbor_average`."""

        def score_tiles(
            tiles: PairTiles, batch: DataFrame, candidates: int
        ) -> DataFrame:
            return tiles.scores(batch, candidates, self.similarity, k)

        def aggregate_scores(neighbors: DataFrame) -> DataFrame:
            positive = neighbors.filter("weight > 0")
            return positive.groupBy("request").agg(neighbor_average(k).alias("score"))

        return self._search(requests, k, score_tiles, aggregate_scores)

    def _search(
        self,
        requests: DataFrame,
        k: int,
        process_tiles: Callable,
        process_neighbors: Callable,
    ) -> DataFrame:
        """Route requests by history length and union the results.

        Histories that fit in a tile go to ``process_tiles``. Longer ones are searched separately,
        and their neighbors are passed to ``process_neighbors``.
        """
        has_long_history = col("history") > tile_rows(self.matrix.spark)
        candidate_counts = dict(
            requests.groupBy(has_long_history).agg(F.sum("history")).collect()
        )
        regular_requests = requests.filter(~has_long_history)
        num_candidates = candidate_counts.get(False, 0)
        results = []
        if True in candidate_counts:
            skewed_requests = requests.filter(has_long_history)
            search = self._sized_for(skewed_requests, candidate_counts[True])
            results.append(
                process_neighbors(
                    search._lowest_ids_first(
                        skewed_requests, _Demand.of(skewed_requests), k
                    )
                )
            )
        if num_candidates or not results:
            tiles = self._sized_for(regular_requests, num_candidates).matrix.tiles(
                self.similarity.mean
            )
            results.append(process_tiles(tiles, regular_requests, num_candidates))
        return reduce(DataFrame.unionByName, results)

    def needed_weights(self, requests: DataFrame) -> DataFrame:
        """Return the weight and weight rule of each ``(business_id, neighbor_id)`` a request needs."""
        mean_col = self.similarity.mean
        num_candidates = requests.agg(F.sum("history")).first()[0] or 0
        tiles = self.matrix.tiles("business_id", mean_col)
        _, sum_xx, sum_yy = self.similarity.sums()
        has_co_raters = col("co_raters") > 0
        rule = when(~has_co_raters, "mean_ratio").when(
            (sum_xx == 0) | (sum_yy == 0), "zero_variance"
        )
        ratio = mean_ratio(col(f"{mean_col}_a"), col(f"{mean_col}_b"))
        return tiles.requested_sums(
            requests, num_candidates, mean_col, ["business_id"]
        ).select(
            col("business_id_a").alias("business_id"),
            col("business_id_b").alias("neighbor_id"),
            "co_raters",
            rule.otherwise("pearson").alias("weight_rule"),
            coalesce(when(has_co_raters, self.similarity.weight()), ratio).alias(
                "weight"
            ),
        )

    def _sized_for(self, requests: DataFrame, candidates: int) -> "NeighborSearch":
        is_small = candidates < SMALL_DEMAND * self.matrix.cell_count
        return self._focused_on(requests) if is_small else self

    def _focused_on(self, requests: DataFrame) -> "NeighborSearch":
        """Return a search restricted to the businesses the requests need; others are only scanned."""
        user_cells = lookup_join(
            self.matrix.cells, requests.select("user").distinct(), "user", "left_semi"
        )
        businesses = (
            user_cells.select("business").union(requests.select("business")).distinct()
        )
        return replace(self, matrix=self.matrix.restricted_to(materialize(businesses)))

    def _lowest_ids_first(
        self, requests: DataFrame, stats: _Demand, k: int
    ) -> DataFrame:
        """Search very long histories in two passes, the first of which is usually sufficient.

        Ties are broken by lowest id and no weight exceeds 1, so if ``k`` of a history's lowest ids
        have weight 1, the top ``k`` is final. Unresolved requests fall back to a full search.
        """
        cells = self.matrix.cells
        tile_size = tile_rows(self.matrix.spark)
        has_long_history = col("history") > tile_size
        skewed_cells = cells.filter(has_long_history)
        lowest_ids = top_k(skewed_cells, "user", ["business"], tile_size).drop("rank")
        first_pass_cells = cells.filter(~has_long_history).unionByName(
            materialize(lowest_ids)
        )
        first_pass = materialize(self._best_among(requests, stats, first_pass_cells, k))
        resolved = first_pass.filter((col("neighbor_rank") == k) & (col("weight") == 1))
        unresolved = materialize(
            requests.filter(has_long_history).join(resolved, "request", "left_anti")
        )
        if unresolved.isEmpty():
            return first_pass
        resolved_neighbors = first_pass.join(unresolved, "request", "left_anti")
        return reduce(
            DataFrame.unionByName,
            self._best_of_all(unresolved, skewed_cells, k),
            resolved_neighbors,
        )

    def _best_of_all(
        self, requests: DataFrame, skewed_cells: DataFrame, k: int
    ) -> Iterator[DataFrame]:
        """Yield partial results, using shortlists where cheaper and full histories otherwise."""
        cells = self.matrix.cells
        stats = _Demand.of(requests)
        if stats.candidates <= LARGE_DEMAND * self.matrix.cell_count:
            yield self._best_among(requests, stats, skewed_cells, k)
            return
        requests = with_reach(requests, cells)
        use_shortlist = col("reach") + k < col("history")
        if not (full_scan_requests := requests.filter(~use_shortlist)).isEmpty():
            yield self._best_among(
                full_scan_requests, _Demand.of(full_scan_requests), skewed_cells, k
            )
        if not (shortlist_requests := requests.filter(use_shortlist)).isEmpty():
            shortlist = shortlists(shortlist_requests, cells, self.similarity.mean, k)
            stats = _Demand.of(shortlist_requests)._replace(
                candidates=shortlist.count()
            )
            yield self._best_among(
                shortlist_requests, stats, skewed_cells, k, shortlist
            )

    def _best_among(
        self,
        requests: DataFrame,
        stats: _Demand,
        cells: DataFrame,
        k: int,
        shortlist: DataFrame | None = None,
    ) -> DataFrame:
        size = JoinSize(
            max(stats.per_user, stats.longest_history),
            stats.candidates + self.matrix.cell_count,
        )
        # Users with longer histories have no requests, so their cells can be filtered out.
        cells = cells.filter(col("history") <= stats.longest_history)

        def compute_weights(batch: DataFrame, has_hot_pairs: bool) -> DataFrame:
            candidates = self._candidates(batch, cells, size, shortlist)
            sums = co_ratings.compute_sums_for_pairs(
                self.matrix, candidates, batch, stats.candidates
            )
            weights = sums.select(
                *BUSINESS_PAIR, self.similarity.weight().alias("measured")
            )
            if has_hot_pairs:
                return lookup_join(candidates, materialize(weights), BUSINESS_PAIR)
            return hint_hash_join_if_small(candidates, size.rows).join(
                weights, BUSINESS_PAIR, "left"
            )

        # A business pair appears once per request for either business, so only hot targets produce
        # hot pairs. Other pairs reuse the aggregation's partitioning to avoid shuffling the weights.
        if stats.per_target <= hot_key_rows(self.matrix.spark):
            joined = compute_weights(requests, has_hot_pairs=False)
        else:
            hot_targets = broadcast(materialize(find_hot_keys(requests, "business")))
            non_skewed = compute_weights(
                requests.join(hot_targets, "business", "left_anti"), has_hot_pairs=False
            )
            skewed = compute_weights(
                requests.join(hot_targets, "business", "left_semi"), has_hot_pairs=True
            )
            joined = non_skewed.unionByName(skewed)

        weighted = joined.selectExpr(
            "request",
            "neighbor",
            "if(business_a = business_b, 1D, coalesce(measured, mean_ratio)) AS weight",
            "stars",
        )
        return top_k(
            weighted, "request", [desc("weight"), "neighbor"], k, "neighbor_rank"
        )

    def _candidates(
        self,
        requests: DataFrame,
        cells: DataFrame,
        size: JoinSize | None = None,
        shortlist: DataFrame | None = None,
    ) -> DataFrame:
        """Join each request to its user's cells, restricted to its ``shortlist`` if provided."""
        mean_col = self.similarity.mean
        targets = requests.selectExpr(
            "user", "request", "business", f"{mean_col} AS target_mean"
        )
        user_cells = cells.selectExpr(
            "user", "business AS neighbor", "stars", f"{mean_col} AS neighbor_mean"
        )
        if shortlist is None:
            joined = tiled_join(targets, user_cells, "user", size)
        else:
            joined = lookup_join(
                targets.join(shortlist, "request"),
                user_cells,
                ["user", "neighbor"],
                "inner",
            )
        return joined.withColumns(
            {
                "business_a": least("business", "neighbor"),
                "business_b": greatest("business", "neighbor"),
                "mean_ratio": mean_ratio(col("target_mean"), col("neighbor_mean")),
            }
        )
