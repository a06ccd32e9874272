"""Brute-force reference implementations of the algorithms, for small inputs."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

from tests.support import latest_stars_by_pair, is_valid_rating


class Ratings:
    """``(user, business, stars)`` tuples in the order in which they were given."""

    def __init__(self, rows):
        self.rows = [row for row in rows if is_valid_rating(*row)]
        self.cells = latest_stars_by_pair(rows)
        self.baskets = defaultdict(set)
        self.audiences = defaultdict(set)
        for user, business in self.cells:
            self.baskets[user].add(business)
            self.audiences[business].add(user)

    def distinct_mean(self, key_index: int, key: str) -> float:
        return fmean({row[2] for row in self.rows if row[key_index] == key})

    def mean(self, business: str, mean_type: str) -> float:
        if mean_type == "distinct_mean":
            return self.distinct_mean(1, business)
        return fmean(self.cells[user, business] for user in self.audiences[business])

    def weight(self, business_a: str, business_b: str, similarity) -> float:
        mean_a = self.mean(business_a, similarity.mean)
        mean_b = self.mean(business_b, similarity.mean)
        co_raters = self.audiences[business_a] & self.audiences[business_b]
        if not co_raters:
            return (
                round(min(mean_a / mean_b, mean_b / mean_a), 9)
                if mean_a and mean_b
                else 0.0
            )
        deviations = [
            (
                self.cells[user, business_a] - mean_a,
                self.cells[user, business_b] - mean_b,
            )
            for user in co_raters
        ]
        if votes := similarity.default_votes:
            deviations += [(votes.stars - mean_a, votes.stars - mean_b)] * (
                votes.raters - len(deviations)
            )
        xs, ys = zip(*deviations)
        norm = math.hypot(*xs) * math.hypot(*ys)
        return round(math.fsum(x * y for x, y in deviations) / norm, 9) if norm else 1.0

    def predict(self, user: str, business: str, settings) -> tuple[float, str]:
        match user in self.baskets, business in self.audiences:
            case False, False:
                return settings.both_new, "constant"
            case True, False:
                return self.distinct_mean(0, user), "user_mean"
            case False, True:
                return self.distinct_mean(1, business), "item_mean"
        ranked = sorted(
            (-self.weight(business, neighbor, settings.similarity), neighbor)
            for neighbor in self.baskets[user]
        )
        top_weights = {
            neighbor: -neg_weight
            for neg_weight, neighbor in ranked[: settings.neighbors]
            if neg_weight < 0
        }
        if not top_weights:
            return settings.neutral, "neutral"
        weighted_sum = sum(
            weight * self.cells[user, neighbor]
            for neighbor, weight in top_weights.items()
        )
        return sorted([1.0, weighted_sum / sum(top_weights.values()), 5.0])[1], "cf"

    def supports(self) -> Counter:
        """Return the support count of every itemset found in a basket, keyed by sorted tuple."""
        return Counter(
            itemset
            for basket in self.baskets.values()
            for size in range(1, len(basket) + 1)
            for itemset in combinations(sorted(basket), size)
        )
