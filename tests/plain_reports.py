"""Pure-Python reference implementations of the reports, run on two small synthetic datasets.

Each function is written from the definition of the report with the same name, and returns the
expected rows with the columns listed in its decorator. The datasets have few distinct star values
and counts on both sides of every threshold, so that ties, cutoffs and limits all affect the output.
"""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import combinations
from statistics import fmean

from starcast.functions.weights import Similarity
from starcast.operators.item_cf import FilteringSettings
from tests.brute_force import Ratings
from tests.support import latest_stars_by_pair, is_valid_rating

STANDALONE_CF_SETTINGS = FilteringSettings(
    50, Similarity("distinct_mean"), neutral=3.0, both_new=2.5
)
EXPECTED = {}


def _make_ratings_dataset() -> dict:
    rng = random.Random(11)
    users = [f"u{n}" for n in range(110)]
    businesses = [f"b{n}" for n in range(130)]
    pairs = [(user, b) for user in users[8:] for b in rng.sample(businesses[6:30], 7)]
    for n, count in enumerate((100, 99, 20, 19, 5, 4)):
        pairs += [(users[n], business) for business in businesses[30 : 30 + count]]
        pairs += [(user, businesses[n]) for user in users[8 : 8 + count]]
    ratings = [
        (*pair, rng.choice([1.0, 5.0] * 4 + [0.0, 6.0]))
        for pair in rng.sample(pairs, 40)
    ]
    for user, business in pairs:
        typical_stars = 2.0 + 3 * (int(user[1:]) % 2)
        ratings.append((user, business, typical_stars if rng.random() < 0.85 else 4.0))
    ratings += [
        (None, "b1", 3.0),
        ("u9", None, 3.0),
        ("u9", "b7", None),
        ("u7", "b7", math.nan),
    ]

    request_pairs = [
        (user, b)
        for user in users[:10]
        for b in businesses[:6] + rng.sample(businesses, 6)
    ]
    request_pairs += [
        (rng.choice(users), business) for business in businesses + businesses[:30] * 5
    ]
    request_pairs += [("u9", f"new{n}") for n in range(4)] + [
        ("newcomer", "new0"),
        (None, "b1"),
    ]
    labels = [1.0, 3.5, 4.0, 5.0, 5.0, None]
    requests = [
        (*pair, rng.choice(labels)) for pair in request_pairs + request_pairs[::9]
    ]
    requests += [("u9", f"new{n}", 1.0) for n in range(4)]

    user_profiles = [
        (user, 1, rng.choice([3.5, 7.0, None, math.inf]), 0, 0) for user in users[3:]
    ]
    user_profiles += [
        *user_profiles[:9],
        ("u20", 1, 2.0, 0, 0),
        ("u21", 1, 2.0, None, 0),
    ]
    business_profiles = [
        (b, rng.choice([4.5, 2.0, None]), 3) for b in businesses[2:] + ["b5"]
    ]
    lines = [
        ("a", line)
        for line in ("u,b,s", "u,b,1", "u,b,s", "U,B,S", "", "u;b;3", ",b,x")
    ]
    lines += [
        ("a", line)
        for line in ("u,,3", "u,b,1e999", "u,b, 5,note", "u,b,.9", "u,b,5.1")
    ]
    return {
        "ratings": ratings,
        "validation_pairs": requests,
        "user_profiles": user_profiles,
        "business_profiles": business_profiles,
        "rating_lines": lines
        + [("b", "u,b,1"), ("c", "u,b,1"), ("c", "u,b,1"), ("c", "u,b,s")],
    }


def _make_basket_dataset() -> dict:
    rng = random.Random(3)
    probabilities = [0.85, 0.8, 0.7, 0.7, 0.65, 0.6, 0.6, 0.55, 0.4]
    pairs = [
        (f"u{u}", f"b{b}")
        for u in range(36)
        for b, p in enumerate(probabilities)
        if rng.random() < p
    ]
    pairs += [(f"u{u}", "ten") for u in range(10)] + [
        (f"u{u}", "nine") for u in range(9)
    ]
    pairs += [(f"u{u}", "twenty") for u in range(20)] + [
        (f"v{u}", "apart") for u in range(10)
    ]
    pairs += [("v0", "b0"), ("v1", "b1")]
    return {
        "ratings": [(*pair, 3.0) for pair in pairs + pairs[::7]]
        + [("u9", "nine", None)]
    }


DATASETS = {"town": _make_ratings_dataset(), "market": _make_basket_dataset()}
TOWN, MARKET = (Ratings(dataset["ratings"]) for dataset in DATASETS.values())
REQUESTS = DATASETS["town"]["validation_pairs"]
REQUESTED_PAIRS = {row[:2] for row in REQUESTS if None not in row[:2]}
LABELS = latest_stars_by_pair(REQUESTS)
SUPPORT = MARKET.supports()


def report(dataset_name: str, columns: str):
    def register(compute):
        EXPECTED[compute.__name__] = (
            dataset_name,
            columns.split(),
            (get_rows := cache(lambda: list(compute()))),
        )
        return get_rows

    return register


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def rmse(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


@cache
def predicted(pair: tuple) -> float:
    return TOWN.predict(*pair, STANDALONE_CF_SETTINGS)[0]


@report("town", "business_id neighbor_rank neighbor_id co_raters weight")
def similar_businesses():
    for business, raters in TOWN.audiences.items():
        neighbors = [
            (-weight, neighbor, len(raters & neighbor_raters))
            for neighbor, neighbor_raters in TOWN.audiences.items()
            if neighbor != business and len(raters & neighbor_raters) >= 5
            if (weight := TOWN.weight(business, neighbor, Similarity("cell_mean"))) > 0
        ]
        for rank, (neg_weight, neighbor, co_raters) in enumerate(
            sorted(neighbors)[:10], 1
        ):
            yield business, rank, neighbor, co_raters, -neg_weight


@report("town", "user_id list_rank business_id score votes")
def recommend_businesses():
    for user, basket in TOWN.baskets.items():
        votes = group_rows(
            (candidate, (TOWN.cells[user, business], weight))
            for business, _, candidate, _, weight in similar_businesses()
            if business in basket and candidate not in basket
        )
        scores = {
            candidate: min(max(fmean(*zip(*group)), 1.0), 5.0)
            for candidate, group in votes.items()
        }
        top_businesses = sorted(
            votes, key=lambda b: (-round(scores[b], 6), -len(votes[b]), b)
        )[:10]
        yield from (
            (user, rank, b, scores[b], len(votes[b]))
            for rank, b in enumerate(top_businesses, 1)
        )


@report("town", "cutoff users hits precision_at recall_at coverage")
def recommendation_hit_rate():
    relevant = {
        pair for pair, stars in LABELS.items() if stars >= 4 and pair not in TOWN.cells
    }
    num_users = len({user for user, _ in relevant})
    for cutoff in (1, 5, 10):
        recommended = {
            (user, b) for user, rank, b, *_ in recommend_businesses() if rank <= cutoff
        }
        hits = len(relevant & recommended)
        coverage = len({b for _, b in recommended}) / len(TOWN.audiences)
        yield cutoff, num_users, hits, hits / (num_users * cutoff), hits / len(
            relevant
        ), coverage


@report("town", "user_id business_id neighbor_rank neighbor_id weight stars")
def top_neighbors():
    for user, target in REQUESTED_PAIRS:
        if user in TOWN.baskets and target in TOWN.audiences:
            neighbors = (
                (-TOWN.weight(target, b, STANDALONE_CF_SETTINGS.similarity), b)
                for b in TOWN.baskets[user]
            )
            for rank, (neg_weight, b) in enumerate(sorted(neighbors)[:50], 1):
                yield user, target, rank, b, -neg_weight, TOWN.cells[user, b]


@report("town", "user_id pairs business_ids predictions labels")
def predictions_by_user():
    for user, pairs in group_rows(
        (pair[0], pair) for pair in sorted(REQUESTED_PAIRS)
    ).items():
        array_columns = (
            [b for _, b in pairs],
            list(map(predicted, pairs)),
            list(map(LABELS.get, pairs)),
        )
        yield user, len(pairs), *array_columns


@report("market", "business_a business_b support is_frequent")
def candidate_pairs():
    frequent = sorted(b for b in MARKET.audiences if SUPPORT[b,] >= 10)
    return [
        (*pair, SUPPORT[pair], SUPPORT[pair] >= 10)
        for pair in combinations(frequent, 2)
    ]


@report("market", "itemset set_size support is_frequent")
def pruned_candidates():
    for size in range(3, len(MARKET.audiences)):
        for itemset in combinations(sorted(MARKET.audiences), size):
            if all(SUPPORT[subset] >= 10 for subset in combinations(itemset, size - 1)):
                yield list(itemset), size, SUPPORT[itemset], SUPPORT[itemset] >= 10


@report("market", "antecedent consequent support confidence lift")
def association_rules():
    for itemset, support in SUPPORT.items():
        for consequent in itemset if support >= 10 and len(itemset) > 1 else ():
            antecedent = tuple(b for b in itemset if b != consequent)
            if 2 * support >= SUPPORT[antecedent]:
                confidence = support / SUPPORT[antecedent]
                lift = confidence * len(MARKET.baskets) / SUPPORT[consequent,]
                yield list(antecedent), consequent, support, confidence, lift


@report("market", "user_id list_rank business_id confidence rules")
def rule_recommendations():
    for user, basket in MARKET.baskets.items():
        confidences = group_rows(
            (consequent, confidence)
            for antecedent, consequent, _, confidence, _ in association_rules()
            if basket.issuperset(antecedent) and consequent not in basket
        )
        top_businesses = sorted(confidences, key=lambda b: (-max(confidences[b]), b))[
            :5
        ]
        yield from (
            (user, rank, b, max(confidences[b]), len(confidences[b]))
            for rank, b in enumerate(top_businesses, 1)
        )


@report("town", "predictor pairs covered_pairs rmse")
def baseline_rmse():
    global_mean = fmean(stars for *_, stars in TOWN.rows)
    baselines = {
        "user_mean": (0, {user: TOWN.distinct_mean(0, user) for user in TOWN.baskets}),
        "item_mean": (1, {b: TOWN.distinct_mean(1, b) for b in TOWN.audiences}),
        "user_profile": (
            0,
            {row[0]: row[2] for row in DATASETS["town"]["user_profiles"]},
        ),
        "business_profile": (
            1,
            {row[0]: row[1] for row in DATASETS["town"]["business_profiles"]},
        ),
    }
    yield "global_mean", len(LABELS), len(LABELS), rmse(
        global_mean - s for s in LABELS.values()
    )
    for name, (key_index, values) in baselines.items():
        finite = {
            key: value
            for key, value in values.items()
            if is_valid_rating(key, key, value)
        }
        errors = [
            finite.get(pair[key_index], global_mean) - stars
            for pair, stars in LABELS.items()
        ]
        yield name, len(LABELS), sum(
            pair[key_index] in finite for pair in LABELS
        ), rmse(errors)


@report("town", "history_band audience_band pairs rmse")
def rmse_by_activity():
    def get_band(ids) -> int:
        return max(
            lower_bound
            for lower_bound in (0, 1, 5, 20, 100)
            if lower_bound <= len(ids or ())
        )

    errors_by_band = group_rows(
        (
            (get_band(TOWN.baskets.get(u)), get_band(TOWN.audiences.get(b))),
            predicted((u, b)) - stars,
        )
        for (u, b), stars in LABELS.items()
    )
    return [
        (*bands, len(errors), rmse(errors)) for bands, errors in errors_by_band.items()
    ]


@report("town", "error_rank business_id pairs squared_error mean_prediction mean_stars")
def worst_predicted_businesses():
    scored = group_rows(
        (pair[1], (predicted(pair), stars)) for pair, stars in LABELS.items()
    )
    squared_errors = {
        b: round(sum((p - s) ** 2 for p, s in group), 6) for b, group in scored.items()
    }
    for rank, b in enumerate(
        sorted(squared_errors, key=lambda b: (-squared_errors[b], b))[:100], 1
    ):
        yield rank, b, len(scored[b]), squared_errors[b], *map(fmean, zip(*scored[b]))


@report("town", "user_id pairs dcg ndcg")
def ranking_quality():
    def dcg(gains) -> float:
        return sum(
            gain / math.log2(rank + 1) for rank, gain in enumerate(gains[:10], 1)
        )

    for user, pairs in group_rows((pair[0], pair) for pair in LABELS).items():
        pairs.sort(key=lambda pair: (-round(predicted(pair), 6), pair))
        gains = [min(max(LABELS[pair], 1), 5) for pair in pairs]
        if len(pairs) >= 2:
            yield user, len(pairs), dcg(gains), dcg(gains) / dcg(
                sorted(gains, reverse=True)
            )


@report("town", "k mean_mode pairs rmse")
def neighborhood_sweep():
    for k in (5, 10, 25, 50, 100):
        for mode, mean in (("distinct", "distinct_mean"), ("all", "cell_mean")):
            settings = replace(
                STANDALONE_CF_SETTINGS, neighbors=k, similarity=Similarity(mean)
            )
            errors = [
                TOWN.predict(*pair, settings)[0] - stars
                for pair, stars in LABELS.items()
            ]
            yield k, mode, len(LABELS), rmse(errors)


@report("town", "fold pairs cold_pairs rmse")
def item_cf_cross_validation():
    rows = DATASETS["town"]["ratings"]
    folds = {row[:2]: seq % 5 for seq, row in enumerate(rows) if is_valid_rating(*row)}
    for fold in range(5):
        train_ratings = Ratings([row for row in rows if folds.get(row[:2]) != fold])
        predictions = {
            pair: train_ratings.predict(*pair, STANDALONE_CF_SETTINGS)
            for pair in folds
            if folds[pair] == fold
        }
        num_cold_start = sum(
            source not in ("cf", "neutral") for _, source in predictions.values()
        )
        yield fold, len(predictions), num_cold_start, rmse(
            predictions[pair][0] - TOWN.cells[pair] for pair in predictions
        )


@report(
    "town",
    "total_rows usable_rows off_scale_rows users businesses cells density longest_history "
    "largest_audience co_ratings",
)
def rating_data_summary():
    num_users = len(TOWN.baskets)
    num_businesses = len(TOWN.audiences)
    num_cells = len(TOWN.cells)
    num_out_of_range = sum(not 1 <= stars <= 5 for *_, stars in TOWN.rows)
    co_ratings = sum(math.comb(len(basket), 2) for basket in TOWN.baskets.values())
    counts = (
        len(DATASETS["town"]["ratings"]),
        len(TOWN.rows),
        num_out_of_range,
        num_users,
        num_businesses,
        num_cells,
    )
    yield *counts, num_cells / (num_users * num_businesses), 100, 100, co_ratings


@report("town", "seq user_id business_id route fallback candidates")
def cold_start_routing():
    routes = {
        "user_mean": "new_business",
        "item_mean": "new_user",
        "constant": "both_new",
    }
    for seq, (user, business, _) in enumerate(REQUESTS):
        score, source = TOWN.predict(user, business, STANDALONE_CF_SETTINGS)
        if None in (user, business):
            yield seq, user, business, "invalid", None, 0
        elif source in routes:
            yield seq, user, business, routes[source], score, 0
        else:
            yield seq, user, business, "warm", None, len(TOWN.baskets[user])


@report("town", "entity entity_id problem profile_rows rating_rows pair_rows")
def profile_gaps():
    for key_index, entity in enumerate(("user", "business")):
        profiles = group_rows(
            (row[0], row[1:]) for row in DATASETS["town"][f"{entity}_profiles"]
        )
        rating_counts = Counter(row[key_index] for row in TOWN.rows)
        request_counts = Counter(
            row[key_index] for row in REQUESTS if row[:2] in REQUESTED_PAIRS
        )
        for key in rating_counts | request_counts:
            counts = len(rows := profiles[key]), rating_counts[key], request_counts[key]
            if not rows:
                yield entity, key, "missing", *counts
            elif not all(is_valid_rating(key, key, value) for value in rows[-1]):
                yield entity, key, "incomplete", *counts
            elif len(rows) > 1:
                yield entity, key, "repeated", *counts


@report("town", "user_id business_id training_stars validation_stars pair_rows")
def validation_leakage():
    for pair, num_rows in Counter(
        row[:2] for row in REQUESTS if row[:2] in TOWN.cells
    ).items():
        yield *pair, TOWN.cells[pair], LABELS.get(pair), num_rows


@report(
    "town",
    "file_name line_count header_lines short_lines missing_id_lines bad_stars_lines "
    "accepted_lines off_scale_lines",
)
def rating_file_audit():
    return [
        ("a", 12, 2, 2, 2, 2, 4, 2),
        ("b", 1, 1, 0, 0, 0, 0, 0),
        ("c", 3, 2, 0, 0, 1, 0, 0),
    ]
