import math
import random
from dataclasses import replace
from itertools import product

import pytest

from starcast.functions.weights import CELL_MEAN, DefaultVotes, Similarity
from starcast.operators import neighbors
from starcast.operators.item_cf import (
    BLENDING_SETTINGS,
    STANDALONE_SETTINGS,
    FilteringSettings,
    ItemCF,
)
from starcast.operators.matrix import RatingMatrix
from starcast.operators.shortlists import shortlists
from starcast.plans import filtering
from starcast.session import TILE_ROWS
from tests.brute_force import Ratings
from tests.support import (
    assert_rows,
    make_df,
    random_ratings,
    rating_rows,
    session_settings,
    write_dataset,
)

PAIRS_SCHEMA = "user_id string, business_id string"

# Each business's ratings in order; u4 rates E twice.
WORKED_EXAMPLE = {
    "A": [("u1", 5), ("u2", 5), ("u3", 2)],
    "B": [("u1", 4), ("u2", 5), ("u3", 1), ("u4", 4)],
    "C": [("u1", 1), ("u3", 5), ("u4", 2), ("u5", 4)],
    "D": [("u2", 3), ("u4", 3)],
    "E": [("u4", 1), ("u4", 5), ("u6", 5)],
}
# (user_id, business_id, standalone prediction, blending prediction, source)
WORKED_EXAMPLE_PREDICTIONS = [
    ("u4", "A", 3.948471, 3.927696, "cf"),
    ("u5", "A", 3.0, 3.0, "neutral"),
    ("u6", "A", 5.0, 5.0, "cf"),
    ("u1", "A", 4.522136, 4.508623, "cf"),
    ("u2", "C", 3.0, 3.0, "cf"),
    ("u2", "Z", 4.0, 4.0, "user_mean"),
    ("u3", "Z", 2.666667, 2.666667, "user_mean"),
    ("u9", "A", 3.5, 3.5, "item_mean"),
    ("u9", "Z", 2.5, 3.0, "constant"),
]


@pytest.fixture(scope="module")
def example(session):
    rows = [
        (u, b, float(s)) for b, ratings in WORKED_EXAMPLE.items() for u, s in ratings
    ]
    return RatingMatrix(rating_rows(session, rows))


@pytest.mark.parametrize(
    "settings, column", [(STANDALONE_SETTINGS, 2), (BLENDING_SETTINGS, 3)]
)
def test_worked_example_covers_every_prediction_source(
    spark, example, settings, column
):
    pairs = make_df(
        spark, [row[:2] for row in WORKED_EXAMPLE_PREDICTIONS], PAIRS_SCHEMA
    )
    predictions = ItemCF(example, settings).predict(pairs)
    assert_rows(
        predictions.selectExpr(
            "user_id", "business_id", "round(prediction, 6)", "source"
        ),
        [(*row[:2], row[column], row[4]) for row in WORKED_EXAMPLE_PREDICTIONS],
    )


def test_worked_example_covers_every_weight_rule(spark, example):
    weights = ItemCF(example).weights(
        make_df(spark, [("u4", "A"), ("u6", "E")], PAIRS_SCHEMA)
    )
    assert_rows(
        weights,
        [
            ("A", "B", 3, "pearson", 7 / math.sqrt(58.5)),
            ("A", "C", 2, "pearson", -1.0),
            ("A", "D", 1, "zero_variance", 1.0),
            ("A", "E", 0, "mean_ratio", 3 / 3.5),
            ("E", "E", 2, "pearson", 1.0),
        ],
    )


@pytest.mark.parametrize(
    "seed, settings",
    [
        (1, replace(STANDALONE_SETTINGS, neighbors=2)),
        (2, FilteringSettings(4, Similarity(CELL_MEAN, DefaultVotes(raters=5)))),
    ],
)
def test_predictions_match_brute_force(spark, any_size, seed, settings):
    rows = random_ratings(seed, rows=60)
    expected = Ratings(rows)
    pairs = list(
        product([*expected.baskets, "newcomer"], [*expected.audiences, "opening"])
    )
    predictor = ItemCF(RatingMatrix(rating_rows(spark, rows)), settings)
    assert_rows(
        predictor.predict(
            make_df(spark, [*pairs, (None, "b0"), ("u0", None)], PAIRS_SCHEMA)
        ),
        [(*pair, *expected.predict(*pair, settings)) for pair in pairs],
    )


def test_small_request_batch_uses_only_relevant_submatrix(spark, any_size, monkeypatch):
    unrelated_rows = [
        (f"far{n % 3000}", f"away{n % 77}", 1.0 + n % 5) for n in range(6000)
    ]
    rows = random_ratings(seed=9) + unrelated_rows + [("u4", "away0", 2.0)]
    pairs = [("u0", "b1"), ("u1", "😀")]
    submatrices = []
    original_restricted_to = RatingMatrix.restricted_to

    def spy_restricted_to(*args):
        submatrices.append(original_restricted_to(*args))
        return submatrices[-1]

    monkeypatch.setattr(RatingMatrix, "restricted_to", spy_restricted_to)
    predictions = ItemCF(RatingMatrix(rating_rows(spark, rows))).predict(
        make_df(spark, pairs, PAIRS_SCHEMA)
    )
    assert_rows(
        predictions,
        [(*pair, *Ratings(rows).predict(*pair, STANDALONE_SETTINGS)) for pair in pairs],
    )
    assert submatrices[0].cell_count == submatrices[0].cells.count() < 200


def test_duplicate_requests_each_get_a_prediction(spark, example):
    requests = rating_rows(spark, [("u6", "A", None)] * 3 + [(None, "A", 1.0)])
    predictions = ItemCF(example).predict_rows(requests).select("seq", "prediction")
    assert_rows(predictions, [(0, 5.0), (1, 5.0), (2, 5.0)])


def test_identical_ratings_have_zero_variance_despite_floating_point_error(spark):
    rows = [(user, "flat", 0.1) for user in "abc"] + [
        ("a", "other", 5.0),
        ("d", "other", 1.0),
    ]
    predictor = ItemCF(RatingMatrix(rating_rows(spark, rows)), BLENDING_SETTINGS)
    weights = predictor.weights(make_df(spark, [("d", "flat")], PAIRS_SCHEMA))
    assert_rows(weights, [("flat", "other", 1, "zero_variance", 1.0)])


def test_prediction_falls_back_to_constant_without_ratings(spark):
    predictor = ItemCF(RatingMatrix(rating_rows(spark, [("u", "b", None)])))
    assert_rows(
        predictor.predict(make_df(spark, [("u", "b")], PAIRS_SCHEMA)),
        [("u", "b", 2.5, "constant")],
    )


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="neighbors"):
        FilteringSettings(neighbors=0)
    with pytest.raises(ValueError, match="mean"):
        Similarity("median")


def test_heavy_user_predictions_are_independent_of_other_requests(spark, tmp_path):
    rows = [
        row for row in random_ratings(seed=4, businesses=70, rows=300) if row[2] != 10
    ]
    reference = Ratings(rows)
    user_pairs = [("u0", f"b{n}") for n in range(5)]
    other_pairs = [(user, f"b{n}") for user in reference.baskets for n in range(5, 9)]
    expected = [
        (*pair, True, reference.predict(*pair, STANDALONE_SETTINGS)[0])
        for pair in user_pairs
    ]
    assert len({row[-1] for row in expected}) == len(user_pairs)
    for name, pairs in {
        "alone": user_pairs,
        "among_others": user_pairs + other_pairs,
    }.items():
        requests = [(*pair, None) for pair in pairs]
        dataset_dir = write_dataset(
            tmp_path / name, ratings=rows, validation_pairs=requests
        )
        predictions = filtering.warm_and_cold_predictions(spark, dataset_dir).collect()
        assert_rows([row for row in predictions if row[:2] in user_pairs], expected)


@pytest.mark.parametrize("mean", ["distinct_mean", "cell_mean"])
def test_shortlists_for_long_history_contain_nearest_neighbors(
    spark, monkeypatch, mean
):
    rng = random.Random(6)
    stars = [-1.0, 0.0, 1.0, 2.0, 3.0, 4.0, 4.5, 5.0]
    rows = [("busy", f"b{n}", rng.choice(stars)) for n in range(400)]
    for n in range(60):
        rated = [
            f"target{n % 30}",
            *(f"b{other}" for other in rng.sample(range(30), 3)),
        ]
        rows += [(f"u{n}", business, rng.choice(stars)) for business in rated]
    rows += [("u0", "unloved", 0.0), ("u1", "between", 2**0.5)]
    pairs = [("busy", name) for name in ["b7", "unloved", "between"]]
    pairs += [("busy", f"target{n}") for n in range(30)]
    expected = Ratings(rows)
    settings = FilteringSettings(5, Similarity(mean))
    captured_shortlists = []

    def spy_shortlists(*args):
        captured_shortlists.append(shortlists(*args))
        return captured_shortlists[-1]

    def get_expected_neighbors(target):
        history = expected.baskets["busy"]
        ranked = sorted(
            (-expected.weight(target, b, settings.similarity), b) for b in history
        )
        return [
            (target, rank, b, -w) for rank, (w, b) in enumerate(ranked[:5], start=1)
        ]

    monkeypatch.setattr(neighbors, "shortlists", spy_shortlists)
    with session_settings(spark, {TILE_ROWS: 20}):
        predictor = ItemCF(RatingMatrix(rating_rows(spark, rows)), settings)
        actual = predictor.explain(make_df(spark, pairs, PAIRS_SCHEMA)).drop(
            "user_id", "stars"
        )
        assert_rows(
            actual,
            [row for _, target in pairs for row in get_expected_neighbors(target)],
        )
    assert captured_shortlists[0].count() < 40 * len(pairs)
