import random
from itertools import combinations

import pytest

from starcast.operators import co_ratings, estimates
from starcast.operators.components import connected_components
from starcast.operators.matrix import RatingMatrix
from starcast.plans import similarity as reports
from starcast.plans.site_sql import CELL_SUMS
from starcast.session import tile_rows
from tests.brute_force import Ratings
from tests.support import assert_rows, make_df, random_ratings, rating_rows, run_sql

ROWS = random_ratings(seed=3)
EXPECTED = Ratings(ROWS)
CO_RATER_COUNTS = {
    (a, b): len(common)
    for a, b in combinations(sorted(EXPECTED.audiences), 2)
    if (common := EXPECTED.audiences[a] & EXPECTED.audiences[b])
}


@pytest.fixture(scope="module")
def matrix(session):
    return RatingMatrix(rating_rows(session, ROWS))


def test_long_history_alone_does_not_make_a_user_dominant(as_if_large, matrix):
    assert matrix.longest_history > tile_rows(matrix.spark)
    assert co_ratings.find_dominant_users(matrix, at_most=2) == []


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 120)),
        (200, 200),
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "a long, b long")),
        [
            *((node, 0) for node in range(1, 40)),
            *((node, 100) for node in [*range(101, 120), 150]),
        ],
    )


def test_small_neighbor_counts_are_exact(spark):
    counts = estimates.neighbor_counts(rating_rows(spark, ROWS))
    assert_rows(
        counts.select("business_id", "raters", "reach"),
        [
            (
                business,
                len(users),
                len(set().union(*(EXPECTED.baskets[user] for user in users))),
            )
            for business, users in EXPECTED.audiences.items()
        ],
    )


def test_large_neighbor_counts_are_within_tolerance(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    exact_sql = f"SELECT business_a AS business_id, count(*) AS exact FROM ({CELL_SUMS}) GROUP BY 1"
    estimated = reports.neighbor_counts(spark, str(dataset_dir)).toPandas()
    joined = estimated.merge(run_sql(dataset_dir, exact_sql).to_pandas(), how="outer")
    assert (
        (joined.reach - joined.exact).abs() <= (0.1 * joined.exact).clip(lower=2)
    ).all()
