import math

import numpy as np
import pytest

from starcast.llm import search, voronoi
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df


def make_vectors(spark, rows):
    return make_df(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_knn(queries, data, k):
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in data if n != query_id
        ]
        matches += [
            (query_id, r, n, -s) for r, (s, n) in enumerate(sorted(scores)[:k], start=1)
        ]
    return matches


def make_clustered_vectors(count, spread):
    rng = np.random.default_rng(spread)
    centroids = rng.normal(size=(12, 6))
    centroids *= 100 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(0, 12, count)] + rng.normal(0, spread, (count, 6))
    ).astype(int)


@pytest.mark.parametrize("spread", [1, 60])
def test_top_k_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "MATRIX_CELLS", 600)
    points = make_clustered_vectors(900, spread)
    points[::3] = points[0]
    data = list(enumerate(points.tolist()))
    matches = search.find_top_matches(
        make_vectors(spark, data[::10]), make_vectors(spark, data), 5, group_size=8
    )
    assert_rows(matches, brute_force_knn(data[::10], data, 5))


def test_clustered_vectors_are_replicated_to_few_voronoi_cells():
    points = make_clustered_vectors(2000, 1)
    data = voronoi.lift_data(points, np.linalg.norm(points, axis=1).max())
    pivots = data[:60]
    data_dists = voronoi.distances(data, pivots)
    query_dists = voronoi.distances(voronoi.lift_queries(points[:40]), pivots)
    summaries = [
        (dists.argmin(axis=1), dists.min(axis=1)) for dists in (query_dists, data_dists)
    ]
    bounds = voronoi.Bounds.from_summaries(pivots, *summaries, 6)
    assert bounds.needed_by(data, bounds.gaps()).mean() < 0.25


def test_edge_case_rows_ties_and_conflicting_columns(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-3]),
        (-6, [1, 1, 9]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None]), (1, [1, 2]), (2, [0, 9])]
    df = with_conflicting_columns(make_vectors(spark, valid_rows + invalid_rows))
    assert_rows(
        search.find_top_matches(df, df, 20), brute_force_knn(valid_rows, valid_rows, 20)
    )


def test_large_scores_are_exact_or_saturate(spark):
    data = [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**40, 0])]
    matches = search.find_top_matches(
        make_vectors(spark, [(0, [2**30, 1])]), make_vectors(spark, data), 3
    )
    assert_rows(matches, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**61 + 1), (0, 3, 1, 2**61)])


def test_quantization_floors_values_and_drops_invalid_embeddings(spark):
    rows = [[0.5, -0.01], None, [None, 1.0], [math.nan], [math.inf], [-math.inf]]
    embeddings = make_df(
        spark, list(enumerate(rows)), "vec_id bigint, embedding array<float>"
    )
    assert_rows(search.quantize_embeddings(embeddings, 64), [(0, [32, -1])])


def test_empty_input_or_self_match_returns_no_rows(spark):
    df = make_vectors(spark, [(1, [1])])
    assert search.find_top_matches(df, df.limit(0), 3).collect() == []
    assert search.find_top_matches(df.limit(0), df, 3).collect() == []
    assert search.find_top_matches(df, df, 3).collect() == []
