"""Shuffle and write volume of the operators, on synthetic ratings with far more pairs than cells."""

import random
import re
import time
import tracemalloc
from dataclasses import replace
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from starcast.functions import tiles
from starcast.functions.weights import DefaultVotes, Similarity
from starcast.models import boosting, histograms
from starcast.models.offsets import OffsetModel
from starcast.operators import itemsets, rules
from starcast.operators.cold_start import prepare_requests
from starcast.operators.evaluation import ranking_quality
from starcast.operators.features import materialize_training_rows
from starcast.operators.item_cf import STANDALONE_SETTINGS, ItemCF
from starcast.operators.joins import find_hot_keys, lookup_join
from starcast.operators.matrix import RatingMatrix
from starcast.operators.pair_tiles import MAX_SELECTIVE_WIDTH, PairTiles, group_count
from starcast.operators.ratings import union_delivered_ratings
from starcast.scratch import enable_checkpoints, materialize, materialize_all
from starcast.session import HOT_KEY_ROWS, TILE_ROWS
from tests.brute_force import Ratings
from tests.support import (
    assert_rows,
    make_df,
    random_ratings,
    rating_rows,
    session_settings,
)

_rng = random.Random(1)
ROWS = [
    (f"u{user}", f"b{business}", float(_rng.randint(1, 5)))
    for user in range(12)
    for business in _rng.sample(range(90), 40)
]
EXPECTED = Ratings(ROWS)
PAIR_SCHEMA = "user_id string, business_id string"
REQUESTS = list(product(EXPECTED.baskets, sorted(EXPECTED.audiences)[:20]))
NEW_RATINGS = [(f"u{n % 13}", f"b{60 + n % 35}", 0.5 + n % 5) for n in range(100)]
EXPECTED_AFTER_UPSERT = Ratings(ROWS + NEW_RATINGS)

SHUFFLE_STATS_PATTERN = (
    r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=(\S+) (\w+), rowCount=([^,)]+)"
)
BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}


@pytest.fixture(scope="module")
def matrix(session):
    return RatingMatrix(rating_rows(session, ROWS))


@pytest.fixture
def footprint(spark, monkeypatch):
    """Record the rows ``written`` per Parquet write, and the ``rows`` and ``bytes`` of its shuffles."""
    metrics = SimpleNamespace(written=[], rows=[], bytes=[])
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, path):
        df = writer._df.select("*")
        metrics.written.append(len(df.collect()))
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for size, unit, row_count in re.findall(SHUFFLE_STATS_PATTERN, plan):
            metrics.bytes.append(float(size) * BYTES_PER_UNIT[unit])
            metrics.rows.append(float(row_count))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return metrics


@pytest.fixture
def small_tiles(spark, monkeypatch):
    """Lower the size limits to force multiple tiles, each processed in multiple slices."""
    monkeypatch.setattr(tiles, "SLICE_ROWS", 100)
    limits = {TILE_ROWS: 40, "spark.sql.execution.arrow.maxRecordsPerBatch": 30}
    with session_settings(spark, limits):
        yield


def expected_similarities(ratings: Ratings, *similarities) -> dict:
    return {
        (a, b): (
            len(raters_a & raters_b),
            *(ratings.weight(a, b, similarity) for similarity in similarities),
        )
        for (a, raters_a), (b, raters_b) in combinations(
            sorted(ratings.audiences.items()), 2
        )
        if raters_a & raters_b
    }


def test_predict_does_not_shuffle_a_row_per_candidate(
    spark, matrix, small_tiles, footprint
):
    settings = replace(
        STANDALONE_SETTINGS,
        neighbors=7,
        similarity=Similarity(default_votes=DefaultVotes()),
    )
    scores = materialize(
        ItemCF(matrix, settings).predict(make_df(spark, REQUESTS, PAIR_SCHEMA))
    )
    assert_rows(
        scores, [(*pair, *EXPECTED.predict(*pair, settings)) for pair in REQUESTS]
    )
    assert max(footprint.rows) <= len(ROWS) + len(REQUESTS)


def test_matrix_shuffles_each_rating_twice(spark, footprint):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert RatingMatrix(rating_rows(spark, ROWS)).cell_count == len(ROWS)
    assert sum(footprint.rows) == 2 * len(ROWS)


def test_hot_key_handling_preserves_statistics_and_id_order(spark):
    ratings = rating_rows(spark, random_ratings(seed=2))

    def collect_matrix_tables() -> list:
        matrix = RatingMatrix(ratings)
        ids = [
            row.business_id for row in matrix.businesses.orderBy("business").collect()
        ]
        assert ids == sorted(set(ids))
        tables = (
            matrix.by_id,
            matrix.users,
            matrix.businesses,
            matrix.with_pair_ids(matrix.cells),
        )
        return [table.drop("user", "business").collect() for table in tables]

    baseline = collect_matrix_tables()
    with session_settings(spark, {HOT_KEY_ROWS: 9}):
        for actual, expected in zip(collect_matrix_tables(), baseline):
            assert_rows(actual, expected)


def test_requested_weights_do_not_shuffle_business_pairs(
    spark, matrix, small_tiles, footprint
):
    weights = materialize(ItemCF(matrix).weights(make_df(spark, REQUESTS, PAIR_SCHEMA)))
    required_pairs = {
        (target, other) for user, target in REQUESTS for other in EXPECTED.baskets[user]
    }
    raters = EXPECTED.audiences
    similarity = STANDALONE_SETTINGS.similarity
    assert_rows(
        weights.drop("weight_rule"),
        [
            (a, b, len(raters[a] & raters[b]), EXPECTED.weight(a, b, similarity))
            for a, b in required_pairs
        ],
    )
    assert max(footprint.rows) <= len(ROWS) + len(REQUESTS)


@pytest.mark.parametrize("leaves", [4, 300])
def test_histograms_do_not_copy_rows_per_feature(leaves):
    rng = np.random.default_rng(0)
    num_rows = 100_000
    num_features = 6
    leaf_ids = rng.integers(leaves, size=num_rows)
    bins = rng.integers(8, size=(num_rows, num_features), dtype="u1")
    block = leaf_ids, bins, np.ones(num_rows), rng.normal(size=num_rows)
    tracemalloc.start()
    bands = dict(histograms.build_band_histograms(block, 8))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    bin_indices = (
        leaf_ids[:, None] * num_features + np.arange(num_features)
    ) * 8 + bins
    expected = np.bincount(bin_indices.ravel(), np.repeat(block[3], num_features))
    assert np.array_equal(
        np.concatenate([sums[1] for _, sums in bands.values()]), expected
    )
    assert peak_bytes < 2 * bin_indices.nbytes


def test_itemset_mining_writes_co_ratings_only_for_frequent_pairs(
    matrix, small_tiles, footprint
):
    pairs = (
        itemsets.frequent_itemsets(matrix, 7)
        .filter("set_size = 2")
        .drop("set_size")
        .collect()
    )
    co_rater_counts = expected_similarities(EXPECTED).items()
    assert_rows(
        pairs, [(list(pair), count) for pair, (count,) in co_rater_counts if count >= 7]
    )
    assert pairs and max(footprint.written) <= len(ROWS)


def test_min_co_raters_reduces_tile_shuffle_bytes(matrix, small_tiles, footprint):
    pair_tiles = matrix.tiles("cell_mean")
    centering = {"cell_mean": "stars"}
    unfiltered = materialize(pair_tiles.sums(centering))
    unfiltered_bytes = sum(footprint.bytes)
    footprint.bytes.clear()
    filtered = materialize(pair_tiles.sums(centering, min_co_raters=5))
    assert_rows(filtered, unfiltered.filter("co_raters >= 5"))
    assert sum(footprint.bytes) < 0.9 * unfiltered_bytes


def test_non_positive_candidates_are_filtered_before_shuffle(spark, matrix, footprint):
    requests = prepare_requests(matrix, make_df(spark, REQUESTS, PAIR_SCHEMA))
    predictor = ItemCF(matrix)
    footprint.bytes.clear()
    unfiltered = materialize(predictor.neighbors(requests))
    unfiltered_bytes = sum(footprint.bytes)
    footprint.bytes.clear()
    positive = materialize(predictor.neighbors(requests, only_positive=True))
    assert_rows(positive, unfiltered.filter("weight > 0"))
    assert sum(footprint.bytes) < unfiltered_bytes


def test_tiles_grow_to_max_width_before_replication_increases():
    group_counts = {
        side: group_count(side, cores=8, is_selective=True) for side in (1, 13, 26, 400)
    }
    assert group_counts[1] == 1
    assert group_counts[13] == group_counts[26] == 7
    assert MAX_SELECTIVE_WIDTH - 1 < 400 / group_counts[400] <= MAX_SELECTIVE_WIDTH


def test_lookup_join_detects_hot_keys_without_shuffling_all_keys(spark, footprint):
    skewed_df = spark.range(50_000).selectExpr("id", "if(id < 5000, id, 0) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            lookup_join(skewed_df, lookup_df, "key").filter("value = -key").count()
            == 50_000
        )
    assert max(footprint.rows) < 500
    assert [
        row.key for row in find_hot_keys(skewed_df, "key", estimate=True).collect()
    ] == [0]


def test_prepare_requests_evaluates_input_once(spark, matrix):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    pairs = make_df(spark, REQUESTS, PAIR_SCHEMA).mapInArrow(count_rows, PAIR_SCHEMA)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        requests = prepare_requests(matrix, pairs)
    assert_rows(requests.filter(col("route") == "warm").select(pairs.columns), REQUESTS)
    assert rows_read.value == len(REQUESTS)


def make_dense_tile(num_users: int, num_businesses: int) -> tiles.Tile:
    """Build a single-group tile where every business has mean 3 and 4 stars from every user."""
    user, business = np.divmod(np.arange(num_users * num_businesses), num_businesses)
    cells = {
        "user": user,
        "business": business,
        "stars": 4.0 + 0 * user,
        "group": 0 * user,
    }
    [routed] = tiles.route_to_tiles([pa.record_batch(cells)], 1, ["business", "stars"])
    group = pa.table(
        {"business": np.arange(num_businesses), "mean": np.full(num_businesses, 3.0)}
    )
    payloads = {False: routed, True: tiles.serialize_tables([(0, group)])}
    return tiles.Tile(
        [
            batch.to_pylist()[0] | {"is_group": is_group}
            for is_group, batch in payloads.items()
        ]
    )


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_requested_pairs_are_summed_in_bounded_memory():
    tile, pair_keys = make_dense_tile(400, 100), np.flatnonzero(
        np.triu(np.ones((100, 100)))
    )
    pair_keys = np.concatenate([pair_keys, np.arange(10_000, 15_000)])
    sums, peak_bytes = measure_peak_memory(
        lambda: tile.sums({"mean": "stars"}, pair_keys)
    )
    assert np.array_equal(sums["mean_xy"], np.where(pair_keys < 10_000, 400, 0))
    assert peak_bytes < 150 * tiles.SLICE_ROWS


def test_ranking_breaks_ties_by_neighbor_at_any_magnitude():
    weights = [-(2**62), -1, 0, 10**9, 10**9]
    rows = [(r, 2**50 - n, w) for r in (2**40, 3) for n, w in enumerate(weights)]
    table = pa.table(list(map(list, zip(*rows))), ["request", "neighbor", "units"])
    top_neighbors = tiles.select_top_neighbors(
        tiles.serialize_tables([(0, table)]).to_pylist(), 4
    ).to_pydict()
    ranked = list(enumerate([4, 3, 2, 1], 1))
    expected = [
        (r, 2**50 - n, weights[n], rank) for r in (2**40, 3) for rank, n in ranked
    ]
    assert_rows(zip(*top_neighbors.values()), expected)


@pytest.mark.parametrize(
    "min_co_raters, pairs", [(1, 4950), (5, 4950), (400, 4950), (401, 0)]
)
def test_pairs_meeting_min_support_are_found_in_bounded_memory(min_co_raters, pairs):
    tile = make_dense_tile(400, 100)
    keys, peak_bytes = measure_peak_memory(lambda: tile.supported(min_co_raters))
    assert len(keys) == len(set(keys)) == pairs
    assert peak_bytes < 150 * tiles.SLICE_ROWS


DENSE_RATINGS = [
    (f"u{user}", f"b{business}", 4.0) for user in range(30) for business in range(8)
]


def test_itemset_mining_does_not_write_occurrences_beyond_pairs(spark, footprint):
    actual = itemsets.frequent_itemsets(RatingMatrix(rating_rows(spark, DENSE_RATINGS)))
    assert_rows(
        actual,
        [
            (list(itemset), len(itemset), 30)
            for itemset in Ratings(DENSE_RATINGS).supports()
        ],
    )
    assert max(footprint.written + footprint.rows) <= 30 * 28


def test_candidate_itemsets_are_not_recounted(spark, footprint):
    candidates = materialize(
        itemsets.pruned_candidates(RatingMatrix(rating_rows(spark, DENSE_RATINGS)))
    )
    larger_itemsets = (
        itemset for itemset in Ratings(DENSE_RATINGS).supports() if len(itemset) > 2
    )
    assert_rows(
        candidates,
        [(list(itemset), len(itemset), 30, True) for itemset in larger_itemsets],
    )
    assert max(footprint.written + footprint.rows) <= 8 * 2**7


def test_incoming_ratings_override_existing_without_a_join(spark, any_size, footprint):
    existing = rating_rows(spark, ROWS).withColumn(
        "seq", col("seq") + (2**63 - len(ROWS))
    )
    incoming = rating_rows(spark, NEW_RATINGS).withColumn("seq", col("seq") + -(2**63))
    combined = materialize(union_delivered_ratings(existing, incoming))
    assert not footprint.rows
    assert_rows(
        RatingMatrix(combined).by_id,
        [(*pair, stars) for pair, stars in EXPECTED_AFTER_UPSERT.cells.items()],
    )


LONG_ID_RATINGS = [
    (user.ljust(1000), business.ljust(1000), stars) for user, business, stars in ROWS
]


def test_only_incomplete_training_rows_are_stored_with_their_ids(spark):
    training_df = rating_rows(spark, ROWS[:2]).withColumn(
        "has_features", col("seq") == 0
    )
    expected = [(None, None, None, ROWS[0][2], True), (1, *ROWS[1], False)]
    assert_rows(materialize_training_rows(training_df), expected)


def test_with_pair_ids_shuffles_each_user_id_once(spark, footprint):
    rows = [(user.ljust(1000), business, stars) for user, business, stars in ROWS]
    matrix = RatingMatrix(rating_rows(spark, rows))
    footprint.bytes.clear()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cells_with_ids = materialize(matrix.with_pair_ids(matrix.cells))
    assert_rows(cells_with_ids.select("user_id", "business_id", "stars"), rows)
    assert max(footprint.bytes) < 200 * len(rows)


@pytest.mark.parametrize("hot_key_rows", [5, 10_000])
def test_offset_iterations_do_not_shuffle_a_row_per_id(
    spark, matrix, footprint, hot_key_rows
):
    with session_settings(spark, {TILE_ROWS: 15, HOT_KEY_ROWS: hot_key_rows}):
        model = OffsetModel.fit(matrix, sweeps=3)
    assert [row_count for row_count in footprint.rows if row_count > 30] == [len(ROWS)]
    mean = np.mean([row[2] for row in ROWS])
    offsets = [dict.fromkeys(EXPECTED.baskets, 0.0), {}]
    for axis in (1, 0) * 3:
        for entity_id in {row[axis] for row in ROWS}:
            entity_rows = [row for row in ROWS if row[axis] == entity_id]
            residual_sum = sum(
                row[2] - mean - offsets[1 - axis][row[1 - axis]] for row in entity_rows
            )
            offsets[axis][entity_id] = float(residual_sum / (len(entity_rows) + 5))
    assert_rows(model.users, offsets[0].items())
    assert_rows(model.businesses, offsets[1].items())


@pytest.fixture
def leftover_shuffles(spark):
    """Return a function that waits for Spark's cleanup and lists the test's remaining shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def poll_remaining_files() -> set:
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        return list_shuffle_files() - initial_files

    initial_files = list_shuffle_files()
    return poll_remaining_files


def test_materialize_all_removes_shuffle_files_and_restores_config(
    spark, leftover_shuffles
):
    original_conf = spark.conf.getAll
    tables = materialize_all(
        *(spark.range(num_rows).repartition(3) for num_rows in (5, 5000))
    )
    assert [len(table.collect()) for table in tables] == [5, 5000]
    assert not leftover_shuffles()
    assert spark.conf.getAll == original_conf


def test_split_search_removes_histogram_shuffle_files(
    spark, monkeypatch, leftover_shuffles
):
    monkeypatch.setattr(boosting, "FAN_IN", 1)
    bins = np.arange(4, dtype="u1")[:, None]
    residuals = np.array([1.0, 1.0, 5.0, 5.0])
    block = 0, (np.zeros(4, int), bins, np.ones(4), residuals)
    best_splits = boosting._best_splits(
        spark.sparkContext.parallelize([block] * 4, 4), [0], 1, (1, 4)
    )
    assert best_splits[0][["threshold", "gain"]].tolist() == [(2, 64.0)]
    assert not leftover_shuffles()


def test_duplicate_requests_shuffle_ids_three_times(spark, footprint):
    predictor = ItemCF(RatingMatrix(rating_rows(spark, LONG_ID_RATINGS)))
    expected = Ratings(LONG_ID_RATINGS)
    pairs = [row[:2] for row in LONG_ID_RATINGS[:200] + LONG_ID_RATINGS[:5]] + [
        ("new", LONG_ID_RATINGS[0][1])
    ] * 2
    rows = [(*pair, request_id) for request_id, pair in enumerate(pairs)]
    requests = make_df(spark, [*rows, (None, "b1", -1)], f"{PAIR_SCHEMA}, request long")
    footprint.bytes.clear()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        predictions = materialize(predictor.predict_rows(requests))
    assert_rows(
        predictions,
        [(*row, *expected.predict(*row[:2], STANDALONE_SETTINGS)) for row in rows],
    )
    assert sum(size > 1900 * 200 for size in footprint.bytes) == 3


def test_training_retains_only_latest_checkpoint(spark, monkeypatch):
    enable_checkpoints(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    preexisting = set(checkpoint_dir.glob("rdd-*"))
    checkpoint_counts = []
    original_subtract = boosting._subtract

    def spy_subtract(*args):
        checkpoint_counts.append(len(set(checkpoint_dir.glob("rdd-*")) - preexisting))
        return original_subtract(*args)

    monkeypatch.setattr(boosting, "CHECKPOINT_INTERVAL", 1)
    monkeypatch.setattr(boosting, "_subtract", spy_subtract)
    training_df = spark.range(1000).selectExpr(
        "double(id % 2) AS x", "1 + 4D * (id % 2) AS stars"
    )
    model = boosting.train(
        training_df, boosting.BoostingSettings(trees=4, max_depth=1), ["x"]
    )
    assert len(model.trees) == 4
    assert checkpoint_counts == [0, 1, 1, 1]
    assert set(checkpoint_dir.glob("rdd-*")) <= preexisting


def test_pair_order_compresses_well_with_many_businesses(spark, tmp_path):
    skewed_key_expr = "bigint(60000 * pow(pmod(xxhash64(id), 1000000) / 1e6, 3))"
    cells = (
        spark.range(150_000)
        .selectExpr("id div 8 AS user", f"{skewed_key_expr} AS business")
        .distinct()
    )
    names = spark.range(60_000).selectExpr(
        "id AS business", "left(md5(string(id)), 22) AS name"
    )
    pairs = PairTiles(cells, names, squares=1).sums({}, ["name", "business"])
    orderings = {
        "given": pairs,
        "by_code": pairs.sortWithinPartitions("business_a", "business_b"),
    }
    sizes, checksums = {}, set()
    for name, df in orderings.items():
        df.drop("business_a", "business_b").write.parquet(path := str(tmp_path / name))
        sizes[name] = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
        checksums.add(
            spark.read.parquet(path).selectExpr("count(*)", "sum(hash(*))").first()
        )
    assert len(checksums) == 1
    assert sizes["given"] < 0.8 * sizes["by_code"]


def test_reading_predictions_does_not_depend_on_tile_shuffles(spark, matrix, footprint):
    scores = ItemCF(matrix).predict(make_df(spark, REQUESTS, PAIR_SCHEMA))
    footprint.rows.clear()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores = materialize(scores)
    assert_rows(
        scores,
        [(*pair, *EXPECTED.predict(*pair, STANDALONE_SETTINGS)) for pair in REQUESTS],
    )
    assert max(footprint.rows) <= len(REQUESTS)


def test_association_rules_shuffle_itemset_ids_once(spark, footprint):
    rows = [
        (user, business.ljust(1000), stars) for user, business, stars in DENSE_RATINGS
    ]
    dense_matrix = RatingMatrix(rating_rows(spark, rows))
    supports = Ratings(rows).supports()
    footprint.bytes.clear()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = materialize(rules.association_rules(dense_matrix))
    splits = [
        (sorted({*itemset} - {consequent}), consequent)
        for itemset in supports
        for consequent in itemset
    ]
    assert_rows(
        actual,
        [
            (antecedent, consequent, 30, 1.0, 1.0)
            for antecedent, consequent in splits
            if antecedent
        ],
    )
    assert max(footprint.bytes) < 1500 * sum(map(len, supports))


def test_serialization_is_lossless_and_uses_about_four_bytes_per_cell():
    rng, num_cells = np.random.default_rng(0), 20_000
    codes = (rng.integers(16, size=num_cells) << 33) + rng.integers(
        2**20, size=num_cells
    )
    cells = pa.table(
        {"business": codes, "stars": rng.integers(1, 6, num_cells).astype(float)}
    )
    edge_cases = pa.table({"business": [-1, 2**62, 0], "stars": [None, 0.1, -1e300]})
    tables = [
        cells,
        edge_cases,
        edge_cases.slice(1),
        edge_cases.slice(2),
        edge_cases.slice(3),
    ]
    payloads = tiles.serialize_tables(enumerate(tables))["parcel"].to_pylist()
    assert list(map(tiles._deserialize_table, payloads)) == tables
    assert len(payloads[0]) < 4.25 * num_cells


def test_ranking_quality_shuffles_each_pair_once(spark, footprint):
    scored = rating_rows(spark, ROWS[30:]).withColumn("prediction", col("seq") % 7 / 2)
    quality = materialize(ranking_quality(scored))
    assert footprint.rows == [len(ROWS) - 30]
    with session_settings(spark, {HOT_KEY_ROWS: 20}):
        assert_rows(ranking_quality(scored), quality)


def test_id_tables_are_smaller_on_disk_than_raw_ids(spark):
    id_exprs = "md5(string(id)) AS user_id", "md5(string(-id)) AS business_id"
    matrix = RatingMatrix(
        spark.range(20_000).selectExpr("id AS seq", *id_exprs, "3D AS stars")
    )
    for table in (matrix.users, matrix.businesses):
        sizes = (
            Path(file.removeprefix("file:")).stat().st_size
            for file in table.inputFiles()
        )
        assert table.count() == 20_000
        assert sum(sizes) < 25 * 20_000


def test_cells_are_replicated_only_to_tiles_where_they_form_a_pair():
    cells = {
        "user": [1, 2, 2, 3, 3],
        "business": [10, 10, 11, 10, 12],
        "group": [0, 0, 1, 0, 0],
    }
    [routed] = tiles.route_to_tiles([pa.record_batch(cells)], 3, ["business"])
    cells_by_tile = {
        row["address"]: tiles._deserialize_table(row["parcel"])
        for row in routed.to_pylist()
    }
    businesses_by_tile = {
        tile_id: table["business"].to_pylist()
        for tile_id, table in cells_by_tile.items()
    }
    assert businesses_by_tile == {0: [10, 12], 1: [10, 11]}
