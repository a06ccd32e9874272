from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from starcast.models import boosted_model, boosting
from starcast.models.boosted_model import BoostedModel
from starcast.models.boosting import BoostingSettings, Trial, train, train_models
from starcast.models.trees import LEAF
from tests.support import assert_rows, make_df, session_settings

FEATURES = ("x", "y", "noise")
SETTINGS = BoostingSettings(trees=12, max_depth=3, min_gain=2.0)

_rng = np.random.default_rng(5)
INPUTS = np.column_stack(
    [
        _rng.integers(-5, 15, 600),
        _rng.integers(2, 11, 600) / 2,
        _rng.integers(0, 3, 600),
    ]
)
STARS = 0.1 * INPUTS[:, 0] + np.sqrt(INPUTS[:, 1]) * 1.5 + _rng.normal(0, 0.3, 600)


def best_split(inputs: np.ndarray, rows: np.ndarray, residuals: np.ndarray) -> tuple:
    def sum_squared_errors(subset):
        return ((residuals[subset] - residuals[subset].mean()) ** 2).sum()

    splits = [
        (rows[column < threshold], rows[column >= threshold])
        for column in inputs[rows].T
        for threshold in np.unique(column)[1:]
    ]
    gains = [
        sum_squared_errors(rows) - sum_squared_errors(left) - sum_squared_errors(right)
        for left, right in splits
    ]
    return (max(gains), splits[np.argmax(gains)]) if splits else (0.0, ())


def exhaustive_scores(
    settings: BoostingSettings, inputs=INPUTS, stars=STARS
) -> np.ndarray:
    """Compute reference boosting scores with an exhaustive split search on unbinned features."""
    scores = np.full(len(stars), stars.mean())
    for _ in range(settings.trees):
        residuals = stars - scores
        nodes = [(np.arange(len(stars)), 0)]
        for rows, depth in nodes:
            gain, children = best_split(inputs, rows, residuals)
            if gain >= settings.min_gain and depth < settings.max_depth:
                nodes += [(child, depth + 1) for child in children]
            else:
                scores[rows] += settings.learning_rate * residuals[rows].mean()
    return scores


def raw_scores(model: BoostedModel, rows) -> np.ndarray:
    scores_df = rows.orderBy("seq").select(model.raw_scores([1000])["after_1000"])
    return np.array([row[0] for row in scores_df.collect()])


@pytest.fixture(scope="module")
def rows(session):
    columns = {
        "seq": np.arange(len(STARS)),
        **dict(zip(FEATURES, INPUTS.T)),
        "stars": STARS,
    }
    return session.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def model(rows):
    return train(rows, SETTINGS, FEATURES)


def test_training_matches_exhaustive_search(model, rows):
    np.testing.assert_allclose(raw_scores(model, rows), exhaustive_scores(SETTINGS))
    splits = np.concatenate([tree[tree["feature"] != LEAF] for tree in model.trees])
    assert splits["gain"].min() >= SETTINGS.min_gain


def test_partitioning_and_checkpointing_do_not_affect_scores(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "FAN_IN", 16)
    stump_settings = replace(SETTINGS, max_depth=1, min_gain=0.1)
    partition_conf = {
        "spark.sql.shuffle.partitions": 20,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, partition_conf):
        model = train(rows, stump_settings, FEATURES)
    assert len(model.trees) == stump_settings.trees
    np.testing.assert_allclose(
        raw_scores(model, rows), exhaustive_scores(stump_settings)
    )


def test_cache_eviction_does_not_affect_scores(spark, rows, model, monkeypatch):
    original_best_splits = boosting._best_splits
    call_counter = count(1)

    def best_splits_with_eviction(*args):
        if next(call_counter) % 16 == 0:
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
        return original_best_splits(*args)

    monkeypatch.setattr(boosting, "_best_splits", best_splits_with_eviction)
    retrained = train(rows, SETTINGS, FEATURES)
    assert next(call_counter) > 16
    np.testing.assert_allclose(raw_scores(retrained, rows), raw_scores(model, rows))


def test_held_out_fold_does_not_leak_into_training(spark, rows):
    fold = col("seq") % 2
    settings = replace(SETTINGS, trees=2)
    corrupted_df = rows.withColumn(
        "stars", when(fold == 1, 99.0).otherwise(col("stars"))
    )
    trials = [
        Trial(settings, held_out=1),
        Trial(replace(settings, trees=1), held_out=0),
    ]
    clean_model, corrupted_model = train_models(corrupted_df, trials, FEATURES, fold)
    reference_model = train(rows.where(fold == 0), settings, FEATURES)
    np.testing.assert_allclose(
        raw_scores(clean_model, rows), raw_scores(reference_model, rows)
    )
    assert (corrupted_model.base, corrupted_model.trees) == (99.0, ())


def test_tree_growth_is_limited_only_by_depth_and_gain(spark):
    grid = np.indices((100, 100)).reshape(2, -1).T
    stars = grid @ [7.0, 5.0] + np.random.default_rng(1).normal(0, 8, len(grid))
    columns = {
        "seq": np.arange(len(grid)),
        "x": grid[:, 0],
        "y": grid[:, 1],
        "stars": stars,
    }
    grid_df = spark.createDataFrame(pa.table(columns))
    settings = BoostingSettings(trees=1, bins=128)
    model = train(grid_df, settings, ("x", "y"))
    assert (model.trees[0]["feature"] == LEAF).sum() > 5000
    np.testing.assert_allclose(
        raw_scores(model, grid_df), exhaustive_scores(settings, grid, stars)
    )


def test_exceeding_broadcast_limit_does_not_affect_scores(model, rows, monkeypatch):
    expected = raw_scores(model, rows)
    monkeypatch.setattr(boosted_model, "MAX_BROADCAST_BYTES", 100)
    np.testing.assert_array_equal(raw_scores(replace(model), rows), expected)


def test_scores_are_clamped_and_require_all_features(spark, model):
    shifted_model = replace(model, base=model.base + 10)
    edge_cases = [
        (1.0, 1.0, 0.0),
        (None, 1.0, 0.0),
        (float("nan"), 1.0, 0.0),
        (1e300, -1e300, 0.0),
    ]
    scores_df = make_df(spark, edge_cases, "x double, y double, noise double").select(
        shifted_model.score()
    )
    assert_rows(scores_df, [(5.0,), (None,), (None,), (5.0,)])


def test_feature_contributions_sum_to_raw_score(model, rows):
    contributions_pdf = model.explain(rows).orderBy("seq").toPandas()
    np.testing.assert_allclose(contributions_pdf.raw_score, raw_scores(model, rows))
    np.testing.assert_allclose(contributions_pdf.base_value, STARS.mean())
    assert (
        np.corrcoef(contributions_pdf.x_contribution, contributions_pdf.x)[0, 1] > 0.9
    )
    assert contributions_pdf.noise_contribution.abs().max() < 0.05


def test_importances_rank_informative_features_above_noise(spark, model):
    importances = {
        row.feature: row.importance for row in model.importances(spark).collect()
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["noise"] < 0.01 < min(importances["x"], importances["y"])


def test_save_and_load_preserves_scores(spark, model, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(boosted_model, "NODES_PER_ROW", 4)
    model.save(spark, str(tmp_path))
    loaded = BoostedModel.load(spark, str(tmp_path))
    assert loaded.features == FEATURES
    reordered_df = rows.select(*reversed(rows.columns))
    np.testing.assert_array_equal(
        raw_scores(loaded, reordered_df), raw_scores(model, rows)
    )


def test_empty_training_set_yields_null_scores(spark, rows, tmp_path):
    train(rows.limit(0), SETTINGS, FEATURES).save(spark, str(tmp_path))
    model = BoostedModel.load(spark, str(tmp_path))
    assert_rows(rows.select(model.score()).distinct(), [(None,)])
    assert_rows(model.importances(spark).select("importance"), [(0.0,)] * 3)
