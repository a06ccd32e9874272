"""Retrain the boosted model on incoming data and promote it only if it validates better.

Each run is identified by a fingerprint of its training inputs and settings. Its directory holds a
snapshot of the model that was serving when it started, the new model, quarantined rows, scores and
the promotion decision. A rerun loads both models from there, so it repeats the same comparison even
after promotion. The stored tables are never modified, so incoming ratings cannot be double counted.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from starcast.filesystem import Folder
from starcast.functions.numeric import is_finite, rmse
from starcast.jobs.ingest import accept_profiles, accept_ratings
from starcast.jobs.predict import JobResult
from starcast.models import boosting
from starcast.models.boosted_model import BoostedModel
from starcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from starcast.operators.features import (
    Features,
    complete_rows,
    latest_profiles,
    incomplete_rows,
    materialize_training_rows,
)
from starcast.operators.ratings import filter_valid_ratings
from starcast.schemas import BUSINESS, FEATURES, USER, ProfileKind
from starcast.scratch import materialize
from starcast.session import run_concurrently
from starcast.sources.outputs import VersionedOutput, publish_table
from starcast.sources.tables import Tables

# Records the only serving version a run may replace, so a late rerun cannot replace a newer model.
EVALUATED_MARKER = "_CHALLENGED"

TRAINING_TABLES = ("ratings", "user_profiles", "business_profiles")


class IncomingData(NamedTuple):
    """Raw input lines, each DataFrame read by :func:`starcast.sources.files.read_lines`."""

    ratings: DataFrame
    users: DataFrame
    businesses: DataFrame


def retrain_and_promote(
    tables: Tables,
    incoming: IncomingData,
    model_path: str,
    output_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> JobResult:
    """Train on stored and incoming ratings, and evaluate against the model at ``model_path``.

    If no model is serving yet, one is first trained on the stored tables and published. Both models
    score the validation pairs using the updated profiles. The new model is promoted if its RMSE is
    strictly lower, or if only it had training data. Returns each validation row that has both ids,
    with ``has_features``, ``old_prediction``, ``new_prediction`` and ``promoted``.
    """
    spark = tables.spark
    run_dir = Folder(
        spark, f"{output_path}/run-{_fingerprint_inputs(tables, incoming, settings)}"
    )
    quarantine_path = f"{run_dir.path}/set_aside"

    def train_initial_model() -> BoostedModel:
        stored_features = Features(tables["user_profiles"], tables["business_profiles"])
        return _train_model(
            stored_features, tables["ratings"], settings, f"{model_path}/set_aside"
        )

    def get_serving_version() -> str:
        return str(next(VersionedOutput(spark, model_path).versions()).number)

    def pin_serving_model() -> BoostedModel:
        model = _load_or_create_model(spark, model_path, train_initial_model)
        run_dir.write(EVALUATED_MARKER, [get_serving_version().encode()])
        return model

    def train_candidate_model() -> BoostedModel:
        stored_df = tables["ratings"]
        incoming_df = accept_ratings(
            incoming.ratings, f"{quarantine_path}/rating_lines"
        )
        return _train_model(
            features,
            stored_df.union(incoming_df.select(stored_df.columns)),
            settings,
            quarantine_path,
        )

    profiles = run_concurrently(
        spark,
        lambda: _upsert_profiles(tables, USER, incoming.users, quarantine_path),
        lambda: _upsert_profiles(
            tables, BUSINESS, incoming.businesses, quarantine_path
        ),
    )
    features = Features(*profiles)
    old_model, new_model, pairs = run_concurrently(
        spark,
        lambda: _load_or_create_model(
            spark, f"{run_dir.path}/old_model", pin_serving_model
        ),
        lambda: _load_or_create_model(
            spark, f"{run_dir.path}/new_model", train_candidate_model
        ),
        lambda: _attach_features(
            features,
            tables["validation_pairs"],
            f"{quarantine_path}/pairs_without_features",
        ),
    )
    scores = pairs.withColumns(
        {"old_prediction": old_model.score(), "new_prediction": new_model.score()}
    )
    scores = publish_table(scores.drop(*FEATURES), f"{run_dir.path}/scores")
    decision = publish_table(
        _decide_promotion(scores, old_model, new_model), f"{run_dir.path}/decision"
    ).first()
    if decision.promoted and run_dir.read(EVALUATED_MARKER) == get_serving_version():
        new_model.save(spark, model_path)
    report = {
        **decision.asDict(),
        "run": run_dir.path,
        "model": VersionedOutput(spark, model_path).current(),
    }
    return JobResult(
        scores.drop("stars").withColumn("promoted", lit(decision.promoted)), report
    )


def _fingerprint_inputs(
    tables: Tables, incoming: IncomingData, settings: BoostingSettings
) -> str:
    """Hash the training data and settings, independent of the input file paths."""

    def compute_checksum(df: DataFrame) -> tuple:
        row_hashes = xxhash64(*df.columns).cast("decimal(20)")
        return tuple(df.agg(count("*"), F.sum(row_hashes)).first())

    inputs = [tables[name] for name in TRAINING_TABLES]
    inputs += [lines.select("line_number", "line") for lines in incoming]
    checksums = run_concurrently(
        tables.spark, *(partial(compute_checksum, df) for df in inputs)
    )
    return hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()[:16]


def _upsert_profiles(
    tables: Tables, kind: ProfileKind, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Union stored and incoming profiles, with a higher ``seq`` giving incoming rows precedence."""
    stored_df = latest_profiles(tables[f"{kind.entity}_profiles"], kind)
    incoming_df = accept_profiles(lines, kind, f"{quarantine_path}/{kind.entity}_lines")
    return stored_df.withColumn("seq", lit(0)).unionByName(
        incoming_df.withColumn("seq", lit(1))
    )


def _load_or_create_model(
    spark: SparkSession, path: str, create_model: Callable[[], BoostedModel]
) -> BoostedModel:
    """Load the model at ``path``, or create and save one if it does not exist."""
    if VersionedOutput(spark, path).exists():
        return BoostedModel.load(spark, path)
    model = create_model()
    model.save(spark, path)
    return model


def _attach_features(
    features: Features, df: DataFrame, quarantine_path: str
) -> DataFrame:
    enriched_df = materialize(features.attach(df))
    publish_table(incomplete_rows(enriched_df), quarantine_path)
    return enriched_df


def _train_model(
    features: Features,
    ratings: DataFrame,
    settings: BoostingSettings,
    quarantine_path: str,
) -> BoostedModel:
    training_df = materialize_training_rows(
        features.attach(filter_valid_ratings(ratings))
    )
    publish_table(
        incomplete_rows(training_df), f"{quarantine_path}/ratings_without_features"
    )
    return boosting.train_models(
        complete_rows(training_df), [boosting.Trial(settings)]
    )[0]


def _decide_promotion(
    scores: DataFrame, old_model: BoostedModel, new_model: BoostedModel
) -> DataFrame:
    metrics = scores.filter(col("has_features") & is_finite("stars")).agg(
        count("*").alias("labelled_rows"),
        rmse("old_prediction").alias("old_rmse"),
        rmse("new_prediction").alias("new_rmse"),
    )
    only_new_is_trained = lit(old_model.base is None and new_model.base is not None)
    return metrics.withColumn(
        "promoted", coalesce(expr("new_rmse < old_rmse"), only_new_is_trained)
    )
