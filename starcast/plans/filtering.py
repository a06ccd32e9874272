"""Collaborative filtering (CF) predictions and recommendations."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.weights import DefaultVotes, Similarity
from starcast.operators import recommend
from starcast.operators.cold_start import is_cold_start
from starcast.operators.item_cf import BLENDING_SETTINGS, STANDALONE_SETTINGS, ItemCF
from starcast.operators.ratings import collect_lists, collect_paged_lists
from starcast.plans.site import SiteDataset
from starcast.schemas import PAIR
from starcast.scratch import materialize

_USER_LISTS = {
    "business_ids": "business_id",
    "predictions": "prediction",
    "labels": "stars",
}


def item_cf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted stars and the prediction source for each requested pair."""
    site = SiteDataset(spark, folder)
    return ItemCF(site.matrix).predict(site.requested_pairs())


def hybrid_cf_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hybrid model's CF scores, using 25 neighbours and centring on cell means."""
    site = SiteDataset(spark, folder)
    scores = ItemCF(site.matrix, BLENDING_SETTINGS).predict(site.requested_pairs())
    return scores.withColumnRenamed("prediction", "cf_score")


def default_voting_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict stars using similarity weights damped by default voting."""
    site = SiteDataset(spark, folder)
    settings = replace(
        STANDALONE_SETTINGS, similarity=Similarity(default_votes=DefaultVotes())
    )
    return ItemCF(site.matrix, settings).predict(site.requested_pairs())


def warm_and_cold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict stars for each requested pair, flagging it as warm if both ids have ratings."""
    predictions = item_cf_predictions(spark, folder)
    return predictions.select(*PAIR, (~is_cold_start()).alias("is_warm"), "prediction")


def predictions_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's requested businesses, predictions and labels into one row."""
    return collect_lists(
        _labelled_predictions(spark, folder), ["user_id"], **_USER_LISTS
    ).selectExpr("user_id", "bigint(size(labels)) AS pairs", *_USER_LISTS)


def prediction_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's predictions into pages of 1,000, so they need not fit in one row."""
    return collect_paged_lists(
        materialize(_labelled_predictions(spark, folder)), "user_id", **_USER_LISTS
    )


def requested_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the similarity weights the requests need, and the rule that produced each."""
    site = SiteDataset(spark, folder)
    return ItemCF(site.matrix).weights(site["validation_pairs"])


def top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most similar businesses in the user's history for each request."""
    site = SiteDataset(spark, folder)
    return ItemCF(site.matrix).explain(site["validation_pairs"])


def recommend_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to ten unrated businesses per user from the lists of similar businesses."""
    return recommend.recommend_businesses(SiteDataset(spark, folder).matrix)


def _labelled_predictions(spark: SparkSession, folder: str) -> DataFrame:
    site = SiteDataset(spark, folder)
    return ItemCF(site.matrix).predict(
        site.requested_pairs().join(site.labels(), PAIR, "left")
    )
