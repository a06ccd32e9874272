"""Indexes, statistics and data quality checks for the training ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits
from starcast.operators.cold_start import route_requests
from starcast.operators.ratings import (
    latest_stars,
    collect_lists,
    collect_paged_lists,
    rating_cells,
    rating_stats,
)
from starcast.plans.site import SiteDataset
from starcast.schemas import BUSINESS, USER


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating for each user-business pair."""
    return rating_cells(SiteDataset(spark, folder)["ratings"])


def rating_data_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, data quality, sparsity and skew of the ratings in one row."""
    return audits.rating_summary(SiteDataset(spark, folder)["ratings"])


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's rated businesses and stars into one row."""
    ratings_df = latest_stars(SiteDataset(spark, folder)["ratings"])
    return collect_lists(
        ratings_df, ["user_id"], business_ids="business_id", stars="stars"
    ).selectExpr(
        "user_id", "bigint(size(stars)) AS businesses", "business_ids", "stars"
    )


def user_history_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each user's rated businesses and stars in pages of 1,000 to bound row size."""
    ratings_df = latest_stars(SiteDataset(spark, folder)["ratings"])
    return collect_paged_lists(
        ratings_df, "user_id", business_ids="business_id", stars="stars"
    )


def business_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each business's raters and stars in pages of 1,000 to bound row size."""
    ratings_df = latest_stars(SiteDataset(spark, folder)["ratings"])
    return collect_paged_lists(
        ratings_df, "business_id", user_ids="user_id", stars="stars"
    )


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's rating counts, distinct star values, cell mean and distinct mean."""
    stats_df = rating_stats(SiteDataset(spark, folder)["ratings"], "user_id")
    return stats_df.withColumnRenamed("cells", "businesses")


def business_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated business with its rater count, cell mean and distinct mean."""
    stats_df = rating_stats(SiteDataset(spark, folder)["ratings"], "business_id")
    return stats_df.withColumnRenamed("cells", "raters")


def cold_start_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each request as warm or cold start, with a fallback score for cold starts."""
    dataset = SiteDataset(spark, folder)
    return route_requests(dataset["ratings"], dataset["validation_pairs"].drop("stars"))


def validation_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation pairs that also occur in the training data."""
    dataset = SiteDataset(spark, folder)
    return audits.leaked_pairs(dataset["ratings"], dataset["validation_pairs"])


def profile_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users and businesses with missing, incomplete or duplicate profiles."""
    dataset = SiteDataset(spark, folder)
    ratings_df = dataset["ratings"]
    pairs_df = dataset["validation_pairs"]
    return audits.profile_gaps(
        ratings_df, pairs_df, dataset["user_profiles"], USER
    ).union(
        audits.profile_gaps(
            ratings_df, pairs_df, dataset["business_profiles"], BUSINESS
        )
    )
