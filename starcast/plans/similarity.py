"""Item-item similarity reports for businesses."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.weights import DefaultVotes, Similarity
from starcast.operators import estimates, similarity
from starcast.plans.site import SiteDataset


def co_rating_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean-centered sums of squares and products over each business pair's co-raters."""
    return similarity.moments(SiteDataset(spark, folder).matrix)


def pearson_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson weights for co-rated business pairs, using both cell and distinct means."""
    return similarity.similarity_table(
        SiteDataset(spark, folder).matrix, **similarity.BOTH_SIMILARITIES
    )


def default_voting_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Pearson weights, smoothed by default voting for pairs with few co-raters."""
    default_voting = Similarity(default_votes=DefaultVotes())
    return similarity.similarity_table(
        SiteDataset(spark, folder).matrix, weight=default_voting
    )


def similar_businesses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbors of each business."""
    return similarity.similar_businesses(SiteDataset(spark, folder).matrix)


def similarity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of businesses linked by high similarity and enough co-raters."""
    return similarity.similarity_clusters(SiteDataset(spark, folder).matrix)


def similar_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Return business pairs whose rater sets have a Jaccard similarity of at least 0.5."""
    return similarity.similar_audiences(SiteDataset(spark, folder).matrix)


def neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of co-rated neighbors per business, to size the similarity table."""
    return estimates.neighbor_counts(SiteDataset(spark, folder)["ratings"])
