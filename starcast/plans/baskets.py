"""Market basket analysis of businesses rated by the same users."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import itemsets, rules
from starcast.plans.site import SiteDataset


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every pair of frequently rated businesses with its co-rater count."""
    matrix = SiteDataset(spark, folder).matrix
    return itemsets.candidate_pairs(matrix, itemsets.scaled_min_support(matrix))


def candidate_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Generate candidate triples from frequent pairs, flagging those that survive pruning."""
    matrix = SiteDataset(spark, folder).matrix
    return itemsets.candidate_triples(matrix, itemsets.scaled_min_support(matrix))


def pruned_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return itemsets of size three or more that survive pruning, flagging the frequent ones."""
    return itemsets.pruned_candidates(SiteDataset(spark, folder).matrix)


def itemset_support(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who rated every business in each proposed itemset, sorted by itemset."""
    site = SiteDataset(spark, folder)
    proposed = itemsets.distinct_itemsets(site["proposed_itemsets"], "business_ids")
    return (
        itemsets.count_support(site.matrix, proposed)
        .filter("support > 0")
        .orderBy("itemset")
    )


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all business itemsets with a support of at least ten users."""
    return itemsets.frequent_itemsets(SiteDataset(spark, folder).matrix)


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return association rules between businesses, with their confidence and lift."""
    return rules.association_rules(SiteDataset(spark, folder).matrix)


def rule_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to five unrated businesses per user from rules that match their history."""
    matrix = SiteDataset(spark, folder).matrix
    return rules.rule_recommendations(matrix, rules.association_rules(matrix))
