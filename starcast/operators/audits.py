"""Data quality checks to run on the inputs before training."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from starcast.functions.numeric import is_finite, is_out_of_range
from starcast.operators.ratings import (
    has_ids,
    is_valid_rating,
    latest_stars,
    filter_valid_ratings,
)
from starcast.schemas import PAIR, ProfileKind


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of rating counts, validity, sparsity, skew and co-rating volume."""
    row_counts = ratings.agg(
        count("*").alias("total_rows"),
        count_if(is_valid_rating()).alias("usable_rows"),
        count_if(is_valid_rating() & is_out_of_range("stars")).alias("off_scale_rows"),
    )
    distinct_pairs = filter_valid_ratings(ratings).select(*PAIR).distinct()
    user_counts = distinct_pairs.groupBy("user_id").agg(count("*").alias("n"))
    business_counts = distinct_pairs.groupBy("business_id").agg(count("*").alias("n"))
    summaries = [
        row_counts,
        user_counts.selectExpr(
            "count(*) AS users",
            "sum(n) AS cells",
            "max(n) AS longest_history",
            "sum(n * (n - 1) DIV 2) AS co_ratings",
        ),
        business_counts.selectExpr(
            "count(*) AS businesses", "max(n) AS largest_audience"
        ),
    ]
    union_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries
    )
    metrics = union_df.selectExpr(
        *(f"coalesce(max({c}), 0) AS {c}" for c in union_df.columns)
    )
    return metrics.selectExpr(
        *row_counts.columns,
        "users",
        "businesses",
        "cells",
        "try_divide(cells, double(users) * businesses) AS density",
        "longest_history",
        "largest_audience",
        "co_ratings",
    )


def leaked_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the requested pairs that also appear in the training ratings.

    A leaked pair is its own neighbour, which biases the RMSE downwards.
    """
    label = max_by("stars", when(is_finite("stars"), col("seq")))
    requested_pairs = (
        pairs.filter(has_ids())
        .groupBy(*PAIR)
        .agg(label.alias("validation_stars"), count("*").alias("pair_rows"))
    )
    return (
        latest_stars(ratings)
        .withColumnRenamed("stars", "training_stars")
        .join(requested_pairs, PAIR)
    )


def profile_gaps(
    ratings: DataFrame, pairs: DataFrame, profiles: DataFrame, kind: ProfileKind
) -> DataFrame:
    """Return referenced ids with a missing, incomplete or duplicate profile, with row counts."""
    reference_counts = (
        filter_valid_ratings(ratings)
        .selectExpr(kind.key, "true AS is_rating")
        .union(pairs.filter(has_ids()).selectExpr(kind.key, "false"))
        .groupBy(kind.key)
        .agg(
            count_if("is_rating").alias("rating_rows"),
            count_if(~col("is_rating")).alias("pair_rows"),
        )
    )
    is_complete = reduce(and_, map(is_finite, kind.fields)).eqNullSafe(True)
    profile_stats = (
        profiles.filter(isnotnull(kind.key))
        .groupBy(kind.key)
        .agg(
            count("*").alias("profile_rows"),
            max_by(is_complete, "seq").alias("is_complete"),
        )
    )
    problem = (
        when(isnull("profile_rows"), "missing")
        .when(~col("is_complete"), "incomplete")
        .when(col("profile_rows") > 1, "repeated")
    )
    return (
        reference_counts.join(profile_stats, kind.key, "left")
        .select(
            lit(kind.entity).alias("entity"),
            col(kind.key).alias("entity_id"),
            problem.alias("problem"),
            coalesce("profile_rows", lit(0)).alias("profile_rows"),
            "rating_rows",
            "pair_rows",
        )
        .filter("problem IS NOT NULL")
    )
