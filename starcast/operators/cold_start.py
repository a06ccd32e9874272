"""Cold-start fallback scores for pairs whose user or business has no ratings yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)

from starcast.operators.joins import lookup_join_computed, lookup_join_all
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import has_ids, rating_stats
from starcast.scratch import materialize

# Fallback score when both the user and the business are new.
BOTH_NEW_SCORE = 2.5

# Maps each cold-start route to the name of its fallback rule.
COLD_START_SOURCES = {
    "new_business": "user_mean",
    "new_user": "item_mean",
    "both_new": "constant",
}


def is_cold_start() -> Column:
    """Return whether a prediction's ``source`` is a cold-start fallback."""
    return col("source").isin(*COLD_START_SOURCES.values())


def cold_start_source() -> Column:
    """Map a request's ``route`` to its ``source``, or to null if it is not a cold start."""
    return coalesce(
        *(
            when(col("route") == route, source)
            for route, source in COLD_START_SOURCES.items()
        )
    )


def with_route(pairs: DataFrame, both_new_score: float = BOTH_NEW_SCORE) -> DataFrame:
    """Add ``route`` and ``fallback`` from ``user_mean`` and ``business_mean`` (null for new ids)."""
    is_known_user = isnotnull("user_mean")
    is_known_business = isnotnull("business_mean")
    route = (
        when(~has_ids(), "invalid")
        .when(is_known_user & is_known_business, "warm")
        .when(is_known_user, "new_business")
        .when(is_known_business, "new_user")
        .otherwise("both_new")
    )
    fallback = coalesce("user_mean", "business_mean", lit(both_new_score))
    return pairs.withColumn("route", route).withColumn(
        "fallback", when(col("route").isin(*COLD_START_SOURCES), fallback)
    )


def prepare_requests(
    matrix: RatingMatrix, pairs: DataFrame, both_new_score: float = BOTH_NEW_SCORE
) -> DataFrame:
    """Add a ``request`` id, route, and matrix codes and statistics to each row with both ids."""
    lookups = {
        "user_id": matrix.users.drop("cell_mean").withColumnRenamed(
            "distinct_mean", "user_mean"
        ),
        "business_id": matrix.businesses.selectExpr(
            "*", "distinct_mean AS business_mean"
        ),
    }
    routed = with_route(
        lookup_join_computed(pairs.filter(has_ids()), lookups), both_new_score
    )
    return materialize(
        routed.withColumn("request", monotonically_increasing_id()), compact=True
    )


def route_requests(
    ratings: DataFrame, requests: DataFrame, both_new_score: float = BOTH_NEW_SCORE
) -> DataFrame:
    """Add ``route``, ``fallback`` (if cold) and a ``candidates`` count (if warm) to each request."""
    lookups = {
        "user_id": rating_stats(ratings, "user_id").selectExpr(
            "user_id", "distinct_mean AS user_mean", "cells AS history"
        ),
        "business_id": rating_stats(ratings, "business_id").selectExpr(
            "business_id", "distinct_mean AS business_mean"
        ),
    }
    return with_route(lookup_join_all(requests, lookups), both_new_score).selectExpr(
        *requests.columns,
        "route",
        "fallback",
        "if(route = 'warm', history, 0) AS candidates"
    )
