"""Accuracy reports. *Scored* data has one row per pair, with ``prediction`` and true ``stars``."""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    min_by,
    percentile,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starcast.functions.numeric import clamp, rmse, squared_error, uniform_hash
from starcast.operators.coding import split_hot_keys
from starcast.operators.cold_start import BOTH_NEW_SCORE
from starcast.operators.features import Features
from starcast.operators.joins import lookup_join_all
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import top_k
from starcast.operators.ratings import rating_stats, filter_valid_ratings
from starcast.schemas import PAIR
from starcast.scratch import materialize
from starcast.session import tasks_for

# Errors and scores are rounded before comparison so that floating-point noise cannot break ties.
COMPARISON_DECIMALS = 6
ACTIVITY_BANDS = (0, 1, 5, 20, 100)


def aggregate_report_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build one output row per mapping of literals and aggregates, in a single pass.

    Unlike ``groupBy``, this emits every report row even when no input row matches it.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def compare_predictors(
    labelled: DataFrame,
    predictions: Mapping[object, Column | str],
    key_col: str = "predictor",
) -> DataFrame:
    """Compute the RMSE of several predictors on the same rows."""
    return aggregate_report_rows(
        labelled,
        (
            {key_col: key, "pairs": count("*"), "rmse": rmse(prediction)}
            for key, prediction in predictions.items()
        ),
    )


def flag_best_trial(trials: DataFrame, param_col: str) -> DataFrame:
    """Flag the lowest-``rmse`` trial as ``is_best``, breaking ties by the smaller ``param_col``."""
    best_param = F.min(when(isnotnull("rmse"), struct("rmse", param_col)))[param_col]
    return (
        trials.agg(
            collect_list(struct(*trials.columns)).alias("trials"),
            best_param.alias("best"),
        )
        .select(inline("trials"), "best")
        .select(
            *trials.columns, col(param_col).eqNullSafe(col("best")).alias("is_best")
        )
    )


def with_labels(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate predictions by pair and join them to labels, which must be unique per pair."""
    grouped = predictions.filter("prediction IS NOT NULL").groupBy(*PAIR)
    return labels.join(grouped.agg(F.max("prediction").alias("prediction")), PAIR)


def pair_errors(scored: DataFrame, decimals: int = 8) -> DataFrame:
    """Compute the signed, absolute and squared error of each pair."""
    signed_error = F.round(col("prediction") - col("stars"), decimals)
    return scored.select(
        *PAIR, "stars", "prediction", signed_error.alias("signed_error")
    ).selectExpr(
        "*",
        "abs(signed_error) AS absolute_error",
        "signed_error * signed_error AS squared_error",
    )


def rmse_by_source(scored: DataFrame) -> DataFrame:
    """Compute the RMSE per prediction source, plus an overall 'all' row."""
    totals = scored.groupBy("source").agg(count("*"), F.sum(squared_error()))
    default_total = scored.sparkSession.sql("SELECT 'all', 0L, 0D")
    return (
        totals.toDF("source", "pairs", "total")
        .selectExpr("explode(array(source, 'all')) AS source", "pairs", "total")
        .union(default_total)
        .groupBy("source")
        .agg(F.sum("pairs").alias("pairs"), F.sum("total").alias("total"))
        .selectExpr("source", "pairs", "sqrt(try_divide(total, pairs)) AS rmse")
    )


def error_bands(scored: DataFrame, num_bands: int = 5) -> DataFrame:
    """Count pairs by absolute error in whole stars (0, 1, 2, ...); the last band is open-ended."""
    error = F.round(F.abs(col("prediction") - col("stars")), COMPARISON_DECIMALS)
    banded = scored.select(least(floor(error), lit(num_bands - 1)).alias("band"))
    counts = {band: count_if(col("band") == band) for band in range(num_bands)}
    return aggregate_report_rows(
        banded,
        (
            {
                "band": band,
                "pairs": pair_count,
                "share": try_divide(pair_count, count("*")),
            }
            for band, pair_count in counts.items()
        ),
    )


def rmse_by_activity(
    scored: DataFrame, matrix: RatingMatrix, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute the RMSE by bands of user history length and business rater count."""

    def assign_band(count_col: str) -> Column:
        return array_max(
            array(*(when(col(count_col) >= bound, bound) for bound in bands))
        )

    lookups = {
        "user_id": matrix.users.select("user_id", "history"),
        "business_id": matrix.businesses.select("business_id", "raters"),
    }
    return (
        lookup_join_all(materialize(scored), lookups)
        .fillna(0, ["history", "raters"])
        .groupBy(
            assign_band("history").alias("history_band"),
            assign_band("raters").alias("audience_band"),
        )
        .agg(count("*").alias("pairs"), rmse().alias("rmse"))
    )


def worst_businesses(scored: DataFrame, limit: int = 100) -> DataFrame:
    """Return the businesses with the highest total squared error."""
    business_errors = scored.groupBy("business_id").agg(
        count("*").alias("pairs"),
        F.round(F.sum(squared_error()), COMPARISON_DECIMALS).alias("squared_error"),
        avg("prediction").alias("mean_prediction"),
        avg("stars").alias("mean_stars"),
    )
    worst = business_errors.orderBy(desc("squared_error"), "business_id").limit(limit)
    sorted_rows = sort_array(
        collect_list(struct(-col("squared_error"), *worst.columns))
    )
    return (
        worst.agg(sorted_rows.alias("worst"))
        .select(posexplode("worst").alias("place", "row"))
        .selectExpr(
            "place + 1 AS error_rank", *(f"row.{name}" for name in worst.columns)
        )
    )


def ranking_quality(scored: DataFrame, cutoff: int = 10) -> DataFrame:
    """Compute DCG and NDCG at ``cutoff`` per user with 2+ pairs, using clamped labels as gains."""
    score = F.round("prediction", COMPARISON_DECIMALS)
    gains = scored.select(*PAIR, clamp("stars").alias("gain"), score.alias("score"))
    regular_df, hot_df = split_hot_keys(
        materialize(gains.dropna(subset="user_id"), compact=True), "user_id"
    )
    orderings = {"dcg": [desc("score"), "business_id"], "ideal": [desc("gain")]}
    pair_count = count("*").alias("pairs")
    user_window = Window.partitionBy("user_id")

    def compute_dcg(rank_col: str) -> Column:
        discounted_gain = col("gain") / log2(col(rank_col) + 1)
        return F.sum(when(col(rank_col) <= cutoff, discounted_gain)).alias(rank_col)

    # The count and both rankings share one shuffle. Only hot users get a pre-shuffle top-k.
    ranks = {
        name: row_number().over(user_window.orderBy(*sort_cols))
        for name, sort_cols in orderings.items()
    }
    sums = (
        regular_df.withColumns(ranks)
        .groupBy("user_id")
        .agg(pair_count, *map(compute_dcg, orderings))
    )
    if hot_df is not None:
        hot_sums = hot_df.groupBy("user_id").agg(pair_count)
        for name, ordering in orderings.items():
            top_rows = top_k(hot_df, "user_id", ordering, cutoff, name)
            hot_sums = hot_sums.join(
                top_rows.groupBy("user_id").agg(compute_dcg(name)), "user_id"
            )
        sums = sums.unionByName(hot_sums)
    return sums.filter("pairs >= 2").selectExpr(
        "user_id", "pairs", "dcg", "least(dcg / ideal, 1D) AS ndcg"
    )


def rmse_interval(
    scored: DataFrame, num_resamples: int = 400, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute the RMSE with a Poisson bootstrap confidence interval.

    Each resample weights every pair by a Poisson(1) draw, which approximates sampling with
    replacement without any coordination between tasks (Oza and Russell, 2001).
    """
    errors = materialize(
        scored.select(
            xxhash64(*PAIR, lit(seed)).alias("pair"), squared_error().alias("error")
        )
    )
    poisson_cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
    sample_weight = sum((col("draw") >= bound).cast("int") for bound in poisson_cdf)
    resampled = (
        errors.repartition(
            tasks_for(scored.sparkSession, errors.count() * num_resamples), "pair"
        )
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("draw", uniform_hash("pair", "resample"))
        # Resample 0 is the original data.
        .withColumn("copies", when(col("resample") == 0, 1).otherwise(sample_weight))
        .groupBy("resample")
        .agg(
            F.sum("copies").alias("pairs"),
            expr("sqrt(try_divide(sum(copies * error), sum(copies)))").alias("rmse"),
        )
    )
    tail_prob = (1 - confidence) / 2
    bootstrap_rmse = when(col("resample") > 0, col("rmse"))
    return resampled.agg(
        coalesce(min_by("pairs", "resample"), lit(0)).alias("pairs"),
        min_by("rmse", "resample").alias("rmse"),
        percentile(bootstrap_rmse, tail_prob).alias("rmse_low"),
        percentile(bootstrap_rmse, 1 - tail_prob).alias("rmse_high"),
    )


def baseline_rmse(
    ratings: DataFrame, labels: DataFrame, features: Features
) -> DataFrame:
    """Compute the RMSE of five baseline predictors, filling nulls with the global mean."""
    mean = filter_valid_ratings(ratings).agg(avg("stars")).first()[0]
    global_mean = lit(BOTH_NEW_SCORE if mean is None else mean)
    mean_lookups = {
        key: rating_stats(ratings, key).selectExpr(key, f"distinct_mean AS {name}")
        for key, name in (("user_id", "user_mean"), ("business_id", "item_mean"))
    }
    baselines = {
        "global_mean": global_mean,
        "user_mean": col("user_mean"),
        "item_mean": col("item_mean"),
        "user_profile": col("user_average_stars"),
        "business_profile": col("business_stars"),
    }
    return aggregate_report_rows(
        lookup_join_all(materialize(features.attach(labels)), mean_lookups),
        (
            {
                "predictor": name,
                "pairs": count("*"),
                "covered_pairs": count(prediction),
                "rmse": rmse(coalesce(prediction, global_mean)),
            }
            for name, prediction in baselines.items()
        ),
    )
