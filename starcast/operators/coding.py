"""Integer encoding, cell counts and means for users and businesses, using one shuffle for each.

Ids account for most of a rating's size, so rows are partitioned by id once and all per-id values
are computed in that pass. Rows with hot keys are pre-aggregated instead.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    when,
)

from starcast.functions.weights import CELL_MEAN, DISTINCT_MEAN, MEANS
from starcast.operators.joins import SAMPLE_ROWS_AT_THRESHOLD, MAX_HOT_KEYS
from starcast.operators.ranking import top_k
from starcast.operators.ratings import mean_aggregates, filter_valid_ratings
from starcast.schemas import PAIR
from starcast.scratch import materialize
from starcast.session import hot_key_rows


class EncodedRatings(NamedTuple):
    """Integer codes and per-id statistics, on every rating (``rows``) and once per id (``ids``)."""

    rows: DataFrame
    ids: DataFrame


def encode_users(ratings: DataFrame, extra_cols: Sequence[str] = ()) -> EncodedRatings:
    """Return the valid ratings with ``is_cell``, ``user``, ``history`` and ``extra_cols``."""
    regular_df, hot_df = split_hot_keys(
        filter_valid_ratings(ratings).select("seq", *PAIR, "stars"), "user_id"
    )
    latest_first = Window.partitionBy("user_id").orderBy("business_id", desc("seq"))
    is_cell = ~lag("business_id").over(latest_first).eqNullSafe(col("business_id"))
    columns = [*PAIR, "stars", *extra_cols]
    if hot_df is not None:
        cells = top_k(hot_df, PAIR, [desc("seq")], 1).selectExpr(
            *columns, "true AS is_cell"
        )
        hot_df = materialize(
            cells.union(hot_df.selectExpr(*columns, "false").distinct()), compact=True
        )
    regular_df = regular_df.select(*columns, is_cell.alias("is_cell"))
    rows, ids = _encode_ids(regular_df, hot_df, "user", "history", is_sorted=False)
    return EncodedRatings(rows.drop(*MEANS), ids)


def encode_businesses(ratings: DataFrame) -> EncodedRatings:
    """Add an order-preserving ``business`` code, ``raters`` and both means to user-encoded rows."""
    regular_df, hot_df = split_hot_keys(ratings, "business_id")
    if hot_df is not None:
        # A placeholder row with null stars reserves each hot id's position in the sort order.
        regular_df = regular_df.unionByName(
            hot_df.select("business_id").distinct(), True
        )
    regular_df = regular_df.repartitionByRange("business_id")
    return _encode_ids(regular_df, hot_df, "business", "raters", is_sorted=True)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and hot-key rows (``None`` if absent)."""
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(SAMPLE_ROWS_AT_THRESHOLD / threshold, 1.0)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_counts = counts.filter(col("count") > threshold * fraction).orderBy(
        desc("count"), key
    )
    if not (hot_keys := [row[key] for row in hot_counts.take(MAX_HOT_KEYS)]):
        return df, None
    return df.filter(~col(key).isin(hot_keys)), df.filter(col(key).isin(hot_keys))


def _encode_ids(
    regular_df: DataFrame,
    hot_df: DataFrame | None,
    code_col: str,
    count_col: str,
    is_sorted: bool,
) -> EncodedRatings:
    key = f"{code_col}_id"
    encoded = materialize(
        _with_id_stats(regular_df, key, code_col, count_col), compact=True
    )
    rows = encoded.filter("stars IS NOT NULL")
    ids = rows.filter("is_first").select(key, count_col, *MEANS, code_col)
    rows = rows.drop("is_first")
    if hot_df is not None:
        star_counts = hot_df.groupBy(key, "stars").agg(
            count_if("is_cell").alias("cells")
        )
        hot_stats = star_counts.groupBy(key).agg(
            F.sum("cells").alias(count_col), *mean_aggregates()
        )
        if is_sorted:
            hot_stats = hot_stats.join(
                broadcast(encoded.filter("stars IS NULL").select(key, code_col)), key
            )
        else:
            hot_stats = hot_stats.withColumn(
                code_col, -1 - monotonically_increasing_id()
            )
        hot_stats = materialize(hot_stats)
        hot_encoded = materialize(hot_df.join(broadcast(hot_stats), key), compact=True)
        rows = rows.unionByName(hot_encoded)
        ids = ids.unionByName(hot_stats)
    return EncodedRatings(rows, materialize(ids, compact=True))


def _with_id_stats(df: DataFrame, key: str, code_col: str, count_col: str) -> DataFrame:
    """Add the id's code and statistics to each row, flagging one row per id as ``is_first``."""
    id_window = Window.partitionBy(key)
    stars = col("stars")
    prev_stars = col("previous")
    cell_stars = expr("if(is_cell, stars, NULL)")
    numbered = df.withColumn(
        "previous", lag(stars).over(id_window.orderBy(stars))
    ).withColumn("number", when(prev_stars.isNull(), monotonically_increasing_id()))
    min_stars, max_stars, mean_stars = (
        agg_fn(cell_stars).over(id_window) for agg_fn in (F.min, F.max, avg)
    )
    return numbered.select(
        *df.columns,
        prev_stars.isNull().alias("is_first"),
        F.max("number").over(id_window).alias(code_col),
        count(cell_stars).over(id_window).alias(count_col),
        avg(when(~prev_stars.eqNullSafe(stars), stars))
        .over(id_window)
        .alias(DISTINCT_MEAN),
        # If all cells are equal, the mean must match them exactly, without floating-point error.
        when(min_stars == max_stars, min_stars).otherwise(mean_stars).alias(CELL_MEAN),
    )
