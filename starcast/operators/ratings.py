"""Cleaning, indexing and summarizing rating rows ``(seq, user_id, business_id, stars)``.

A *cell* is the one rating that counts for a user and a business: the usable row with the highest
``seq``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
)

from starcast.functions.numeric import is_finite
from starcast.operators.ranking import row_number_by_group
from starcast.schemas import PAIR

PAGE_SIZE = 1000
# Exceeds the difference between any two bigint values.
DELIVERY_SEQ_OFFSET = Decimal(2**64)


def has_ids() -> Column:
    return isnotnull("user_id") & isnotnull("business_id")


def is_valid_rating() -> Column:
    """Check that both ids are non-null and ``stars`` is finite. Out-of-range stars are valid."""
    return has_ids() & is_finite("stars")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid_rating())


def distinct_pairs(rows: DataFrame) -> DataFrame:
    return rows.filter(has_ids()).select(*PAIR).distinct()


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest ``stars`` and ``seq`` per cell, counting its ``rating_rows``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR)
        .agg(
            max_by("stars", "seq").alias("stars"),
            F.max("seq").alias("seq"),
            count("*").alias("rating_rows"),
        )
    )


def latest_stars(rows: DataFrame) -> DataFrame:
    """``(user_id, business_id, stars)`` per cell. Of requested pairs, these are the labels."""
    return rating_cells(rows).select(*PAIR, "stars")


def union_delivered_ratings(ratings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union existing and delivered ratings so that delivered rows take precedence for each pair.

    The two ``seq`` ranges are unrelated, so ``seq`` is cast to decimal and delivered rows are
    offset by ``DELIVERY_SEQ_OFFSET``. This avoids a join, and superseded rows still count among the
    distinct values.
    """
    seq = col("seq").cast("decimal(20)")
    existing = filter_valid_ratings(ratings).select(seq.alias("seq"), *PAIR, "stars")
    return existing.union(
        filter_valid_ratings(delivered).select(
            seq + lit(DELIVERY_SEQ_OFFSET), *PAIR, "stars"
        )
    )


def rating_stats(
    ratings: DataFrame, key: str, cells: DataFrame | None = None
) -> DataFrame:
    """Return ``rating_rows``, ``cells``, ``distinct_stars`` and both means per user or business.

    ``distinct_mean`` averages all distinct star values, including superseded ones;
    ``cell_mean`` averages the cells. Pass ``cells`` if they are already computed.
    """
    cells = latest_stars(ratings) if cells is None else cells
    counts = star_counts(ratings, key, cells)
    return counts.groupBy(key).agg(
        F.sum("rating_rows").alias("rating_rows"),
        F.sum("cells").alias("cells"),
        sort_array(collect_list("stars")).alias("distinct_stars"),
        *mean_aggregates(),
    )


def star_counts(ratings: DataFrame, key: str, cells: DataFrame) -> DataFrame:
    """Count ``rating_rows`` and ``cells`` by ``key`` (user or business) and ``stars``."""
    return (
        filter_valid_ratings(ratings)
        .selectExpr(key, "stars", "1 AS rating_rows", "0 AS cells")
        .unionByName(cells.selectExpr(key, "stars", "0 AS rating_rows", "1 AS cells"))
        .groupBy(key, "stars")
        .agg(F.sum("rating_rows").alias("rating_rows"), F.sum("cells").alias("cells"))
    )


def mean_aggregates() -> list[Column]:
    """Return ``distinct_mean`` and ``cell_mean`` as aggregates over :func:`star_counts`."""
    # If all cells are equal, use their exact value: rounding error would add spurious variance.
    cell_mean = expr(
        "if(count_if(cells > 0) = 1, max_by(stars, cells), sum(stars * cells) / sum(cells))"
    )
    return [avg("stars").alias("distinct_mean"), cell_mean.alias("cell_mean")]


def collect_lists(rows: DataFrame, keys: list[str], **list_cols: str) -> DataFrame:
    """Collect parallel lists per key, given as ``list_name=column`` and sorted by the first.

    A key's lists must fit in one row. Use :func:`collect_paged_lists` if they might not.
    """
    entries = sort_array(collect_list(struct(*list_cols.values()))).alias("entries")
    return (
        rows.groupBy(*keys)
        .agg(entries)
        .select(
            *keys,
            *(
                col(f"entries.{column}").alias(name)
                for name, column in list_cols.items()
            ),
        )
    )


def collect_paged_lists(
    rows: DataFrame, key: str, page_size: int = PAGE_SIZE, **list_cols: str
) -> DataFrame:
    """Like :func:`collect_lists`, but split each key's lists into pages numbered from 1."""
    numbered = row_number_by_group(rows, key, list(list_cols.values())[:1])
    page = ceil(col("rank") / page_size).cast("int")
    return collect_lists(numbered.withColumn("page", page), [key, "page"], **list_cols)
