"""Frequent itemset mining over businesses rated by the same users.

A user's *basket* is the set of businesses they rated, and an itemset's *support* is the number of
baskets that contain it. Frequent pairs are computed from the matrix tiles. Their raters are then
partitioned by prefix, and each prefix is mined fully within its partition (Li et al., 2008). A
prefix with too many raters for one task is first split into longer prefixes with a self-join.

During mining, an itemset is a ``members`` array of integer ranks, ordered from least to most rated
business. Itemsets are extended by appending, which keeps popular businesses out of the prefixes
used as join keys.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from starcast.functions import eclat
from starcast.operators import co_ratings
from starcast.operators.joins import (
    JoinSize,
    lookup_join,
    lookup_join_all,
    prefilter_by_keys,
    tiled_join,
)
from starcast.operators.matrix import RatingMatrix
from starcast.schemas import BUSINESS_PAIR
from starcast.scratch import materialize
from starcast.session import tasks_for, tile_rows

MIN_SUPPORT = 10
# The scaled support threshold requires a business to appear in at least 1/N of all baskets.
SUPPORT_SCALE_DIVISOR = 1000


def scaled_min_support(matrix: RatingMatrix) -> int:
    """Return a minimum support that scales with the number of users.

    The number of businesses that meet it is at most 1,000 times the mean basket size.
    """
    return max(MIN_SUPPORT, math.ceil(matrix.user_count / SUPPORT_SCALE_DIVISOR))


def frequent_itemsets(
    matrix: RatingMatrix, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return ``(itemset, set_size, support)`` for all itemsets that meet ``min_support``."""
    return _decode_itemsets(*frequent_members(matrix, min_support)).selectExpr(
        "itemset", "size(itemset) AS set_size", "support"
    )


def frequent_members(
    matrix: RatingMatrix, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return frequent itemsets as ``(members, support)`` and a member-to-business lookup table."""
    frequent_items = _rank_frequent_items(matrix, min_support)
    return _mine_itemsets(matrix, frequent_items, min_support), frequent_items


def candidate_pairs(matrix: RatingMatrix, min_support: int) -> DataFrame:
    """Return every pair of frequent businesses with its support, which may be 0.

    The output is quadratic in the number of frequent businesses; use :func:`scaled_min_support` to
    bound it.
    """
    is_frequent = col("raters") >= min_support
    # All 1-itemsets share the empty prefix, so there is a single join key and it needs tiling.
    frequent_items = materialize(
        matrix.businesses.filter(is_frequent).selectExpr(
            "'' AS prefix", "business", "business_id"
        )
    )
    sides = (
        frequent_items.toDF("prefix", f"code_{suffix}", f"business_{suffix}")
        for suffix in "ab"
    )
    all_pairs = tiled_join(*sides, "prefix").filter("code_a < code_b")
    pair_sums = co_ratings.aggregate_pair_sums(
        co_ratings.pair_all_cells(matrix.cells.filter(is_frequent))
    )
    counts = pair_sums.selectExpr(
        "business_a AS code_a", "business_b AS code_b", "co_raters"
    )
    return (
        all_pairs.join(counts, ["code_a", "code_b"], "left")
        .selectExpr(*BUSINESS_PAIR, "coalesce(co_raters, 0) AS support")
        .withColumn("is_frequent", col("support") >= min_support)
    )


def candidate_triples(matrix: RatingMatrix, min_support: int) -> DataFrame:
    """Return the triples formed by two frequent pairs that share a business.

    ``survives`` is true if the triple's third pair is also frequent.
    """
    pairs = matrix.with_business_ids(
        _frequent_pairs(matrix, min_support), *BUSINESS_PAIR
    )
    triples = generate_candidates(pairs.select(array(*BUSINESS_PAIR).alias("itemset")))
    return triples.select(
        *(
            col("itemset")[index].alias(f"business_{suffix}")
            for index, suffix in enumerate("abc")
        ),
        "survives",
    )


def generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by merging distinct, sorted ``itemset`` arrays that differ by one member.

    A candidate ``survives`` Apriori pruning if all of its (k-1)-subsets are in the input. In that
    case every pair of those subsets generates it, so counting its duplicates is a sufficient check.
    """
    subsets = materialize(itemsets.select(inline(leave_one_out("itemset"))))
    joined = tiled_join(
        subsets.toDF("rest", "first"), subsets.toDF("rest", "second"), "rest"
    )
    return (
        joined.filter("first < second")
        .groupBy(
            expr("sort_array(concat(rest, array(first, second)))").alias("itemset")
        )
        .count()
        .selectExpr(
            "itemset", "2 * count = size(itemset) * (size(itemset) - 1) AS survives"
        )
    )


def pruned_candidates(
    matrix: RatingMatrix, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each k-itemset (k >= 3) whose (k-1)-subsets are all frequent, with its support."""
    frequent_items = _rank_frequent_items(matrix, min_support)
    is_frequent = col("support") >= min_support
    support_counts = _mine_itemsets(
        matrix, frequent_items, min_support, with_misses=True
    )
    frequent = (
        support_counts.filter(is_frequent)
        .filter("size(members) >= 2")
        .select("members")
    )
    split_itemsets = frequent.selectExpr(
        "slice(members, 1, size(members) - 1) AS prefix",
        "element_at(members, -1) AS last",
    )
    candidates = materialize(
        _extend_itemsets(split_itemsets, ["prefix"]).select(_members_column())
    )
    subsets = candidates.select("members", inline(leave_one_out("members")))
    valid_candidates = (
        lookup_join(subsets, frequent.toDF("rest"), "rest", "left_semi")
        .groupBy("members")
        .count()
        .filter("count = size(members)")
    )
    supports = (
        valid_candidates.select("members")
        .join(support_counts, "members", "left")
        .fillna(0, "support")
    )
    return _decode_itemsets(materialize(supports), frequent_items).select(
        "itemset",
        size("itemset").alias("set_size"),
        "support",
        is_frequent.alias("is_frequent"),
    )


def distinct_itemsets(df: DataFrame, column: str) -> DataFrame:
    """Convert an array column to distinct, non-empty itemsets, dropping null and duplicate ids."""
    itemset = sort_array(array_distinct(array_compact(column)))
    return df.select(itemset.alias("itemset")).filter("size(itemset) > 0").distinct()


def count_support(matrix: RatingMatrix, itemsets: DataFrame) -> DataFrame:
    """Return ``(itemset, set_size, support)`` for the distinct ``itemsets``, including support 0."""
    indexed_itemsets = assign_itemset_ids(itemsets)
    counts = find_supporting_baskets(matrix, indexed_itemsets).groupBy("set").count()
    return indexed_itemsets.join(counts, "set", "left").selectExpr(
        "itemset", "size(itemset) AS set_size", "coalesce(count, 0) AS support"
    )


def assign_itemset_ids(itemsets: DataFrame) -> DataFrame:
    return materialize(
        itemsets.select("itemset", monotonically_increasing_id().alias("set"))
    )


def find_supporting_baskets(
    matrix: RatingMatrix, indexed_itemsets: DataFrame
) -> DataFrame:
    """Return ``(set, user)`` for each user who rated every member of an itemset.

    ``indexed_itemsets`` is the output of :func:`assign_itemset_ids`. Only the raters of an
    itemset's least rated member are checked against its other members.
    """
    members = indexed_itemsets.selectExpr(
        "set", "size(itemset) AS size", "explode(itemset) AS business_id"
    )
    codes_by_support = sort_array(collect_list(struct("raters", "business")))[
        "business"
    ]
    keyed_itemsets = materialize(
        lookup_join(members, matrix.businesses, "business_id", "inner")
        .groupBy("set", "size")
        .agg(codes_by_support.alias("codes"))
        .filter("size(codes) = size")
        .selectExpr("set", "codes[0] AS business", "slice(codes, 2, size) AS others")
    )
    cells = matrix.cells.select("user", "business")
    # Check a 1-itemset against itself so that all itemsets share one code path.
    membership_checks = tiled_join(keyed_itemsets, cells, "business").selectExpr(
        "set",
        "user",
        "greatest(size(others), 1) AS checks",
        "explode(if(size(others) = 0, array(business), others)) AS business",
    )
    return (
        membership_checks.join(cells, ["user", "business"], "left_semi")
        .groupBy("set", "user", "checks")
        .count()
        .filter("count = checks")
        .select("set", "user")
    )


def leave_one_out(column: str) -> Column:
    """Build an array of ``(rest, member)`` structs, one per member, keeping ``rest`` in order."""
    return expr(
        f"transform({column}, m -> struct(array_remove({column}, m) AS rest, m AS member))"
    )


def _frequent_pairs(matrix: RatingMatrix, min_support: int) -> DataFrame:
    return materialize(
        co_ratings.compute_supported_sums(matrix, min_support, ()).select(
            *BUSINESS_PAIR
        )
    )


def _rank_frequent_items(matrix: RatingMatrix, min_support: int) -> DataFrame:
    """Return the frequent businesses with a ``member`` rank that increases with rater count."""
    frequent = matrix.businesses.filter(col("raters") >= min_support).orderBy(
        "raters", "business"
    )
    return materialize(frequent.withColumn("member", monotonically_increasing_id()))


def _mine_itemsets(
    matrix: RatingMatrix,
    frequent_items: DataFrame,
    min_support: int,
    with_misses: bool = False,
) -> DataFrame:
    """Return ``(members, support)`` for all frequent itemsets.

    ``with_misses`` adds the infrequent itemsets of size three or more that were counted and have
    non-zero support. Every itemset whose subsets are all frequent is counted.

    An *occurrence* is a row for a user who rated every member of ``prefix`` plus ``last``.
    """
    pairs, occurrences = _pair_occurrences(matrix, frequent_items, min_support)
    frequent = pairs.selectExpr("array(last) AS prefix", "next AS last", "support")
    results = [
        frequent_items.selectExpr("array(member) AS members", "raters AS support")
    ]
    thresholds = max(min_support, 1), 1 if with_misses else max(min_support, 1)
    while True:
        results.append(frequent.select(_members_column(), "support"))
        prefix_stats = frequent.groupBy("prefix").agg(count("*"), F.sum("support"))
        prefix_stats = prefix_stats.toDF("prefix", "sets", "occurrences").filter(
            "sets > 1"
        )
        hot_prefixes = materialize(
            prefix_stats.filter(col("occurrences") > tile_rows(matrix.spark) ** 2)
        )
        row_count = frequent.agg(F.sum("support")).first()[0] or 0
        join_size = _estimate_extension_size(hot_prefixes)
        if not join_size.largest_group:
            return reduce(
                DataFrame.union,
                results,
                _mine_supersets(occurrences, row_count, *thresholds),
            )
        non_skewed = lookup_join(occurrences, hot_prefixes, "prefix", "left_anti")
        results.append(_mine_supersets(non_skewed, row_count, *thresholds))
        skewed = materialize(
            lookup_join(occurrences, hot_prefixes, "prefix", "left_semi"), compact=True
        )
        occurrences = materialize(
            _extend_itemsets(skewed, ["user", "prefix"], join_size, pairs), compact=True
        )
        counts = _count_frequent_sets(occurrences, ["prefix", "last"], min(thresholds))
        results.append(
            counts.filter(col("support") < min_support).select(
                _members_column(), "support"
            )
        )
        frequent = counts.filter(col("support") >= min_support)
        occurrences = lookup_join(
            occurrences, frequent, ["prefix", "last"], "left_semi"
        )


def _mine_supersets(
    occurrences: DataFrame, max_rows: int, min_support: int, min_output_support: int
) -> DataFrame:
    """Extend the itemsets in ``occurrences`` with Eclat and return ``(members, support)``.

    ``max_rows`` is an upper bound on the input row count, used to choose the partition count.
    """
    user_lists = (
        occurrences.repartition(tasks_for(occurrences.sparkSession, max_rows), "prefix")
        .groupBy("prefix", "last")
        .agg(collect_list("user").alias("users"))
        .sortWithinPartitions("prefix", "last")
    )
    supersets = user_lists.mapInArrow(
        lambda batches: eclat.mine_itemset_extensions(
            batches, min_support, min_output_support
        ),
        "members array<long>, support long",
    )
    return materialize(supersets, compact=True)


def _pair_occurrences(
    matrix: RatingMatrix, frequent_items: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs, as member ranks with ``last < next``, and their occurrences."""
    raters = materialize(
        co_ratings.find_supporting_raters(matrix, min_support).select(
            "user", *BUSINESS_PAIR
        )
    )
    members = frequent_items.select("business", "member")
    rank_lookups = {
        f"business_{suffix}": members.toDF(f"business_{suffix}", suffix)
        for suffix in "ab"
    }
    pairs = materialize(
        lookup_join_all(
            _count_frequent_sets(raters, BUSINESS_PAIR, min_support), rank_lookups
        ).selectExpr(
            *BUSINESS_PAIR, "least(a, b) AS last", "greatest(a, b) AS next", "support"
        )
    )
    occurrences = lookup_join(raters, pairs, BUSINESS_PAIR, "inner")
    return pairs, materialize(
        occurrences.selectExpr("user", "array(last) AS prefix", "next AS last")
    )


def _count_frequent_sets(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(*keys).agg(count("*").alias("support"))
    return materialize(counts.filter(col("support") >= min_support))


def _estimate_extension_size(prefix_stats: DataFrame) -> JoinSize:
    """Return upper bounds on the size of the self-join that extends the occurrences.

    In the worst case, a user has an occurrence of every itemset that shares a prefix.
    """
    bounds = prefix_stats.selectExpr(
        "nvl(max(sets), 0)", "nvl(sum(1D * sets * occurrences), 0)"
    )
    return JoinSize(*bounds.first())


def _extend_itemsets(
    itemsets: DataFrame,
    keys: list[str],
    join_size: JoinSize | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Self-join k-itemsets that share a prefix to generate (k+1)-itemsets.

    Candidates whose last two members are not in the frequent ``pairs`` are pruned early when that
    requires no shuffle.
    """
    joined = tiled_join(
        itemsets, itemsets.withColumnRenamed("last", "next"), keys, join_size
    )
    joined = joined.filter("last < next")
    if pairs is not None:
        joined = prefilter_by_keys(joined, pairs, ["last", "next"])
    return joined.withColumns({"prefix": _members_column(), "last": col("next")}).drop(
        "next"
    )


def _members_column() -> Column:
    return concat("prefix", array("last")).alias("members")


def _decode_itemsets(itemsets: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Add an ``itemset`` column with the sorted business ids of ``members``."""
    members = itemsets.select("*", explode("members").alias("member"))
    return (
        lookup_join(members, frequent_items.select("member", "business_id"), "member")
        .groupBy(*itemsets.columns)
        .agg(sort_array(collect_list("business_id")).alias("itemset"))
    )
