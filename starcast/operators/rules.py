"""Association rule mining and rule-based recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starcast.operators import itemsets
from starcast.operators.joins import lookup_join, lookup_join_all, tiled_join
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import top_k
from starcast.scratch import materialize, materialize_all

MIN_CONFIDENCE = 0.5


def association_rules(
    matrix: RatingMatrix,
    min_support: int = itemsets.MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from an ``antecedent`` itemset to one ``consequent``, with confidence and lift.

    Rules are mined on itemsets encoded as integer ranks. Each itemset that yields a rule is decoded
    to business ids once, then exploded into its rules after the last shuffle.
    """
    frequent_sets, frequent_items = itemsets.frequent_members(matrix, min_support)
    members = (
        _filter_sets_by_confidence(frequent_sets, min_confidence)
        .select("*", explode("members").alias("member"))
        .selectExpr(
            "set", "support", "member", "try_element_at(befores, member) AS before"
        )
    )
    sorted_members = sort_array(collect_list(struct("business_id", "raters", "before")))
    confidence = expr("support / before")
    return (
        lookup_join(
            members, frequent_items.select("member", "business_id", "raters"), "member"
        )
        .groupBy("set", "support")
        .agg(sorted_members.alias("members"))
        .selectExpr("support", "members.business_id AS itemset", "inline(members)")
        .filter("before IS NOT NULL")
        .select(
            expr("array_remove(itemset, business_id) AS antecedent"),
            col("business_id").alias("consequent"),
            "support",
            confidence.alias("confidence"),
            (confidence * matrix.user_count / col("raters")).alias("lift"),
        )
    )


def _filter_sets_by_confidence(
    frequent_sets: DataFrame, min_confidence: float
) -> DataFrame:
    """Keep the itemsets with a rule that meets ``min_confidence``, and assign each an id.

    ``befores`` maps each consequent to the support of its antecedent.
    """
    multi_item_sets = frequent_sets.filter("size(members) >= 2")
    candidate_rules = multi_item_sets.select(
        inline(itemsets.leave_one_out("members")), "support"
    )
    confident_sets = (
        lookup_join(
            candidate_rules, frequent_sets.toDF("rest", "before"), "rest", "inner"
        )
        .filter(expr("support / before") >= min_confidence)
        .groupBy(
            expr("sort_array(array_append(rest, member))").alias("members"), "support"
        )
        .agg(
            map_from_entries(collect_list(struct("member", "before"))).alias("befores")
        )
    )
    return materialize(
        confident_sets.withColumn("set", monotonically_increasing_id()), compact=True
    )


def rule_recommendations(
    matrix: RatingMatrix, rules: DataFrame, k: int = 5
) -> DataFrame:
    """Return each user's top ``k`` unrated consequents by confidence.

    Only rules whose antecedent is contained in the user's history apply.
    """
    rules = materialize(
        rules.selectExpr("antecedent AS itemset", "consequent", "confidence")
    )
    antecedents = itemsets.assign_itemset_ids(rules.select("itemset").distinct())
    lookups = {
        "itemset": antecedents,
        "consequent": matrix.businesses.selectExpr(
            "business_id AS consequent", "business"
        ),
    }
    matched_antecedents, encoded_rules = materialize_all(
        itemsets.find_supporting_baskets(matrix, antecedents),
        lookup_join_all(rules, lookups).select("set", "business", "confidence"),
    )
    candidates = (
        tiled_join(matched_antecedents, encoded_rules, "set")
        .groupBy("user", "business")
        .agg(F.max("confidence").alias("confidence"), count("*").alias("rules"))
        .join(matrix.cells, ["user", "business"], "left_anti")
    )
    top_candidates = top_k(
        candidates, "user", [desc("confidence"), "business"], k, "list_rank"
    )
    return matrix.with_pair_ids(materialize(top_candidates)).select(
        "user_id", "list_rank", "business_id", "confidence", "rules"
    )
