"""DuckDB SQL for :mod:`starcast.plans.baskets`."""

from starcast.plans.site_sql import CELLS

_BASKET_CTES = f"""
items AS MATERIALIZED (SELECT user_id, business_id FROM ({CELLS})),
guests AS MATERIALIZED (
    SELECT business_id, list(user_id) AS users, count(*) AS raters FROM items GROUP BY 1
),
pairs AS MATERIALIZED (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS together
    FROM items a JOIN items b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL
),
overall AS (SELECT count(DISTINCT user_id) AS baskets FROM items),
wide AS (SELECT greatest(10, baskets / 1000) AS needed FROM overall)
"""

_FREQUENT_ITEMSET_CTES = f"""
RECURSIVE {_BASKET_CTES}, steps AS MATERIALIZED (
    SELECT business_a, business_b FROM pairs
    JOIN guests a ON a.business_id = business_a JOIN guests b ON b.business_id = business_b
    WHERE together >= 10 AND (a.raters, business_a) < (b.raters, business_b)
), grown(members, users) AS (
    SELECT [business_id], users FROM guests WHERE raters >= 10
    UNION ALL
    SELECT list_append(members, business_id), list(user_id) FROM (
        SELECT members, business_b AS business_id, unnest(users) AS user_id
        FROM grown JOIN steps ON business_a = members[-1]
    ) JOIN items USING (user_id, business_id)
    GROUP BY members, business_id HAVING count(*) >= 10
), frequent AS MATERIALIZED (
    SELECT list_sort(members) AS itemset, len(members)::int AS set_size, len(users) AS support
    FROM grown
)
"""

_RULE_CTES = f"""
{_FREQUENT_ITEMSET_CTES}, splits AS (
    SELECT list_filter(itemset, lambda m: m <> consequent) AS antecedent, consequent, support
    FROM (SELECT *, unnest(itemset) AS consequent FROM frequent)
), rules AS MATERIALIZED (
    SELECT s.*, s.support / f.support AS confidence, confidence / (len(users) / baskets) AS lift
    FROM splits s JOIN frequent f ON itemset = antecedent
    JOIN guests ON business_id = consequent, overall
    WHERE 2 * s.support >= f.support
)
"""


def _supporting_users_sql(itemsets_sql: str) -> str:
    """Build a query that pairs each distinct ``itemset`` with users who rated all its members."""
    return f"""
    WITH members AS (
        SELECT itemset, unnest(itemset) AS business_id FROM (SELECT DISTINCT * FROM ({itemsets_sql}))
    ), rarest AS (
        SELECT itemset, arg_min(business_id, raters) AS business_id
        FROM members JOIN guests USING (business_id) GROUP BY itemset
    ), checks AS MATERIALIZED (
        SELECT itemset, user_id, unnest(itemset) AS member
        FROM rarest JOIN items USING (business_id)
    )
    SELECT itemset, c.user_id
    FROM checks c JOIN items i ON i.user_id = c.user_id AND i.business_id = member
    GROUP BY itemset, c.user_id HAVING count(*) = len(itemset)
    """


CANDIDATE_PAIRS = f"""
WITH {_BASKET_CTES}, grid AS (
    SELECT a.business_id AS business_a, b.business_id AS business_b, needed
    FROM guests a, guests b, wide
    WHERE a.business_id < b.business_id AND len(a.users) >= needed AND len(b.users) >= needed
)
SELECT business_a, business_b, coalesce(together, 0) AS support, support >= needed AS is_frequent
FROM grid LEFT JOIN pairs USING (business_a, business_b)
"""

CANDIDATE_TRIPLES = f"""
WITH {_BASKET_CTES}, links AS (SELECT pairs.* FROM pairs, wide WHERE together >= needed)
SELECT DISTINCT t[1] AS business_a, t[2] AS business_b, t[3] AS business_c, survives FROM (
    SELECT list_sort([x.business_a, x.business_b, y.business_b]) AS t,
           z.together IS NOT NULL AS survives
    FROM links x JOIN links y ON x.business_a = y.business_a AND x.business_b < y.business_b
    LEFT JOIN links z ON z.business_a = x.business_b AND z.business_b = y.business_b
)
"""

FREQUENT_ITEMSETS = f"WITH {_FREQUENT_ITEMSET_CTES} SELECT * FROM frequent"

PRUNED_CANDIDATES = f"""
WITH {_FREQUENT_ITEMSET_CTES}, extended AS (
    SELECT list_append(itemset, business_b) AS candidate
    FROM frequent JOIN pairs ON business_a = itemset[-1]
    WHERE set_size >= 2 AND business_a < business_b AND together >= 10
), survivors AS MATERIALIZED (
    SELECT candidate AS itemset
    FROM (SELECT candidate, unnest(candidate) AS dropped FROM extended)
    JOIN frequent f ON f.itemset = list_filter(candidate, lambda m: m <> dropped)
    GROUP BY candidate HAVING count(*) = len(candidate)
)
SELECT itemset, len(itemset)::int AS set_size, count(user_id) AS support,
       count(user_id) >= 10 AS is_frequent
FROM survivors LEFT JOIN ({_supporting_users_sql("FROM survivors")}) USING (itemset) GROUP BY itemset
"""

_PROPOSED_ITEMSETS = (
    "SELECT list_sort(list_distinct(business_ids)) AS itemset FROM proposed_itemsets"
)

ITEMSET_SUPPORT = f"""
WITH {_BASKET_CTES}
SELECT itemset, len(itemset)::int AS set_size, count(*) AS support
FROM ({_supporting_users_sql(_PROPOSED_ITEMSETS)}) GROUP BY itemset ORDER BY itemset
"""

ASSOCIATION_RULES = f"WITH {_RULE_CTES} SELECT * FROM rules"

RULE_RECOMMENDATIONS = f"""
WITH {_RULE_CTES}, candidates AS (
    SELECT user_id, consequent AS business_id, max(confidence) AS confidence, count(*) AS rules
    FROM rules JOIN ({_supporting_users_sql("SELECT antecedent AS itemset FROM rules")}) ON itemset = antecedent
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, business_id)::int
          AS list_rank
FROM candidates ANTI JOIN items USING (user_id, business_id) QUALIFY list_rank <= 5
"""
