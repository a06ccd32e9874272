"""DuckDB SQL for :mod:`starcast.plans.ratings`."""

from starcast.plans.site_sql import (
    CELLS,
    HAS_IDS,
    IS_VALID_RATING,
    LABELS,
    cell_means,
    distinct_means,
    latest_profiles_sql,
)

RATING_MATRIX = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS seq, count(*) AS rating_rows
FROM ratings WHERE {IS_VALID_RATING} GROUP BY ALL
"""

RATING_DATA_SUMMARY = f"""
WITH histories AS (SELECT count(*) AS n FROM ({CELLS}) GROUP BY user_id),
     audiences AS (SELECT count(*) AS n FROM ({CELLS}) GROUP BY business_id)
SELECT *, cells / nullif(users * businesses, 0) AS density FROM (
    SELECT count(*) AS total_rows, count(*) FILTER ({IS_VALID_RATING}) AS usable_rows,
           count(*) FILTER ({IS_VALID_RATING} AND stars NOT BETWEEN 1 AND 5) AS off_scale_rows,
           (SELECT count(*) FROM histories) AS users,
           (SELECT count(*) FROM audiences) AS businesses,
           (SELECT count(*) FROM ({CELLS})) AS cells,
           (SELECT coalesce(max(n), 0) FROM histories) AS longest_history,
           (SELECT coalesce(max(n), 0) FROM audiences) AS largest_audience,
           (SELECT coalesce(sum(n * (n - 1) // 2), 0)::bigint FROM histories) AS co_ratings
    FROM ratings
)
"""

USER_HISTORIES = f"""
SELECT user_id, count(*) AS businesses, list(business_id ORDER BY business_id) AS business_ids,
       list(stars ORDER BY business_id) AS stars
FROM ({CELLS}) GROUP BY user_id
"""


def _pages_sql(key: str, list_col: str) -> str:
    return f"""
    SELECT {key}, page, list({list_col} ORDER BY {list_col}) AS {list_col}s,
           list(stars ORDER BY {list_col}) AS stars
    FROM (
        SELECT *, ((row_number() OVER (PARTITION BY {key} ORDER BY {list_col}) + 999) // 1000)::int
               AS page
        FROM ({CELLS})
    ) GROUP BY {key}, page
    """


USER_HISTORY_PAGES = _pages_sql("user_id", "business_id")
BUSINESS_AUDIENCES = _pages_sql("business_id", "user_id")


def _rating_stats_sql(key: str, count_col: str, count_alias: str) -> str:
    return f"""
    SELECT {key}, count(*) AS rating_rows, count(DISTINCT {count_col}) AS {count_alias},
           list_sort(list(DISTINCT stars)) AS distinct_stars, avg(DISTINCT stars) AS distinct_mean,
           any_value(mean) AS cell_mean
    FROM ratings JOIN ({cell_means(key)}) USING ({key}) WHERE {IS_VALID_RATING} GROUP BY {key}
    """


USER_RATING_STATS = _rating_stats_sql("user_id", "business_id", "businesses")
BUSINESS_RATING_STATS = _rating_stats_sql("business_id", "user_id", "raters")

COLD_START_ROUTING = f"""
SELECT seq, user_id, business_id,
       CASE WHEN NOT ({HAS_IDS}) THEN 'invalid'
            WHEN u.mean IS NULL AND b.mean IS NULL THEN 'both_new'
            WHEN u.mean IS NULL THEN 'new_user'
            WHEN b.mean IS NULL THEN 'new_business' ELSE 'warm' END AS route,
       CASE route WHEN 'new_business' THEN u.mean WHEN 'new_user' THEN b.mean
                  WHEN 'both_new' THEN 2.5 END AS fallback,
       CASE route WHEN 'warm' THEN history ELSE 0 END AS candidates
FROM validation_pairs
LEFT JOIN ({distinct_means("user_id")}) u USING (user_id)
LEFT JOIN ({distinct_means("business_id")}) b USING (business_id)
LEFT JOIN (SELECT user_id, count(*) AS history FROM ({CELLS}) GROUP BY 1) USING (user_id)
"""

VALIDATION_LEAKAGE = f"""
SELECT user_id, business_id, c.stars AS training_stars, l.stars AS validation_stars, pair_rows
FROM (SELECT user_id, business_id, count(*) AS pair_rows FROM validation_pairs GROUP BY ALL)
JOIN ({CELLS}) c USING (user_id, business_id)
LEFT JOIN ({LABELS}) l USING (user_id, business_id)
"""


def _profile_gaps_sql(entity: str, sum_of_fields: str) -> str:
    key = f"{entity}_id"
    return f"""
    SELECT '{entity}' AS entity, {key} AS entity_id,
           CASE WHEN n IS NULL THEN 'missing'
                WHEN isfinite({sum_of_fields}) IS NOT TRUE THEN 'incomplete'
                WHEN n > 1 THEN 'repeated' END AS problem,
           coalesce(n, 0) AS profile_rows, coalesce(r, 0) AS rating_rows,
           coalesce(p, 0) AS pair_rows
    FROM (SELECT {key}, count(*) AS r FROM ratings WHERE {IS_VALID_RATING} GROUP BY 1)
    FULL JOIN (SELECT {key}, count(*) AS p FROM validation_pairs WHERE {HAS_IDS} GROUP BY 1)
        USING ({key})
    LEFT JOIN (SELECT {key}, count(*) AS n FROM {entity}_profiles GROUP BY 1) USING ({key})
    LEFT JOIN ({latest_profiles_sql(entity)}) USING ({key})
    WHERE problem IS NOT NULL
    """


PROFILE_GAPS = f"""
{_profile_gaps_sql("user", "average_stars + review_count + useful + fans")}
UNION ALL {_profile_gaps_sql("business", "stars + review_count")}
"""
