"""DuckDB SQL for the final results of :mod:`starcast.plans.replays`."""

from starcast.plans.site_sql import (
    CELLS,
    IS_COLD,
    IS_VALID_RATING,
    REQUESTS,
    RMSE,
    cell_means,
    pair_sums_sql,
    predictions,
)

_EVENTS = f"""(
    SELECT DISTINCT *, make_timestamp(epoch_us(rated_at))::date AS rated_on
    FROM rating_feed WHERE {IS_VALID_RATING}
)"""

_RATINGS_AND_EVENTS = f"""(
    SELECT user_id, business_id, stars, false AS is_event FROM ratings WHERE {IS_VALID_RATING}
    UNION ALL SELECT user_id, business_id, stars, true FROM {_EVENTS}
)"""

_SEQUENCED_RATINGS_AND_EVENTS = f"""(
    SELECT *, row_number() OVER (ORDER BY is_event, rated_at NULLS FIRST, number) AS seq FROM (
        SELECT user_id, business_id, stars, true AS is_event, rated_at, event_id AS number
        FROM {_EVENTS}
        UNION ALL SELECT user_id, business_id, stars, false, NULL, seq FROM ratings
    )
)"""

STREAM_RATING_UPSERT = f"""
SELECT * FROM (
    SELECT user_id, business_id, stars, event_id, rated_at FROM {_EVENTS}
    UNION ALL SELECT user_id, business_id, stars, NULL, NULL FROM ({CELLS})
) QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST
) = 1
"""

STREAM_BUSINESS_MEANS = f"""
SELECT business_id, count(*) AS rating_count, count(*) FILTER (is_event) AS feed_events,
       avg(stars) AS mean_stars, avg(DISTINCT stars) AS distinct_mean
FROM {_RATINGS_AND_EVENTS} GROUP BY business_id
"""

STREAM_TRENDING_BUSINESSES = f"""
SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY events DESC, business_id)::int
          AS list_rank
FROM (
    SELECT rated_on - back::int AS window_start, business_id, count(*) AS events,
           avg(stars) AS mean_stars
    FROM {_EVENTS}, range(7) days(back) WHERE rated_at IS NOT NULL GROUP BY 1, 2
) QUALIFY list_rank <= 10
"""

STREAM_COLD_START_EXITS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, count(*) AS events,
           first(event_id ORDER BY received_at, event_id) AS first_event_id,
           min(received_at) AS first_received_at,
           first(stars ORDER BY received_at, event_id) AS first_stars
    FROM {_EVENTS} WHERE {entity}_id NOT IN (SELECT {entity}_id FROM ({CELLS}))
    GROUP BY {entity}_id
    """ for entity in ("user", "business"))

STREAM_CO_RATER_COUNTS = f"""
WITH rated AS (
    SELECT user_id, business_id, bool_and(is_event) AS is_new FROM {_RATINGS_AND_EVENTS} GROUP BY ALL
)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
       count(*) FILTER (a.is_new OR b.is_new) AS gained
FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY 1, 2 HAVING gained > 0
"""

STREAM_SIMILARITY_REFRESH = f"""
SELECT business_a, business_b, c.co_raters, c.weight AS weight_cells, d.weight AS weight_distinct
FROM ({pair_sums_sql(_SEQUENCED_RATINGS_AND_EVENTS, cell_means)}) c
JOIN ({pair_sums_sql(_SEQUENCED_RATINGS_AND_EVENTS)}) d USING (business_a, business_b)
WHERE business_a < business_b
"""

STREAM_CF_SCORING = f"""
SELECT * FROM ({REQUESTS}) JOIN ({predictions()}) USING (user_id, business_id)
"""

STREAM_DAILY_RMSE = f"""
SELECT rated_on, count(*) AS events, count(*) FILTER ({IS_COLD}) AS cold_events, {RMSE} AS rmse
FROM {_EVENTS} JOIN ({predictions(pairs=_EVENTS)}) USING (user_id, business_id)
WHERE rated_at IS NOT NULL GROUP BY rated_on
"""
