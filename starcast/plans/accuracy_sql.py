"""DuckDB SQL for :mod:`starcast.plans.accuracy`."""

from starcast.plans.filtering_sql import RECOMMEND_BUSINESSES
from starcast.plans.site_sql import (
    CELLS,
    IS_COLD,
    IS_VALID_RATING,
    LABELS,
    RMSE,
    SCORED,
    cell_means,
    distinct_means,
    predictions,
    with_features_sql,
)

ITEM_CF_RMSE = f"""
SELECT coalesce(source, 'all') AS source, count(*) AS pairs, {RMSE} AS rmse
FROM ({SCORED}) s GROUP BY ROLLUP (s.source)
"""

PREDICTION_FILE_ERRORS = f"""
SELECT user_id, business_id, stars, prediction, round(prediction - stars, 8) AS signed_error,
       abs(signed_error) AS absolute_error, signed_error ** 2 AS squared_error
FROM ({SCORED})
"""

BASELINE_RMSE = f"""
WITH overall AS (SELECT coalesce(avg(stars), 2.5) AS mean FROM ratings WHERE {IS_VALID_RATING}),
names(predictor) AS (
    VALUES ('global_mean'), ('user_mean'), ('item_mean'), ('user_profile'), ('business_profile')
), guesses AS (
    SELECT predictor, stars,
           CASE predictor WHEN 'global_mean' THEN overall.mean WHEN 'user_mean' THEN u.mean
                WHEN 'item_mean' THEN b.mean WHEN 'user_profile' THEN user_average_stars
                ELSE business_stars END AS guess,
           coalesce(guess, overall.mean) AS prediction
    FROM ({with_features_sql(LABELS)})
    LEFT JOIN ({distinct_means("user_id")}) u USING (user_id)
    LEFT JOIN ({distinct_means("business_id")}) b USING (business_id), overall, names
)
SELECT predictor, count(stars) AS pairs, count(guess) AS covered_pairs, {RMSE} AS rmse
FROM names LEFT JOIN guesses USING (predictor) GROUP BY predictor
"""

ERROR_BANDS = f"""
SELECT band::int AS band, count(error) AS pairs,
       count(error) / nullif(sum(count(error)) OVER (), 0) AS share
FROM range(5) bands(band)
LEFT JOIN (SELECT round(abs(prediction - stars), 6) AS error FROM ({SCORED}))
    ON band = least(floor(error), 4)
GROUP BY band
"""


def _activity_band_sql(key: str, alias: str) -> str:
    return f"""
    SELECT {key}, CASE WHEN count(*) >= 100 THEN 100 WHEN count(*) >= 20 THEN 20
                       WHEN count(*) >= 5 THEN 5 ELSE 1 END AS {alias}
    FROM ({CELLS}) GROUP BY {key}
    """


RMSE_BY_ACTIVITY = f"""
SELECT coalesce(h, 0) AS history_band, coalesce(a, 0) AS audience_band, count(*) AS pairs,
       {RMSE} AS rmse
FROM ({SCORED})
LEFT JOIN ({_activity_band_sql("user_id", "h")}) USING (user_id)
LEFT JOIN ({_activity_band_sql("business_id", "a")}) USING (business_id)
GROUP BY 1, 2
"""

WORST_PREDICTED_BUSINESSES = f"""
SELECT row_number() OVER (ORDER BY squared_error DESC, business_id)::int AS error_rank, *
FROM (
    SELECT business_id, count(*) AS pairs, avg(prediction) AS mean_prediction,
           avg(stars) AS mean_stars, round(sum((prediction - stars) ** 2), 6) AS squared_error
    FROM ({SCORED}) GROUP BY business_id
) QUALIFY error_rank <= 100
"""

RANKING_QUALITY = f"""
SELECT user_id, count(*) AS pairs, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
FROM (
    SELECT user_id, least(5, greatest(1, stars)) AS gain,
           row_number() OVER (
               PARTITION BY user_id ORDER BY round(prediction, 6) DESC, business_id
           ) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY stars DESC) AS ideal
    FROM ({SCORED})
) GROUP BY user_id HAVING count(*) >= 2
"""

NEIGHBORHOOD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {k} AS k, '{mode}' AS mean_mode, count(*) AS pairs, {RMSE} AS rmse
    FROM ({predictions(means=means, k=k)}) JOIN ({LABELS}) USING (user_id, business_id)
    """
    for k in (5, 10, 25, 50, 100)
    for mode, means in (("distinct", distinct_means), ("all", cell_means))
)


def _fold_sql(number: int) -> str:
    held_out = f"(SELECT * FROM ({CELLS}) WHERE (seq % 5 + 5) % 5 = {number})"
    training = (
        f"(SELECT * FROM ratings ANTI JOIN {held_out} USING (user_id, business_id))"
    )
    return f"""
    SELECT {number} AS fold, count(*) AS pairs, count(*) FILTER ({IS_COLD}) AS cold_pairs,
           {RMSE} AS rmse
    FROM ({predictions(training, held_out)}) JOIN {held_out} USING (user_id, business_id)
    """


ITEM_CF_CROSS_VALIDATION = " UNION ALL ".join(map(_fold_sql, range(5)))

RECOMMENDATION_HIT_RATE = f"""
WITH lists AS MATERIALIZED ({RECOMMEND_BUSINESSES}), liked AS (
    SELECT * FROM ({LABELS}) l ANTI JOIN ({CELLS}) USING (user_id, business_id) WHERE l.stars >= 4
), counts AS (
    SELECT cutoff, (SELECT count(DISTINCT user_id) FROM liked) AS users,
           (SELECT count(*) FROM lists JOIN liked USING (user_id, business_id)
            WHERE list_rank <= cutoff) AS hits,
           (SELECT count(DISTINCT business_id) FROM lists WHERE list_rank <= cutoff) AS shown
    FROM (VALUES (1), (5), (10)) cutoffs(cutoff)
)
SELECT cutoff, users, hits, hits / nullif(users * cutoff, 0) AS precision_at,
       hits / (SELECT nullif(count(*), 0) FROM liked) AS recall_at,
       shown / (SELECT nullif(count(DISTINCT business_id), 0) FROM ({CELLS})) AS coverage
FROM counts
"""
