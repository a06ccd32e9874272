"""DuckDB SQL for the reports in :mod:`starcast.plans.boosted` that do not need a fitted model."""

from starcast.plans.filtering_sql import HYBRID_CF_SCORES
from starcast.plans.site_sql import IS_VALID_RATING, REQUESTS, with_features_sql

TRAINING_FEATURES = f"""
SELECT * EXCLUDE (has_features)
FROM ({with_features_sql(f"SELECT * FROM ratings WHERE {IS_VALID_RATING}")}) WHERE has_features
"""

SCORING_FEATURES = with_features_sql(REQUESTS)

BLEND_SCORES = f"""
SELECT user_id, business_id, cf_score, source,
       CASE WHEN raw < 1 THEN 1 WHEN raw > 5 THEN 5 ELSE raw END AS model_score,
       coalesce(0.99 * model_score + 0.01 * cf_score, cf_score) AS prediction
FROM (
    SELECT *, 2 * user_average_stars + business_stars - 6 AS raw
    FROM ({with_features_sql(HYBRID_CF_SCORES)})
)
"""
