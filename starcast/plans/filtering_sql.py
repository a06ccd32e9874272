"""DuckDB SQL for :mod:`starcast.plans.filtering`."""

from starcast.plans.similarity_sql import SIMILAR_BUSINESSES
from starcast.plans.site_sql import CELLS, LABELS, cell_means, neighbors, predictions

ITEM_CF_PREDICTIONS = predictions()

HYBRID_CF_SCORES = f"""
SELECT user_id, business_id, prediction AS cf_score, source
FROM ({predictions(means=cell_means, k=25, both_new=3.0)})
"""

DEFAULT_VOTING_PREDICTIONS = predictions(padded_to=50)

PREDICTIONS_BY_USER = f"""
SELECT user_id, count(*) AS pairs, list(business_id ORDER BY business_id) AS business_ids,
       list(prediction ORDER BY business_id) AS predictions,
       list(stars ORDER BY business_id) AS labels
FROM ({ITEM_CF_PREDICTIONS}) LEFT JOIN ({LABELS}) USING (user_id, business_id) GROUP BY user_id
"""

PREDICTION_PAGES = f"""
SELECT user_id, page::int AS page, business_ids[page * 1000 - 999:page * 1000] AS business_ids,
       predictions[page * 1000 - 999:page * 1000] AS predictions,
       labels[page * 1000 - 999:page * 1000] AS labels
FROM (SELECT *, unnest(generate_series(1, (pairs + 999) // 1000)) AS page
      FROM ({PREDICTIONS_BY_USER}))
"""

WARM_AND_COLD_PREDICTIONS = f"""
SELECT user_id, business_id, source IN ('cf', 'neutral') AS is_warm, prediction
FROM ({ITEM_CF_PREDICTIONS})
"""

REQUESTED_WEIGHTS = f"""
SELECT DISTINCT business_id, neighbor_id, co_raters, weight_rule, final_weight AS weight
FROM ({neighbors()})
"""

TOP_NEIGHBORS = f"""
SELECT user_id, business_id, neighbor_rank, neighbor_id, final_weight AS weight, stars
FROM ({neighbors()}) WHERE neighbor_rank <= 50
"""

RECOMMEND_BUSINESSES = f"""
WITH candidates AS (
    SELECT user_id, neighbor_id AS business_id, count(*) AS votes,
           least(5, greatest(1, sum(weight * stars) / sum(weight))) AS score
    FROM ({CELLS}) JOIN ({SIMILAR_BUSINESSES}) USING (business_id) GROUP BY user_id, neighbor_id
)
SELECT *, row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 6) DESC, votes DESC, business_id
       )::int AS list_rank
FROM candidates ANTI JOIN ({CELLS}) USING (user_id, business_id)
QUALIFY list_rank <= 10
"""
