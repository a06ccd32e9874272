"""DuckDB SQL for :mod:`starcast.plans.similarity`."""

from starcast.plans.site_sql import CELL_SUMS, CELLS, pair_sums_sql

CO_RATING_MOMENTS = f"""
SELECT business_a, business_b, co_raters, CASE WHEN abs(xy) < 1e-9 THEN 0 ELSE xy END AS sum_xy,
       xx AS sum_xx, yy AS sum_yy
FROM ({CELL_SUMS}) WHERE business_a < business_b
"""

PEARSON_SIMILARITY = f"""
SELECT business_a, business_b, c.co_raters, c.weight AS weight_cells, d.weight AS weight_distinct
FROM ({CELL_SUMS}) c JOIN ({pair_sums_sql()}) d USING (business_a, business_b)
WHERE business_a < business_b
"""

DEFAULT_VOTING_SIMILARITY = f"""
SELECT business_a, business_b, co_raters, weight
FROM ({pair_sums_sql(padded_to=50)}) WHERE business_a < business_b
"""

SIMILAR_BUSINESSES = f"""
SELECT business_a AS business_id, business_b AS neighbor_id, co_raters, weight,
       row_number() OVER (PARTITION BY business_a ORDER BY weight DESC, business_b)::int
           AS neighbor_rank
FROM ({CELL_SUMS}) WHERE business_a <> business_b AND co_raters >= 5 AND weight > 0
QUALIFY neighbor_rank <= 10
"""

SIMILARITY_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT business_a, business_b FROM ({CELL_SUMS}) WHERE co_raters >= 10 AND weight >= 0.7
), reached(business_id, other) AS (
    SELECT business_id, business_id FROM ({CELLS})
    UNION SELECT business_id, business_b FROM reached JOIN links ON other = business_a
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT business_id, min(other) AS cluster_id FROM reached GROUP BY 1)
"""

SIMILAR_AUDIENCES = f"""
WITH audiences AS (SELECT business_id, count(*) AS raters FROM ({CELLS}) GROUP BY 1)
SELECT business_a, business_b, co_raters, co_raters / (a.raters + b.raters - co_raters) AS jaccard
FROM ({CELL_SUMS})
JOIN audiences a ON a.business_id = business_a JOIN audiences b ON b.business_id = business_b
WHERE business_a < business_b AND jaccard >= 0.5
"""
