"""DuckDB SQL for the bias baseline in :mod:`starcast.plans.latent`."""

from starcast.plans.site_sql import CELLS, HAS_IDS

_BIAS_ITERATION_CTES = ", ".join(f"""
    b{n} AS MATERIALIZED (
        SELECT business_id, sum(stars - m - o) / (count(*) + 5) AS o
        FROM cells JOIN u{n - 1} USING (user_id), overall GROUP BY 1
    ), u{n} AS MATERIALIZED (
        SELECT user_id, sum(stars - m - o) / (count(*) + 5) AS o
        FROM cells JOIN b{n} USING (business_id), overall GROUP BY 1
    )
    """ for n in range(1, 11))

BIAS_BASELINE_PREDICTIONS = f"""
WITH cells AS MATERIALIZED ({CELLS}),
     overall AS MATERIALIZED (SELECT coalesce(avg(stars), 2.5) AS m FROM cells),
     u0 AS (SELECT DISTINCT user_id, 0 AS o FROM cells), {_BIAS_ITERATION_CTES}
SELECT user_id, business_id,
       least(5, greatest(1, m + coalesce(u10.o, 0) + coalesce(b10.o, 0))) AS prediction
FROM (SELECT DISTINCT user_id, business_id FROM validation_pairs WHERE {HAS_IDS})
LEFT JOIN u10 USING (user_id) LEFT JOIN b10 USING (business_id), overall
"""
