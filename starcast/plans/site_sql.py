"""DuckDB SQL fragments shared by the reports.

The queries follow the definitions as literally as possible and are not optimized for scale.
"""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(stars)"
IS_COLD = "source IN ('user_mean', 'item_mean', 'constant')"
RMSE = "sqrt(avg((prediction - stars) ** 2))"


def cells_sql(rows: str) -> str:
    return f"""
    SELECT user_id, business_id, stars, seq FROM {rows} WHERE {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY seq DESC) = 1
    """


def distinct_means(key: str, rows: str = "ratings") -> str:
    return f"SELECT {key}, avg(DISTINCT stars) AS mean FROM {rows} WHERE {IS_VALID_RATING} GROUP BY 1"


def cell_means(key: str, rows: str = "ratings") -> str:
    return f"SELECT {key}, avg(stars) AS mean FROM ({cells_sql(rows)}) GROUP BY 1"


def latest_profiles_sql(entity: str) -> str:
    return f"""
    SELECT * EXCLUDE (seq) FROM {entity}_profiles WHERE {entity}_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY seq DESC) = 1
    """


def pair_sums_sql(
    rows: str = "ratings", means=distinct_means, padded_to: int = 0
) -> str:
    """Build SQL for the sums and weight of each ordered co-rated pair, including self-pairs."""
    return f"""
    WITH centred AS (
        SELECT * FROM ({cells_sql(rows)}) JOIN ({means("business_id", rows)}) USING (business_id)
    ), sums AS (
        SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS co_raters,
               greatest({padded_to} - count(*), 0) AS padding,
               37e-1 - a.mean AS pad_x, 37e-1 - b.mean AS pad_y,
               sum((a.stars - a.mean) * (b.stars - b.mean)) AS real_xy,
               sum((a.stars - a.mean) * (a.stars - a.mean)) AS real_xx,
               sum((b.stars - b.mean) * (b.stars - b.mean)) AS real_yy
        FROM centred a JOIN centred b USING (user_id)
        GROUP BY a.business_id, b.business_id, a.mean, b.mean
    )
    SELECT business_a, business_b, co_raters,
           real_xy + padding * pad_x * pad_y AS xy,
           real_xx + padding * pad_x * pad_x AS xx,
           real_yy + padding * pad_y * pad_y AS yy,
           CASE WHEN xx * yy = 0 THEN 1 ELSE round(xy / sqrt(xx * yy), 9) END AS weight
    FROM sums
    """


CELLS = cells_sql("ratings")
LABELS = f"SELECT * EXCLUDE (seq) FROM ({cells_sql('validation_pairs')})"
REQUESTS = f"SELECT seq, user_id, business_id FROM validation_pairs WHERE {HAS_IDS}"
CELL_SUMS = pair_sums_sql(means=cell_means)


def neighbors(
    rows: str = "ratings",
    pairs: str = "validation_pairs",
    means=distinct_means,
    padded_to: int = 0,
) -> str:
    """Build SQL that ranks the user's rated businesses by weight for each distinct warm pair."""
    return f"""
    SELECT p.user_id, p.business_id, h.business_id AS neighbor_id, h.stars,
           coalesce(s.co_raters, 0) AS co_raters,
           CASE WHEN s.co_raters IS NULL THEN 'mean_ratio'
                WHEN s.xx = 0 OR s.yy = 0 THEN 'zero_variance' ELSE 'pearson' END AS weight_rule,
           CASE WHEN s.co_raters IS NOT NULL THEN s.weight
                WHEN t.mean = 0 OR n.mean = 0 THEN 0
                ELSE round(least(t.mean / n.mean, n.mean / t.mean), 9) END AS final_weight,
           row_number() OVER (
               PARTITION BY p.user_id, p.business_id ORDER BY final_weight DESC, h.business_id
           )::int AS neighbor_rank
    FROM (SELECT DISTINCT user_id, business_id FROM {pairs}) p
    JOIN ({cells_sql(rows)}) h ON h.user_id = p.user_id
    JOIN ({means("business_id", rows)}) t ON t.business_id = p.business_id
    JOIN ({means("business_id", rows)}) n ON n.business_id = h.business_id
    LEFT JOIN ({pair_sums_sql(rows, means, padded_to)}) s
        ON s.business_a = p.business_id AND s.business_b = h.business_id
    """


def predictions(
    rows: str = "ratings",
    pairs: str = "validation_pairs",
    means=distinct_means,
    padded_to: int = 0,
    k: int = 50,
    both_new: float = 2.5,
) -> str:
    """Build SQL for the collaborative filtering prediction of each distinct pair."""
    return f"""
    SELECT user_id, business_id,
           CASE WHEN score IS NOT NULL THEN least(5, greatest(1, score))
                WHEN u.mean IS NOT NULL AND b.mean IS NOT NULL THEN 3
                ELSE coalesce(u.mean, b.mean, {both_new}) END AS prediction,
           CASE WHEN score IS NOT NULL THEN 'cf'
                WHEN u.mean IS NOT NULL AND b.mean IS NOT NULL THEN 'neutral'
                WHEN u.mean IS NOT NULL THEN 'user_mean'
                WHEN b.mean IS NOT NULL THEN 'item_mean' ELSE 'constant' END AS source
    FROM (SELECT DISTINCT user_id, business_id FROM {pairs} WHERE {HAS_IDS})
    LEFT JOIN ({distinct_means("user_id", rows)}) u USING (user_id)
    LEFT JOIN ({distinct_means("business_id", rows)}) b USING (business_id)
    LEFT JOIN (
        SELECT user_id, business_id, sum(final_weight * stars) / sum(final_weight) AS score
        FROM ({neighbors(rows, pairs, means, padded_to)})
        WHERE neighbor_rank <= {k} AND final_weight > 0 GROUP BY ALL
    ) USING (user_id, business_id)
    """


def with_features_sql(rows: str) -> str:
    return f"""
    SELECT r.*, u.review_count AS user_review_count,
           CASE WHEN isfinite(u.average_stars) THEN u.average_stars END AS user_average_stars,
           u.useful AS user_useful, u.fans AS user_fans,
           CASE WHEN isfinite(b.stars) THEN b.stars END AS business_stars,
           b.review_count AS business_review_count,
           user_average_stars + user_review_count + user_useful + user_fans + business_stars
               + business_review_count IS NOT NULL AS has_features
    FROM ({rows}) r
    LEFT JOIN ({latest_profiles_sql("user")}) u USING (user_id)
    LEFT JOIN ({latest_profiles_sql("business")}) b USING (business_id)
    """


SCORED = f"SELECT * FROM ({predictions()}) JOIN ({LABELS}) USING (user_id, business_id)"
