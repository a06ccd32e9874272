"""DuckDB SQL for :mod:`starcast.plans.deliveries` and for the records parsed from a delivery."""

from starcast.plans.site_sql import (
    CELL_SUMS,
    CELLS,
    cell_means,
    cells_sql,
    pair_sums_sql,
    predictions,
    latest_profiles_sql,
)
from starcast.schemas import BUSINESS, USER, ProfileKind

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def _parse_csv_sql(lines_table: str) -> str:
    return f"""
    SELECT seq, file_name, line = arg_min(line, seq) OVER (PARTITION BY file_name) AS is_header,
           string_split(line, ',') AS fields, fields[1] AS user_id, fields[2] AS business_id,
           trim(fields[3], ' ' || chr(9)) AS third,
           CASE WHEN regexp_full_match(third, '{_NUMBER_PATTERN}') AND isfinite(try_cast(third AS double))
                THEN try_cast(third AS double) END AS stars
    FROM {lines_table}
    """


def _accepted_lines_sql(lines_table: str) -> str:
    return f"""
    SELECT seq, file_name, user_id, business_id, stars FROM ({_parse_csv_sql(lines_table)})
    WHERE NOT is_header AND user_id <> '' AND business_id <> ''
    """


def _accepted_profiles_sql(kind: ProfileKind) -> str:
    select_list = ", ".join(
        f"CASE WHEN json_type(doc, '$.{name}') IN ({_JSON_TYPES[data_type]}) "
        f"THEN try_cast(doc ->> '$.{name}' AS {data_type}) END AS {name}"
        for name, data_type in kind.columns.items()
    )
    return f"""
    SELECT * FROM (
        SELECT {select_list}, seq
        FROM (SELECT seq, CASE WHEN json_valid(line) THEN line END AS doc FROM {kind.entity}_lines)
    ) WHERE {kind.key} IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in kind.fields)}
    QUALIFY row_number() OVER (PARTITION BY {kind.key} ORDER BY seq DESC) = 1
    """


ACCEPTED_PAIRS = _accepted_lines_sql("pair_lines")
ACCEPTED_RATINGS = f"{_accepted_lines_sql('rating_lines')} AND stars IS NOT NULL"
ACCEPTED_USERS = _accepted_profiles_sql(USER)
ACCEPTED_BUSINESSES = _accepted_profiles_sql(BUSINESS)

RATINGS_WITH_DELIVERY = f"""(
    SELECT seq::hugeint AS seq, user_id, business_id, stars FROM ratings
    UNION ALL SELECT seq + (1::hugeint << 64), user_id, business_id, stars FROM ({ACCEPTED_RATINGS})
)"""

RATING_FILE_AUDIT = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (kind = 1) AS header_lines,
       count(*) FILTER (kind = 2) AS short_lines, count(*) FILTER (kind = 3) AS missing_id_lines,
       count(*) FILTER (kind = 4) AS bad_stars_lines, count(*) FILTER (kind = 5) AS accepted_lines,
       count(*) FILTER (kind = 5 AND stars NOT BETWEEN 1 AND 5) AS off_scale_lines
FROM (
    SELECT *, CASE WHEN is_header THEN 1 WHEN len(fields) < 3 THEN 2
                   WHEN user_id = '' OR business_id = '' THEN 3
                   WHEN stars IS NULL THEN 4 ELSE 5 END AS kind
    FROM ({_parse_csv_sql("rating_lines")})
) GROUP BY file_name
"""


def _upsert_sql(
    target_sql: str, source_sql: str, join_keys: str, value_cols: list[str]
) -> str:
    is_changed = " OR ".join(
        f"d.{name} IS DISTINCT FROM s.{name}" for name in value_cols
    )
    return f"""
    SELECT {join_keys}, {", ".join(f"d.{name}" for name in value_cols)},
           CASE WHEN known IS NULL THEN 'inserted' WHEN {is_changed} THEN 'updated'
                ELSE 'unchanged' END AS status
    FROM ({source_sql}) d LEFT JOIN (SELECT *, true AS known FROM ({target_sql})) s USING ({join_keys})
    UNION ALL
    SELECT {join_keys}, {", ".join(f"s.{name}" for name in value_cols)}, 'unchanged'
    FROM ({target_sql}) s ANTI JOIN ({source_sql}) USING ({join_keys})
    """


UPSERT_RATING_MATRIX = _upsert_sql(
    CELLS, cells_sql(f"({ACCEPTED_RATINGS})"), "user_id, business_id", ["stars"]
)
UPSERT_USER_PROFILES = _upsert_sql(
    latest_profiles_sql("user"), ACCEPTED_USERS, "user_id", list(USER.fields)
)
UPSERT_BUSINESS_PROFILES = _upsert_sql(
    latest_profiles_sql("business"),
    ACCEPTED_BUSINESSES,
    "business_id",
    list(BUSINESS.fields),
)

REFRESH_SIMILARITY = f"""
WITH touched AS (SELECT business_id FROM ({UPSERT_RATING_MATRIX}) WHERE status <> 'unchanged')
SELECT business_a, business_b, coalesce(o.co_raters, 0) AS old_co_raters, o.weight AS old_weight,
       n.co_raters, n.weight
FROM ({pair_sums_sql(RATINGS_WITH_DELIVERY, cell_means)}) n
LEFT JOIN ({CELL_SUMS}) o USING (business_a, business_b)
WHERE business_a < business_b AND (business_a IN (FROM touched) OR business_b IN (FROM touched))
"""

RESCORE_AFTER_DELIVERY = f"""
SELECT user_id, business_id, o.prediction AS old_prediction, o.source AS old_source,
       n.prediction, n.source
FROM ({predictions()}) o JOIN ({predictions(RATINGS_WITH_DELIVERY)}) n USING (user_id, business_id)
"""
