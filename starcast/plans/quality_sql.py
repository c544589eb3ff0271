"""DuckDB reference queries for :mod:`starcast.plans.quality`."""

from starcast.plans.shared_sql import (
    DEV_CTE,
    HOLDOUT_CTE,
    PREPARED_CTE,
    PREPARED_HOLDOUT_CTE,
    SPLIT_CTE,
)

_NUMBER_PROFILE = """
SELECT '{source}' AS source, '{column}' AS column_name, lower(typeof(min({column}))) AS data_type,
       count(*) AS n_rows, count(*) - count(x) AS n_missing, min(x) AS min_number,
       max(x) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM (SELECT *, CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END AS x FROM {table})"""

_TEXT_PROFILE = """
SELECT '{source}', '{column}', 'string', count(*), count(*) - count({column}), NULL, NULL,
       min({column}), max({column})
FROM {table}"""

COLUMN_PROFILE = " UNION ALL ".join(
    (_TEXT_PROFILE if column in ("title", "genres") else _NUMBER_PROFILE).format(
        source=source, table=table, column=column
    )
    for source, table in (("dev", "ratings"), ("holdout", "holdout_ratings"))
    for column in ("row_id", "user_id", "item_id", "rating", "ts", "title", "genres")
)

_FUNNEL_TABLES = {
    "dev": ("ratings", "dev", "recent", "prepared"),
    "holdout": (
        "holdout_ratings",
        "holdout",
        "holdout WHERE ts >= 915148800",
        "prepared_holdout",
    ),
}

FUNNEL = f"WITH {PREPARED_CTE}, {PREPARED_HOLDOUT_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, '{stage}' AS stage, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT genres) AS n_labels
FROM {table}"""
    for source, tables in _FUNNEL_TABLES.items()
    for stage, table in zip(("raw", "valid", "recent", "frequent"), tables, strict=True)
)

SPLIT_BALANCE = f"""
WITH {SPLIT_CTE}, {PREPARED_HOLDOUT_CTE},
rated AS (SELECT side, rating FROM sides UNION ALL SELECT 'holdout', rating FROM prepared_holdout),
shares AS (
  SELECT side, star AS rating, count(*) FILTER (rated.rating = star) AS n,
         avg((rated.rating = star)::INT) AS share, avg((rated.rating <= star)::INT) AS so_far
  FROM rated, (SELECT DISTINCT rating AS star FROM rated) GROUP BY side, star)
SELECT side, rating, n, share, so_far - coalesce(in_train, 0) AS cumulative_gap
FROM shares
LEFT JOIN (SELECT rating, so_far AS in_train FROM shares WHERE side = 'train') USING (rating)"""

LEAKED_ROWS = f"""
WITH {DEV_CTE}, {HOLDOUT_CTE}
SELECT h.row_id, user_id, item_id, count(*) AS n_dev_rows,
       bool_or(h.rating = d.rating AND h.ts = d.ts) AS is_copy
FROM holdout h JOIN dev d USING (user_id, item_id) GROUP BY ALL"""

CATALOGUE_MISMATCHES = """
SELECT r.item_id, m.item_id IS NOT NULL AS is_listed, count(*) AS n_rows,
       count(DISTINCT r.genres) AS n_labels,
       count(r.title) FILTER (r.title IS DISTINCT FROM m.title) AS n_other_title,
       count(r.genres) FILTER (r.genres IS DISTINCT FROM m.genres) AS n_other_genres
FROM ratings r LEFT JOIN movies m ON r.item_id = m.item_id
WHERE r.item_id IS NOT NULL
GROUP BY 1, 2 HAVING NOT is_listed OR n_other_title > 0 OR n_other_genres > 0"""
