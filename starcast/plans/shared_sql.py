"""Common table expressions shared by the jobs' DuckDB reference queries.

They are written for clarity rather than scale, and deliberately share no code or settings with the
Spark implementation that they verify.
"""

from collections.abc import Sequence

_TERM_KEYS = {"item": "item_id", "user": "user_id", "day": "day", "genres": "genres"}

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
UTC_DAY = "DATE '1970-01-01' + floor(ts / 86400)::INT"
RMSE = "sqrt(avg((rating - prediction) ** 2))"

VALIDATION_STATUS = """
CASE WHEN user_id IS NULL THEN 'null_user' WHEN item_id IS NULL THEN 'null_item'
     WHEN rating IS NULL THEN 'null_rating' WHEN ts IS NULL THEN 'null_ts'
     WHEN genres IS NULL THEN 'null_genres'
     WHEN isnan(rating) OR rating < 0.5 OR rating > 5 THEN 'bad_rating' ELSE 'valid' END"""

BOTH_FILES = """
both_files AS (
  SELECT 'dev' AS source, * FROM ratings UNION ALL SELECT 'holdout', * FROM holdout_ratings)"""

DEV_CTE = f"dev AS (SELECT *, {UTC_DAY} AS day FROM ratings WHERE {IS_VALID_RATING} AND genres IS NOT NULL)"

HOLDOUT_CTE = f"""
holdout AS (SELECT *, {UTC_DAY} AS day FROM holdout_ratings WHERE {IS_VALID_RATING} AND genres IS NOT NULL)"""

FEED_CTE = f"""
feed AS (
  SELECT DISTINCT *, {UTC_DAY} AS day, make_timestamp(epoch_us(received_at))::DATE AS received_day
  FROM rating_feed WHERE {IS_VALID_RATING})"""

PREPARED_CTE = f"""{DEV_CTE},
recent AS (SELECT * FROM dev WHERE ts >= 915148800),
frequent AS (
  SELECT genres FROM recent GROUP BY genres
  HAVING count(*) > 100000 OR count(*) * 100 > (SELECT count(*) FROM recent)),
prepared AS (SELECT * FROM recent WHERE genres IN (SELECT genres FROM frequent))"""

PREPARED_HOLDOUT_CTE = f"""{HOLDOUT_CTE},
prepared_holdout AS (
  SELECT * FROM holdout WHERE ts >= 915148800 AND genres IN (SELECT genres FROM frequent))"""

STRATIFIED_CTE = f"""{PREPARED_CTE},
breaks AS (
  SELECT DISTINCT cut
  FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cut FROM prepared)
  WHERE cut > (SELECT min(rating) FROM prepared)),
stratified AS (
  SELECT *, count(*) OVER (PARTITION BY stratum) AS stratum_size,
         row_number() OVER (PARTITION BY stratum ORDER BY md5('123:' || row_id), row_id) AS draw
  FROM (SELECT *, (SELECT count(*) FROM breaks WHERE cut < rating)::INT AS stratum FROM prepared))"""

SPLIT_CTE = f"""{STRATIFIED_CTE},
train AS (SELECT * FROM stratified WHERE draw > ceil(stratum_size / 5)),
sides AS (
  SELECT *, CASE WHEN draw > ceil(stratum_size / 5) THEN 'train'
                 WHEN user_id IN (SELECT user_id FROM train)
                  AND item_id IN (SELECT item_id FROM train) THEN 'test'
                 ELSE 'dropped' END AS side
  FROM stratified),
test AS (SELECT * FROM sides WHERE side = 'test')"""


def build_bias_model_ctes(
    train_table: str,
    score_table: str,
    name: str = "model",
    variants: str = "SELECT 0 AS v",
    terms: Sequence[str] = tuple(_TERM_KEYS),
    effect: str = "total / (n + 5)",
    fits: str = "true",
    scores: str = "true",
    keeps_label: str = "true",
) -> str:
    """Build the CTEs ``<name>_mean``, ``<name>_<term>`` and ``<name>_scored`` for each model variant ``v``.

    Args:
        train_table: The table to fit on.
        score_table: The table to score.
        name: The prefix of the CTE names.
        variants: A query returning one row per variant.
        terms: The bias terms in fitting order.
        effect: SQL expression computing an effect from ``term``, ``v``, residual ``total`` and row count ``n``.
        fits: Predicate selecting the training rows of variant ``v``.
        scores: Predicate selecting the rows to score with variant ``v``.
        keeps_label: Predicate on the standard error ``genres_se`` that decides whether a label's effect is applied.
    """
    ctes = [
        f"{name}_variants AS ({variants})",
        f"{name}_rows AS (SELECT * FROM {train_table} JOIN {name}_variants ON {fits})",
        f"{name}_mean AS (SELECT v, avg(rating) AS mu, count(*) AS n_train FROM {name}_rows GROUP BY v)",
    ]
    joins = f"LEFT JOIN {name}_mean USING (v)"
    prediction = "mu"
    for term in terms:
        key = _TERM_KEYS[term]
        ctes.append(f"""{name}_{term} AS (
  SELECT v, {key}, n AS {term}_n, se AS {term}_se, {effect} AS {term}_effect
  FROM (SELECT v, {key}, '{term}' AS term, count(*) AS n, sum(rating - ({prediction})) AS total,
               stddev_samp(rating) / sqrt(count(*)) AS se
        FROM {name}_rows {joins} GROUP BY v, {key}))""")
        joins += f" LEFT JOIN {name}_{term} USING (v, {key})"
        effect_predicate = keeps_label if term == "genres" else "true"
        prediction += (
            f" + coalesce(CASE WHEN {effect_predicate} THEN {term}_effect END, 0)"
        )
    ctes.append(f"""{name}_scored AS (
  SELECT *, {prediction} AS prediction
  FROM (SELECT * FROM {score_table} JOIN {name}_variants ON {scores}) {joins})""")
    return ",\n".join(ctes)


def build_error_curve_cte(name: str = "model") -> str:
    """Build the CTE ``<name>_curve`` with each variant's scored row count ``n``, ``rmse`` and ``is_best``."""
    return f"""{name}_curve AS (
  SELECT v, n, rmse,
         row_number() OVER (ORDER BY rmse <= lowest + 1e-9 DESC NULLS LAST, v) = 1 AS is_best
  FROM (SELECT v, count(rating) AS n, {RMSE} AS rmse, min({RMSE}) OVER () AS lowest
        FROM {name}_variants LEFT JOIN {name}_scored USING (v) GROUP BY v))"""


def steps(count: int) -> str:
    """Return a query that generates the variant indices 0 to ``count - 1``."""
    return f"SELECT range::INT AS v FROM range({count})"


_SE_THRESHOLD_MODEL_CTE = build_bias_model_ctes(
    "train",
    "test",
    "gate",
    steps(11),
    effect="total / n",
    keeps_label="round(genres_se, 9) <= v / 10",
)

TUNED_SE_CTE = f"""{SPLIT_CTE}, {_SE_THRESHOLD_MODEL_CTE}, {build_error_curve_cte("gate")},
tuned AS (SELECT v / 10 AS max_se FROM gate_curve WHERE is_best)"""

WITHIN_TUNED_SE = "round(genres_se, 9) <= (SELECT max_se FROM tuned)"
IS_COLD_START = "(item_effect IS NULL OR user_effect IS NULL)"
