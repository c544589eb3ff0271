"""DuckDB reference queries for :mod:`starcast.plans.recommend`."""

from starcast.plans.shared_sql import DEV_CTE, HOLDOUT_CTE, build_bias_model_ctes

_MODEL = (
    f"WITH {DEV_CTE}, {build_bias_model_ctes('dev', 'dev', terms=['item', 'user'])}"
)

BEST_PER_LABEL = f"""{_MODEL}
SELECT genres,
       row_number() OVER (PARTITION BY genres ORDER BY round(score, 9) DESC, item_id)::INT AS place,
       item_id, title, item_n AS n, score
FROM (SELECT *, mu + item_effect AS score FROM model_item JOIN model_mean USING (v))
JOIN movies USING (item_id)
WHERE genres IS NOT NULL QUALIFY place <= 10"""

UNSEEN_RECOMMENDATIONS = f"""{_MODEL}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(item_effect, 9) DESC, item_id)::INT
         AS place,
       item_id, mu + item_effect + user_effect AS prediction
FROM model_user JOIN model_item USING (v) JOIN model_mean USING (v)
ANTI JOIN dev USING (user_id, item_id)
QUALIFY place <= 10"""

HIT_RATES = f"""{_MODEL}, {HOLDOUT_CTE},
strategies AS (SELECT unnest(['popularity', 'effect']) AS strategy),
liked AS (
  SELECT DISTINCT user_id, item_id, true AS is_hit
  FROM holdout ANTI JOIN dev USING (user_id, item_id) WHERE rating >= 4),
assessed AS (SELECT strategy, user_id, count(*) AS n_liked FROM liked, strategies GROUP BY ALL),
lists AS (
  SELECT strategy, user_id, item_id
  FROM (SELECT * FROM assessed, model_item) ANTI JOIN dev USING (user_id, item_id)
  QUALIFY row_number() OVER (
    PARTITION BY strategy, user_id
    ORDER BY if(strategy = 'effect', round(item_effect, 9), item_n) DESC, item_id) <= 10),
hits AS (
  SELECT strategy, user_id, n_liked, count(is_hit) AS n
  FROM assessed LEFT JOIN lists USING (strategy, user_id) LEFT JOIN liked USING (user_id, item_id)
  GROUP BY ALL)
SELECT strategy, count(user_id) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_hits,
       avg((n > 0)::INT) AS hit_rate, avg(n / n_liked) AS mean_recall
FROM strategies LEFT JOIN hits USING (strategy) GROUP BY strategy"""

CORRELATED_PAIRS = f"""{_MODEL},
cells AS (SELECT user_id, item_id, avg(rating - prediction) AS x FROM model_scored GROUP BY ALL),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
         if(least(sum(a.x * a.x), sum(b.x * b.x)) < 1e-12, 0,
            sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x))) AS similarity
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id != b.item_id
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, other_item_id)::INT
         AS place,
       other_item_id, n_common, similarity
FROM pairs QUALIFY place <= 10"""
