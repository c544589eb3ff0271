"""DuckDB SQL reference query for :mod:`starcast.plans.user_tables`."""

from starcast.plans.shared_sql import SPLIT_CTE

USER_AUDIT = f"""
WITH {SPLIT_CTE},
trained AS (SELECT user_id, count(*) AS n_train, avg(rating) AS train_mean, max(ts) AS last_ts FROM train GROUP BY ALL),
tested AS (
  SELECT *, EXISTS (SELECT 1 FROM train WHERE train.user_id = test.user_id AND train.item_id = test.item_id) AS again
  FROM test)
SELECT user_id, n_train, count(rating) AS n_test, train_mean, avg(rating) AS test_mean,
       count(*) FILTER (again) AS n_repeated, count(*) FILTER (ts < last_ts) AS n_backdated
FROM trained LEFT JOIN tested USING (user_id) GROUP BY user_id, n_train, train_mean"""
