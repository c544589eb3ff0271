"""DuckDB reference queries for :mod:`starcast.plans.explore`."""

from starcast.plans.shared_sql import DEV_CTE, PREPARED_CTE

_COUNT_AND_MEAN = "count(*) AS n, avg(rating) AS mean_rating"

MOVIE_MEANS = f"WITH {DEV_CTE} SELECT item_id, {_COUNT_AND_MEAN} FROM dev GROUP BY 1"

USER_MEANS = f"WITH {DEV_CTE} SELECT user_id, {_COUNT_AND_MEAN} FROM dev GROUP BY 1"

MONTHLY_MEANS = f"""
WITH {DEV_CTE}
SELECT date_trunc('month', day)::DATE AS month_start, {_COUNT_AND_MEAN} FROM dev GROUP BY 1"""

_HISTOGRAM = """
WITH means AS ({means}),
binned AS (
  SELECT *, CASE WHEN w = 0 THEN 0 ELSE ceil(x / w - 0.5 - 1e-9) END::BIGINT AS bin
  FROM (SELECT mean_rating AS x, (max(x) OVER () - min(x) OVER ()) / ({bins} - 1) AS w FROM means)),
bins AS (SELECT unnest(generate_series(min(bin), max(bin))) AS b, min(w) AS w, min(x) AS x FROM binned)
SELECT b AS bin, if(w = 0, x, (b - 0.5) * w) AS lower_edge, if(w = 0, x, (b + 0.5) * w) AS upper_edge,
       (SELECT count(*) FROM binned WHERE binned.bin = b) AS n
FROM bins"""

MOVIE_HISTOGRAM = _HISTOGRAM.format(means=MOVIE_MEANS, bins=10)

USER_HISTOGRAM = _HISTOGRAM.format(means=USER_MEANS, bins=20)

SMOOTHED_TREND = f"""
WITH months AS ({MONTHLY_MEANS}),
pairs AS (
  SELECT a.month_start, b.month_start - a.month_start AS gap, b.mean_rating AS y
  FROM months a, months b),
reach AS (
  SELECT month_start, list_sort(list(abs(gap)))[floor(0.75 * count(*))::INT] AS h FROM pairs GROUP BY 1),
sums AS (
  SELECT month_start, sum(w) AS s0, sum(w * u) AS s1, sum(w * u ** 2) AS s2, sum(w * u ** 3) AS s3,
         sum(w * u ** 4) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2
  FROM (SELECT *, gap / h AS u, (1 - abs(u) ** 3) ** 3 AS w
        FROM pairs JOIN reach USING (month_start) WHERE abs(gap) < h)
  GROUP BY 1 HAVING count(*) >= 3)
SELECT month_start, mean_rating,
       (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2))
       / (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) AS smoothed
FROM months LEFT JOIN sums USING (month_start)"""

LABEL_COUNT = """
SELECT count(*) AS n_rows, count(DISTINCT genres) + (count(*) > count(genres))::INT AS n_labels,
       count(*) > count(genres) AS has_null
FROM ratings WHERE ts >= 915148800"""

LABEL_STATISTICS = f"""
WITH {PREPARED_CTE}
SELECT genres, {_COUNT_AND_MEAN}, stddev_samp(rating) / sqrt(count(*)) AS se,
       genres IN (SELECT genres FROM frequent) AS is_frequent
FROM recent GROUP BY genres"""

LABEL_BOXPLOTS = f"""
WITH {PREPARED_CTE},
boxes AS (
  SELECT genres, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM prepared GROUP BY 1)
SELECT genres, count(*) AS n, q1, median, q3, min(rating) FILTER (is_inside) AS whisker_low,
       max(rating) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS n_outliers
FROM (SELECT *, rating BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
      FROM prepared JOIN boxes USING (genres))
GROUP BY ALL"""

SCALE_BY_YEAR = f"""
WITH {DEV_CTE}
SELECT *, n / sum(n) OVER (PARTITION BY rating_year) AS share
FROM (SELECT year(day)::INT AS rating_year, rating, count(*) AS n, count(DISTINCT user_id) AS n_users
      FROM dev GROUP BY ALL)"""

SINGLE_GENRES = f"""
WITH {PREPARED_CTE},
singles AS (
  SELECT DISTINCT row_id, item_id, rating,
         translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS genre
  FROM (SELECT *, unnest(string_split(genres, '|')) AS piece FROM recent) WHERE genre != '')
SELECT genre, is_alone, count(*) AS n, count(DISTINCT item_id) AS n_movies, avg(rating) AS mean_rating
FROM (SELECT *, count(*) OVER (PARTITION BY row_id) = 1 AS is_alone FROM singles) GROUP BY ALL"""

RELEASE_YEARS = rf"""
WITH {DEV_CTE}
SELECT coalesce(try_cast(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INT), 0) AS release_year,
       count(*) AS n, count(DISTINCT item_id) AS n_movies, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM dev)) / (count(*) + 5) AS effect
FROM dev GROUP BY 1"""

CHART_MEANS = f"""
WITH {PREPARED_CTE}
SELECT chart, label, {_COUNT_AND_MEAN}
FROM (SELECT 'movie' AS chart, item_id::VARCHAR AS label, rating FROM dev
      UNION ALL SELECT 'user', user_id::VARCHAR, rating FROM dev
      UNION ALL SELECT 'month', strftime(day, '%Y-%m'), rating FROM dev
      UNION ALL SELECT 'genres', genres, rating FROM recent
      UNION ALL SELECT 'frequent_genres', genres, rating FROM prepared)
GROUP BY ALL"""
