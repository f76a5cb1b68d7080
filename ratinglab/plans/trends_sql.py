"""Plain SQL definitions of the trend jobs."""

from ratinglab.plans.common_sql import (
    BRIDGE,
    MODEL,
    TRAIN,
    WEEK,
    local_linear_trend_sql,
)

# The quadratic fit uses a polynomial basis (1, p1, p2) that is orthogonal with respect to the weights.
RATING_TREND = f"""WITH {MODEL},
pairs AS (
    SELECT a.week, (b.week - a.week) / 604800 AS dx, b.mean_rating AS y FROM weekly a JOIN weekly b USING (series)),
widths AS (SELECT week, list_sort(list(abs(dx)))[greatest(count(*) * 3 // 4, 1)] AS h FROM pairs GROUP BY week),
weighted AS (SELECT *, pow(1 - pow(abs(dx) / h, 3), 3) AS w FROM pairs JOIN widths USING (week) WHERE abs(dx) < h),
linear AS (
    SELECT *, dx - sum(w * dx) OVER near / sum(w) OVER near AS p1 FROM weighted WINDOW near AS (PARTITION BY week)),
quadratic AS (
    SELECT *, p1 * p1 - p1 * sum(w * p1 * p1 * p1) OVER near / sum(w * p1 * p1) OVER near
              - sum(w * p1 * p1) OVER near / sum(w) OVER near AS p2
    FROM linear WINDOW near AS (PARTITION BY week)),
fits AS (
    SELECT week, sum(w * y) / sum(w) + sum(p1) FILTER (dx = 0) * sum(w * p1 * y) / sum(w * p1 * p1)
                 + sum(p2) FILTER (dx = 0) * sum(w * p2 * y) / sum(w * p2 * p2) AS fit
    FROM quadratic GROUP BY week HAVING count(*) > 2)
SELECT week, n, mean_rating, mean_rating - (SELECT mu FROM mean) AS raw_effect, trend,
       coalesce(fit, mean_rating) AS smooth
FROM trended LEFT JOIN fits USING (week)"""

GENRE_TREND_SMOOTHING = f"""WITH {TRAIN}, {BRIDGE},
weekly AS (
    SELECT genre AS series, week, count(*) AS n, avg(rating) AS mean_rating
    FROM train JOIN bridge USING (movie_id) GROUP BY genre, week),
{local_linear_trend_sql("trended", "weekly")}
SELECT series AS genre, week, n, mean_rating, trend FROM trended"""

TIME_EFFECT_GAP_FILL = f"""WITH {MODEL},
wanted AS (
    SELECT DISTINCT {WEEK} AS week
    FROM (SELECT ts FROM holdout_ratings UNION ALL SELECT ts FROM score_requests) WHERE ts IS NOT NULL)
SELECT w.week,
       CASE WHEN a.week < b.week THEN a.effect + (b.effect - a.effect) * (w.week - a.week) / (b.week - a.week)
            ELSE coalesce(a.effect, b.effect, 0) END AS time_effect,
       CASE WHEN a.week = b.week THEN 'fitted' WHEN a.week < b.week THEN 'interpolated' ELSE 'carried' END AS source
FROM wanted w ASOF LEFT JOIN time_effects a ON w.week >= a.week ASOF LEFT JOIN time_effects b ON w.week <= b.week"""
