"""Reference SQL for the clustering jobs that have a unique solution."""

from ratinglab.plans.modelling_sql import TRAIN_RESIDUALS

CLOSE_USER_GROUPS = f"""
WITH RECURSIVE pair_means AS MATERIALIZED (
    SELECT user_id, movie_id, round(avg(residual), 6) AS value FROM ({TRAIN_RESIDUALS}) GROUP BY ALL),
user_rows AS (
    SELECT user_id, sum(value * value) AS energy,
           list((movie_id, value) ORDER BY movie_id) FILTER (WHERE value <> 0) AS entries
    FROM pair_means GROUP BY user_id),
members AS MATERIALIZED (
    SELECT user_id, energy, min(user_id) OVER same AS class_id, count(*) OVER same AS class_size
    FROM user_rows WINDOW same AS (PARTITION BY entries)),
classes AS (SELECT user_id, energy FROM members WHERE user_id = class_id),
products AS (
    SELECT a.user_id AS here, b.user_id AS there, sum(a.value * b.value) AS product
    FROM pair_means a JOIN pair_means b USING (movie_id)
    WHERE a.value <> 0 AND b.value <> 0 GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.user_id AS here, b.user_id AS there
    FROM classes a CROSS JOIN classes b LEFT JOIN products p ON p.here = a.user_id AND p.there = b.user_id
    WHERE round(sqrt(greatest(a.energy + b.energy - 2 * coalesce(product, 0), 0)), 4) <= 0.5),
reachable (class_id, other) AS (
    SELECT user_id, user_id FROM classes
    UNION
    SELECT class_id, there FROM reachable JOIN links ON other = here)
SELECT user_id, class_id, class_size, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM members JOIN (SELECT class_id, min(other) AS group_id FROM reachable GROUP BY class_id) USING (class_id)"""
