"""Plain SQL definitions of the ingest jobs."""

from ratinglab.plans.common_sql import EVENTS, TRAIN

CLASSIFIED_RATING_LINES = r"""classified AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
                  AND regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[4], '[0-9]{1,18}'))
            THEN 'bad_number'
        WHEN TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5 THEN 'ok'
        ELSE 'off_scale' END AS status
    FROM (SELECT *, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f FROM rating_lines))"""

PARSED_MOVIE_LINES = """parsed AS (
    SELECT line_id, TRY_CAST(trim(f[1], ' ') AS BIGINT) AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines)
    WHERE regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}'))"""

READ_RATING_LINES = f"""WITH {CLASSIFIED_RATING_LINES}
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
       CAST(f[4] AS BIGINT) AS ts
FROM classified WHERE status = 'ok'"""

RATING_LINE_AUDIT = f"""WITH {CLASSIFIED_RATING_LINES}
SELECT file_name, status, count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share,
       min(line_id) AS first_line_id
FROM classified GROUP BY file_name, status"""

READ_MOVIE_LINES = f"WITH {PARSED_MOVIE_LINES} SELECT * FROM parsed"

SNAPSHOT_ROUND_TRIP = """
SELECT r.*, make_timestamp(CASE WHEN ts BETWEEN 0 AND 253402300799 THEN ts END * 1000000) AS rated_at, title, genres
FROM (SELECT 'train' AS split, * FROM ratings UNION ALL SELECT 'holdout', * FROM holdout_ratings) r
LEFT JOIN movies USING (movie_id)"""

UPSERT_RATING_FEED = f"""WITH {TRAIN}, {EVENTS},
at_start AS (
    SELECT * FROM train QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
at_end AS (
    SELECT * FROM (SELECT user_id, movie_id, rating, ts FROM train
                   UNION ALL SELECT user_id, movie_id, rating, ts FROM feed_events)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
SELECT e.*, CASE WHEN s.ts IS NULL THEN 'inserted' WHEN s.ts = e.ts AND s.rating = e.rating THEN 'unchanged'
                 ELSE 'updated' END AS outcome
FROM at_end e LEFT JOIN at_start s USING (user_id, movie_id)"""

MERGE_CATALOGUE_LINES = f"""WITH {PARSED_MOVIE_LINES},
merged AS (
    SELECT movie_id, title, genres FROM (SELECT * FROM parsed UNION ALL BY NAME SELECT * FROM movies)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC NULLS LAST) = 1)
SELECT n.*, CASE WHEN o.movie_id IS NULL THEN 'inserted'
                 WHEN n.title IS DISTINCT FROM o.title OR n.genres IS DISTINCT FROM o.genres THEN 'updated'
                 ELSE 'unchanged' END AS outcome
FROM merged n LEFT JOIN movies o ON n.movie_id = o.movie_id"""

LOOKUP_CURRENT_RATINGS = f"""WITH {TRAIN},
stored AS (
    SELECT * FROM train QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1)
SELECT request_id, user_id, movie_id, rating, stored.ts AS rated_ts
FROM score_requests LEFT JOIN stored USING (user_id, movie_id)"""
