"""Declared schemas of the input tables. ``ts`` is always seconds since 1970-01-01 00:00 UTC."""

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres string"
RATING_FEED = f"event_id bigint, {RATINGS}, received_at timestamp"
SCORE_REQUESTS = "request_id bigint, user_id bigint, movie_id bigint, ts bigint"
RATING_LINES = "line_id bigint, file_name string, line string"
MOVIE_LINES = "line_id bigint, line string"
RATING_ARCHIVES = "archive_id bigint, content binary"

SCHEMAS_BY_TABLE = {
    "ratings": RATINGS,
    "holdout_ratings": RATINGS,
    "movies": MOVIES,
    "rating_feed": RATING_FEED,
    "score_requests": SCORE_REQUESTS,
    "rating_lines": RATING_LINES,
    "movie_lines": MOVIE_LINES,
    "rating_archives": RATING_ARCHIVES,
}

PAIR_KEYS = ("user_id", "movie_id")
RATING_COLUMNS = (*PAIR_KEYS, "rating", "ts")


def column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's DDL schemas into a mapping of column name to type."""
    return dict(column.split() for column in schema.split(","))
