"""Generate a small edge-case test dataset. All ratings, titles and corrupt files are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratinglab.sources import schemas
from tests.support import SUNDAY, WEEK, create_zip_bytes

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EDGE_CASE_GENRES = [
    "Drama",
    "Comedy|Drama",
    "Thriller|Romance|Thriller",
    "Dark Comedy",
    "|drama||",
    " Drama ",
    "",
    None,
    "|",
]
_EDGE_CASE_GENRES += ["Cinéma Vérité|Comedy", "A|B|C|D|E|F|G|Drama", "Romance", "😀|～"]
_BAD_RATING_LINES = [
    "",
    "user::movie::rating::ts",
    "1::2::3",
    "1::2::3::4::5",
    "1::2::5.5::9",
    "+1::2::3::4",
]
_BAD_RATING_LINES += [
    "1::2::3,5::4",
    "1::2::3.::4",
    "١::2::3::4",
    "1234567890123456789::2::3::4",
    "1:::2::3::4",
]
_EDGE_CASE_MOVIE_LINES = [
    "",
    "movie::title::genres",
    "7",
    " 008 ::A::B::C",
    '9::"Q": Two::',
    "x9::T::G",
    "1::Again::Drama",
]


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    """Write every input table to the folder as Parquet. Omitted tables are written with no rows."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        arrow_schema = pa.schema(
            {
                column: _TYPES[dtype]
                for column, dtype in schemas.column_types(schema).items()
            }
        )
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )


def write_edge_case_tables(folder: Path) -> None:
    """Write tables with two user groups of opposite preferences, a skewed movie key, duplicates and invalid records."""
    rng = random.Random(7)
    users = [-4, 0, 2**40, *range(1, 58)]
    movies = [-2, 2**35, *range(1, 29)]

    def generate_rating(extra_ids: int = 0) -> tuple:
        user = rng.choice(users + list(range(900, 900 + extra_ids)))
        movie = (
            1
            if rng.random() < 1 / 3
            else rng.choice(movies + list(range(29, 29 + extra_ids)))
        )
        rating = (
            3 + (1 if (user + movie) % 2 else -1) + movie % 3 / 3 + rng.gauss(0, 0.5)
        )
        return (
            user,
            movie,
            min(5.0, max(0.5, round(2 * rating) / 2)),
            SUNDAY + rng.randrange((40 + extra_ids) * WEEK),
        )

    def generate_rating_lines(n: int) -> list[str]:
        return (
            ["::".join(map(str, generate_rating())) for _ in range(n)]
            + [" 01 :: 2 :: 4.50 :: 0 "] * 2
            + _BAD_RATING_LINES
        )

    edge_case_values = (None, float("nan"), float("inf"), -0.0, 0.0, -1.0, 5.5, 3.7)
    edge_case_rows = [(5, 3, value, SUNDAY) for value in edge_case_values] + [
        (6, 4, 4.0, ts) for ts in (None, 0, -WEEK, 10**12)
    ]
    ratings = (
        [generate_rating() for _ in range(1100)]
        + edge_case_rows
        + [(7, 5, 2.0, SUNDAY)] * 150
        + [(800, 99, None, None)]
    )
    first_received_at = datetime(2024, 1, 1, 11, tzinfo=UTC)
    events = [generate_rating(4) for _ in range(150)] + edge_case_rows + ratings[:20]
    feed = [
        (i, *event, first_received_at + timedelta(hours=i))
        for i, event in enumerate(events)
    ]
    requests = [
        (user, movie, ts)
        for user, movie, _, ts in (generate_rating(4) for _ in range(60))
    ]
    requests += [
        (None, 1, SUNDAY),
        (1, None, SUNDAY),
        (1, 1, None),
        (None, None, None),
        requests[0],
    ]
    catalogue_ids = [*movies[3:], 1, 29]
    catalogue = [
        (movie, f"Title {movie}" if movie % 5 else None, _EDGE_CASE_GENRES[movie % 13])
        for movie in catalogue_ids
    ]
    movies_dat = "\r\n".join(
        [f"{movie}::{title}::{genres or ''}" for movie, title, genres in catalogue]
    ).encode()
    valid_archive = create_zip_bytes(
        {
            "a/ratings.dat": "\n".join(generate_rating_lines(500)).encode(),
            "a/movies.dat": movies_dat,
        }
    )
    invalid_utf8 = "\r".join(generate_rating_lines(300)).encode() + b"\xff\n"
    edge_case_archive = create_zip_bytes(
        {
            "ratings.dat": invalid_utf8,
            "movies.dat": "\n".join(_EDGE_CASE_MOVIE_LINES).encode(),
        }
    )
    write_tables(
        folder,
        ratings=ratings,
        holdout_ratings=[generate_rating(4) for _ in range(300)]
        + edge_case_rows
        + ratings[:5] * 2,
        movies=catalogue,
        rating_feed=feed + feed[::7],
        score_requests=[(i, *request) for i, request in enumerate(requests)],
        rating_lines=[
            (i, f"file {i % 2}", line)
            for i, line in enumerate(generate_rating_lines(20))
        ],
        movie_lines=list(
            enumerate([*_EDGE_CASE_MOVIE_LINES, "3::Title 3::Dark Comedy", "1::Last::"])
        ),
        rating_archives=list(
            enumerate(
                [
                    valid_archive,
                    edge_case_archive,
                    valid_archive[:-30],
                    b"",
                    b"text",
                    create_zip_bytes({"ratings.dat.bak": b"1"}),
                ]
            )
        ),
    )
