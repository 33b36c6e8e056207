"""A small dataset of edge cases. All rows, including the malformed lines, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmine.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

USERS = [-9, -1, 0, 2**31 + 4, 2**62, *range(1, 66)]
MOVIES = [-3, 2**40, 2**61, *range(1, 25)]
RATING_VALUES = [0.5, 1.0, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0] * 4 + [
    -1.0,
    0.0,
    3.25,
    7.0,
]
INVALID_RATINGS = [None, math.nan, math.inf, -math.inf]
TAGS = [
    *["fun", "Fun", " fun ", "FUN\t", "so  \r\n fun", "so fun", "", " ", "null", None],
    *[
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash",
        'end\\"',
        "\\",
        "#top",
        "line\nbreak",
        "cr\r",
    ],
    *[
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "Кино",
        "\N{POPCORN}",
        "Ａ",
        "x," * 3000,
    ],
]
RATING_LINES = [
    *[
        "userId,movieId,rating,timestamp",
        "userId,movieId,rating,timestamp\r",
        " userId ,7,3.0",
    ],
    *[
        "userId",
        "",
        " ",
        "1",
        "1,2",
        "1,2,",
        ",2,3",
        "1,,3",
        "1;2;3",
        "guest,2,3.0",
        "1,m2,3",
    ],
    *[
        "001,002,03.50",
        " 1 ,\t2\t, 4.5 ,x,y",
        "1,2,3\r",
        "1,2,3\r\r",
        "1,2,3\n",
        "1,2,-1",
    ],
    *[
        "1,2,10",
        "1,2,NaN",
        "1,2,3.",
        "1,2,.5",
        "1,2,1e1",
        "1,2,+3",
        '1,2,"3"',
        "-1,2,3",
        "1,2.0,3",
    ],
    *["1,\N{ARABIC-INDIC DIGIT TWO},3", "1,\N{NO-BREAK SPACE}2,3"],
    *[f"1,{'9' * 18},3", f"1,{'9' * 19},3", f"1,3,{'9' * 19}"],
]
TAG_LINES = [
    *[
        "userId,movieId,tag,timestamp",
        "userId,2,late header",
        " userId,2,padded",
        "",
        "1,2",
    ],
    *["1,2,", "1,2,,5", "1,x,fun", ",2,fun", "1, 02\t,fun\r", "1,2, fun ,5", "1,99,x"],
    *[
        '1,2,"a, b",5',
        '1,2,"a, b"',
        '1,2,"say ""hi""",5',
        '1,2,""',
        '1,2,""""',
        '1,2,a"b',
    ],
    *[
        '1,2,"""',
        '1,2,"',
        '1,2,"open,5',
        '1,2,"a"b,5',
        '1,2,"a" ,5',
        '1,2, "a,b"',
        '1,2,"a"",5',
    ],
    *["1,3,café \N{POPCORN},5", '1,3,"' + 'long ""text"", ' * 5000 + '",5'],
]


def write(data_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet; tables missing from `rows` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_table(name, rows.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def to_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows with extreme IDs, non-finite ratings, nulls, duplicates and tied timestamps."""
    rng = random.Random(seed)
    ratings = _generate_ratings(rng)
    rated_pairs = [row[:2] for row in rng.sample(ratings, 90)]
    lines = [
        f"{user},{movie},{rating},1"
        for user, movie, rating, _ in rng.sample(ratings, 99)
    ]
    tags = [
        (
            rng.choice([None, *USERS[:4]]),
            movie,
            rng.choice(TAGS),
            _generate_timestamp(rng),
        )
        for movie in rng.choices([*MOVIES[:12], 100, 101, 500, 999], k=200)
    ]
    tags += [
        (1, 998, None, None),
        (1, 997, "unique", datetime(1969, 12, 31, 23, 59, 59, 5, UTC)),
    ]
    return {
        "ratings": ratings,
        "test_pairs": rated_pairs
        + rated_pairs[:5]
        + [(999, 1), (1, 999), (999, 999), (64, 24), (3, 500)],
        "movie_tags": tags + tags[:9],
        "club_ratings": _generate_club_ratings(rng),
        "rating_feed": _generate_feed_events(rng),
        "cinema_ratings": _generate_club_ratings(random.Random(2)),
        "rating_lines": _number_lines(RATING_LINES + lines + lines[:4]),
        "tag_lines": _number_lines(TAG_LINES + TAG_LINES[-8:]),
        "pair_lines": _number_lines(
            ["userId,movieId", "5,5\r", "5,5", *RATING_LINES[2:], *lines[:9]]
        ),
    }


def _generate_timestamp(rng: random.Random, optional: bool = True) -> datetime | None:
    if optional and rng.random() < 0.1:
        return None
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(
        days=rng.choice([0, 0.99, 1, 4, 7.9, 8])
    )


def _generate_rating_value(rng: random.Random) -> float | None:
    return rng.choice(RATING_VALUES + INVALID_RATINGS)


def _generate_ratings_for_pairs(
    rng: random.Random, pairs: list[tuple[int, int]]
) -> list[tuple]:
    duplicate_pairs = rng.choices(pairs, k=len(pairs) // 5)
    rows = [
        (*pair, _generate_rating_value(rng), _generate_timestamp(rng))
        for pair in pairs + duplicate_pairs
    ]
    return rows + rows[::20]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    pairs = [
        (user, movie)
        for user in USERS
        for rank, movie in enumerate(MOVIES)
        if rng.random() < (0.82 if rank < 5 else 0.15)
    ]
    pairs += [(user, movie) for user in (1, 2) for movie in range(100, 104)]
    pairs += [(3, 500), (3, 501), (4, 501)]
    null_ratings = [
        (user, movie, None, None) for user in (64, 65) for movie in range(1000, 1200)
    ]
    return _generate_ratings_for_pairs(rng, pairs) + null_ratings


def _generate_club_ratings(rng: random.Random) -> list[tuple]:
    pairs = [(user, 1) for user in USERS if rng.random() < 0.7]
    for index, user in enumerate(USERS):
        first_movie = 10 + 4 * (index // 6) + 20 * (index // 30)
        pairs += [
            (user, movie)
            for movie in range(first_movie, first_movie + 7)
            if rng.random() < 0.62
        ]
    return _generate_ratings_for_pairs(rng, pairs)


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    events = [
        (
            event_id,
            rng.choice([*USERS[:9], 900, 901]),
            rng.choice([*MOVIES[:9], 100, 500, 777]),
            _generate_rating_value(rng),
            _generate_timestamp(rng, optional=False),
            _generate_timestamp(rng, optional=False),
        )
        for event_id in range(-5, 220)
    ]
    return events + events[::10]


def _number_lines(lines: list[str]) -> list[tuple]:
    return [
        (10 + i, f"part_{i % 2}.csv", i // 2 + 1, line) for i, line in enumerate(lines)
    ]
