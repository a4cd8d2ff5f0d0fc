"""Small staging tables of edge cases. All names, addresses and malformed data are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from viewlake.defaults import OUTAGE_TITLE
from viewlake.sources.tables import STAGING_TABLES

TITLES = [
    OUTAGE_TITLE,
    "Alpha",
    "ALPHA",
    "Alphb",
    'Say "Hi", Bo',
    "Gé·ø",
    "🎬x",
    "NA",
    "",
    "A\nB",
]
BOOK_NAMES = [
    "Book One",
    "BOOK ONE",
    "Book Two",
    "Alpha",
    "Bøok",
    " ",
    "Lone Book",
    "Unread",
]
EMAILS = [f"user{number}@example.com" for number in range(12)] + [
    "",
    " padded@example.com",
]
AUTHOR_NAMES = ["W1", "W2", "W3", "w1", "", "W4", "W5", "W6"]
NATIONALITY_LABELS = [
    "Singaporeans",
    "Danes",
    "singaporeans",
    " Danes",
    "None",
    "",
    None,
]
DELIVERY_DATES = [date(2022, 1, day) for day in (3, 4, 5, 6)]

# Timestamps at reporting period boundaries, plus one in Berlin's daylight saving time gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2021, 11, 24, 23, 59, 59),
    datetime(2021, 12, 1),
    datetime(2021, 12, 10, 23, 30),
    datetime(2021, 12, 25),
    datetime(2021, 12, 25, 7),
    datetime(2021, 12, 25, 12),
    datetime(2021, 12, 31, 23, 59),
    datetime(2022, 1, 1),
    datetime(2021, 3, 28, 2, 30),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2021-12-25",
    "2021-12-25T08:00",
    "2021-12-25T8:00:00 ",
    "2021-12-25T24:00:00",
    "2021-11-31T10:00:00",
    "0000-01-01T00:00:00",
]
EXTREME_TIMESTAMPS = ["0001-01-01T00:00:00", "9999-12-31T23:59:59"]


def write_tables(data_dir: Path, **rows_by_table: Iterable[tuple | dict]) -> str:
    """Write all staging tables as Parquet. Tables missing from `rows_by_table` are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table in STAGING_TABLES.items():
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows from small value pools so ties, duplicates and boundary cases are common."""
    rng = random.Random(seed)
    pick = rng.choice
    reviews = [_random_review(rng) for _ in range(30)]
    return {
        "users": [
            (email, pick(["Ada", " Bo", None]), pick(["NA", "O'Neil", " "]))
            for email in EMAILS[2:]
        ],
        "movies": [(OUTAGE_TITLE, 120, "Danish", 900), ("Unwatched", 90, "Thai", 1)]
        + [
            (
                title,
                pick([60, 60, 120, 0, None]),
                pick(["Danish", "Thai", "", None]),
                pick([700, None]),
            )
            for title in TITLES[1:]
        ],
        "streams": _add_duplicates(rng, [_random_session(rng) for _ in range(500)]),
        "books": [_random_book(rng, name) for name in BOOK_NAMES],
        "authors": [
            _random_author(rng, name) for name in [*AUTHOR_NAMES[:6], "W3", None, None]
        ],
        "reviews": reviews + reviews[:4],
        "book_snapshots": [
            _random_book(rng, name) | {"delivery": delivery_date}
            for delivery_date in DELIVERY_DATES
            for name in [*rng.sample([*BOOK_NAMES, "New"], 7), pick(BOOK_NAMES), None]
        ],
        "author_snapshots": [
            _random_author(rng, name) | {"delivery": delivery_date}
            for delivery_date in DELIVERY_DATES
            for name in [*rng.sample(AUTHOR_NAMES, 6), pick(AUTHOR_NAMES), None, None]
        ],
        "review_snapshots": [
            pick(reviews) | {"delivery": delivery_date}
            for delivery_date in DELIVERY_DATES[:3]
            for _ in range(25)
        ],
        "outages": [_random_outage(rng, outage_id) for outage_id in range(60)],
        "landing_lines": _make_landing_lines(),
    }


def make_file_line_rows(
    feed: str, delivery_date: date, file_name: str, text: str
) -> list[tuple]:
    """Split a file's text into `landing_lines` rows."""
    return [
        (feed, delivery_date, file_name, line_no, line)
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
        seconds=rng.choice([0, 0, -1, 1, 1800, 3600, -3600, 5401])
    )


def _random_session(rng: random.Random) -> tuple:
    def format_raw_timestamp(timestamp: datetime) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS)
        return timestamp.isoformat(rng.choice("T ·")) + rng.choice(
            ["", ".900+0100", "Z"]
        )

    start = _random_timestamp(rng)
    end = start + timedelta(
        seconds=rng.choice([0, -600, 1, 900, 1800, 3599, 3600, 3601, 200_000])
    )
    return (
        rng.choice([OUTAGE_TITLE] * 6 + TITLES + ["alpha", " Alpha", None]),
        rng.choice([EMAILS[3]] * 6 + EMAILS + [None]),
        rng.choice(
            [None, float("nan"), 0.0, -5.0, 512.0, 512.25, rng.uniform(1, 4000)]
        ),
        format_raw_timestamp(start),
        format_raw_timestamp(end),
        rng.choice(
            [
                date(2021, 12, 2),
                date(2021, 12, 26),
                date(2021, 12, 27),
                *DELIVERY_DATES[:2],
            ]
        ),
    )


def _add_duplicates(rng: random.Random, sessions: list[tuple]) -> list[tuple]:
    redelivered = [
        (*session[:5], DELIVERY_DATES[2]) for session in rng.sample(sessions, 20)
    ]
    return (
        sessions
        + sessions[:20]
        + redelivered
        + [(None,) * 5 + (DELIVERY_DATES[0],)] * 2
    )


def _random_book(rng: random.Random, name: str | None) -> dict:
    return {
        "name": name,
        "pages": rng.choice([100, 100, None]),
        "author": rng.choice(["W1", "W1", "W1", "W2", "W3", "Nobody", None]),
        "publisher": rng.choice(["P1", "P1", "P1", "P1", None]),
    }


def _random_nullable_list(rng: random.Random, items: list) -> list | None:
    """Return a random list that may be null, be empty, or contain duplicate or null elements."""
    size = rng.choice([None, 0, 1, 1, 2, 4])
    return None if size is None else rng.choices([*items, None], k=size)


def _random_author(rng: random.Random, name: str | None) -> dict:
    metadata = {
        "name": name,
        "birth_date": rng.choice(["1950-01-01", None]),
        "died_at": None,
    }
    labels = [{"id": "1", "label": label, "slug": None} for label in NATIONALITY_LABELS]
    return {
        "metadata": metadata if name is not None or rng.random() < 0.5 else None,
        "nationalities": (
            rng.sample(labels, len(labels))
            if name == "W1"
            else _random_nullable_list(rng, labels)
        ),
    }


def _random_review(rng: random.Random) -> dict:
    near_matches = [
        "Alpha",
        " ALPHA ",
        "ALPHC",
        "ALPH",
        "LAPHA",
        "GÉ·",
        "🎬",
        " ",
        None,
    ]
    movies = [
        {"id": 1, "title": title}
        for title in [t.upper() for t in TITLES] * 2 + near_matches
    ]
    book_titles = [name.upper() for name in BOOK_NAMES[:-1]] + ["Book Two", None]
    books = [
        {"id": "b", "metadata": {"title": title, "pages": "1"}} for title in book_titles
    ]
    return {
        "content": rng.choice(
            [None, {"text": None}, {"text": ""}, {"text": 'Fine\n"film" 🎬'}]
        ),
        "rating": rng.choice(
            [None, *({"rate": rate, "label": "X"} for rate in (0, 1, 4, 5, 10))]
        ),
        "books": _random_nullable_list(rng, [*books, {"id": "b", "metadata": None}]),
        "movies": _random_nullable_list(rng, movies + movies[:1] * 6),
        "updated": None,
        "created": rng.choice(["2021-03-01", "2021-11-01", None]),
    }


def _random_outage(rng: random.Random, outage_id: int) -> tuple:
    began_at = _random_timestamp(rng)
    ended_at = began_at + timedelta(
        seconds=rng.choice([0, -60, 1, 3600, 18_000, 900_000])
    )
    title = rng.choice([OUTAGE_TITLE, OUTAGE_TITLE, "Alpha", "Unknown", None])
    return (
        outage_id,
        title,
        rng.choice([began_at] * 9 + [None]),
        rng.choice([ended_at] * 4 + [None]),
    )


def _make_landing_lines() -> list[tuple]:
    header = "movie_title,user_email,size_mb,start_at,end_at"
    records = [
        '"Say ""Hi"", Bo",,1.5e2,"", NA ',
        "Alpha,a,-3,b,c",
        "",
        ",,,,",
        header,
        "Alpha,a,NaN,b,c",
        "Alpha,a, 1,b,c",
        "Alpha,a,1,b",
        "Alpha,a,1,b,c,d",
        'Al"pha,a,1,b,c',
        '"Alpha,a,1,b,c',
        " ",
    ]
    review = {"books": [None, {"id": 1}], "movies": [{"id": 1}], "rating": {"rate": 5}}
    files = [
        ("streams", "plain.csv", "\n".join([header, *records])),
        (
            "streams",
            "turned.csv",
            'end_at,"size_mb",start_at,user_email,movie_title\ne,7,s,u,t',
        ),
        ("streams", "short.csv", "movie_title,size_mb\nAlpha,12"),
        ("streams", "broken.csv", '"movie_title\nAlpha'),
        ("movies", "bare.csv", "title,duration_mins"),
        ("movies", "wide.csv", "size_mb,rank\n1234567890123456789,+1\n,-2"),
        ("books", "fine.json", '[\n {"name": "A", "pages": 1, "extra": [1]},\n {}\n]'),
        ("books", "none.json", "[]"),
        ("books", "words.json", '[{"name": "A", "pages": "many"}]'),
        ("authors", "cut.json", '[\n{"metadata": {"name": "W1"}},\n{"metadata": {"na'),
        (
            "authors",
            "fine.json",
            '[{"nationalities": [{}, null]}, {"nationalities": null}]',
        ),
        ("reviews", "fine.json", json.dumps([review, {}, review], indent=2)),
    ]
    return [
        row
        for feed, name, text in files
        for row in make_file_line_rows(feed, DELIVERY_DATES[0], name, text)
    ]
