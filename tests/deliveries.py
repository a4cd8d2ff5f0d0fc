"""A synthetic nightly delivery of all six feeds, small enough to verify by hand."""

import json
from datetime import date
from pathlib import Path

FIRST_NIGHT, SECOND_NIGHT, THIRD_NIGHT = (date(2022, 1, day) for day in (6, 7, 8))

USERS = """first_name,last_name,email
Ada,O'Neil,a@example.com
Ben,Ito,b@example.com
Cy,Ng,c@example.com
Di,Roy,d@example.com
"""

MOVIES = """title,duration_mins,original_language,size_mb
Alpha,120,English,900
"Beta, Two",90,French,1200
Gam·ma,60,Thai,700
"""

SESSION_HEADER = "movie_title,user_email,size_mb,start_at,end_at\n"
STREAMS = f"""{SESSION_HEADER}\
Alpha,a@example.com,1024,2021-12-25T07:00:00.000+0100,2021-12-25T08:00:00.900+0100
Alpha,a@example.com,2048,2021-12-25T11:59:59.000+0100,2021-12-25T13:00:00.000+0100
Alpha,b@example.com,512,2021-12-25T06:00:00.000+0100,2021-12-25T08:00:00.000+0100
Alpha,c@example.com,512,2021-12-25T12:00:00.000+0100,2021-12-25T13:00:00.000+0100
"Beta, Two",a@example.com,1024,2021-12-26T23:00:00.000+0100,2021-12-28T00:00:00.000+0100
Gam·ma,d@example.com,8192,2021-12-31T23:59:30.000+0100,2022-01-01T00:59:29.000+0100
Orphan,b@example.com,,2021-11-30T10:00:00.000+0100,2021-11-30T11:00:00.000+0100
"Beta, Two",c@example.com,1024,2021-12-01 00:00:00,2021-12-01 00:10:00
"""


def make_book(name, pages=100, writer="W1"):
    return {"name": name, "pages": pages, "author": writer, "publisher": "P1"}


def make_author(name, *nationalities):
    return {
        "metadata": {"name": name},
        "nationalities": [{"label": label} for label in nationalities],
    }


def make_review(text, books, movies):
    return {
        "content": {"text": text},
        "rating": {"rate": 5, "label": "FIVE"},
        "books": [
            {"id": "b", "metadata": {"title": title, "pages": "100"}} for title in books
        ],
        "movies": [{"id": 1, "title": title} for title in movies],
    }


BOOKS = [
    make_book("Book One"),
    make_book("Book Two"),
    make_book("Book Three", writer="W2"),
]
AUTHORS = [
    make_author("W1", "Singaporeans", None, "", "None"),
    make_author("W2", "Danes"),
    make_author(None, "Singaporeans"),
]
REVIEWS = [
    make_review("two books", ["BOOK ONE", "BOOK TWO"], ["ALPHA"]),
    make_review("mixed case never joins", ["BOOK THREE"], ["BETA, TWO", "Gam·ma"]),
    make_review("no book, sent twice", [], ["GAM·MA"]),
    make_review("no book, sent twice", [], ["GAM·MA"]),
]
ALL_FEEDS = {
    "users": USERS,
    "movies": MOVIES,
    "streams": STREAMS,
    "authors": AUTHORS,
    "books": BOOKS,
    "reviews": REVIEWS,
}
EXPECTED_ROW_COUNTS = {
    "users": 4,
    "movies": 3,
    "streams": 8,
    "authors": 2,
    "nationalities": 3,
    "books": 3,
    "reviews": 4,
    "reviews_books": 3,
    "reviews_movies": 5,
}


def write_landing_files(
    landing_dir: str | Path, delivery_date: date, **feeds: str | list
) -> None:
    """Write one landing file per feed. Strings are written verbatim and lists as JSON."""
    for feed, content in feeds.items():
        partition_dir = Path(landing_dir, feed, f"delivery={delivery_date}")
        partition_dir.mkdir(parents=True, exist_ok=True)
        text = content if isinstance(content, str) else json.dumps(content)
        (partition_dir / feed).write_text(text, encoding="utf-8")
