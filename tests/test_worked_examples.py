"""Tests against hand-calculated results for a small dataset with nulls, duplicates and ties."""

from datetime import date, datetime

import pytest

from tests.compare import assert_rows_equal
from tests.deliveries import make_author, make_book, make_review
from tests.sample import DELIVERY_DATES, write_tables
from viewlake.cli import BATCH_JOBS

DAY, PROMPT, LATE = (date(2021, 12, day) for day in (25, 26, 28))
N0, N1, N2 = DELIVERY_DATES[:3]


def make_timestamp(time_of_day):
    return datetime.fromisoformat(f"{DAY}T{time_of_day}")


def make_session(title, user, size, start, end, delivery=PROMPT):
    return title, user, size, f"{DAY}T{start}:00", f"{DAY}T{end}:00", delivery


def make_rated_review(rating, books, movies):
    return make_review("text", books, movies) | {"rating": {"rate": rating}}


def make_snapshot_rows(*snapshots):
    return [
        row | {"delivery": delivery_date}
        for delivery_date, rows in zip(DELIVERY_DATES, snapshots)
        for row in rows
    ]


DUPLICATE_SESSION = make_session("Alpha", "a", 1024.0, "07:00", "07:20")[:5]

TABLES = {
    "users": [("a",), ("b",)],
    "movies": [
        ("Alpha", 60, "Thai"),
        ("ALPHA", 0),
        ("Beta", 120, "Danish"),
        ("Idle", 90, "Thai"),
    ],
    "streams": [
        (*DUPLICATE_SESSION, PROMPT),
        (*DUPLICATE_SESSION, LATE),
        make_session("Alpha", "a", float("nan"), "07:20", "07:30"),
        make_session("Beta", "a", 2048.0, "07:25", "08:25"),
        make_session(" alpha", "B", None, "09:00", "08:00"),
        (None, None, 512.0, "junk", None, LATE),
    ],
    "outages": [
        (1, "Alpha", make_timestamp("07:20"), make_timestamp("07:21")),
        (2, "Alpha", make_timestamp("07:10"), None),
        (3, "Alpha", make_timestamp("07:10"), make_timestamp("07:10")),
        (4, None, make_timestamp("07:10"), None),
    ],
    "books": [
        make_book("One", 10),
        make_book("Two", 20, "Nobody"),
        make_book("Old", 1, None),
    ],
    "authors": [
        make_author("W1", "Danes", "Danes", "None"),
        make_author("W2", "Thais"),
        *[make_author("W3")] * 2,
        make_author(None, "Danes"),
    ],
    "reviews": [
        *[make_rated_review(5, ["ONE", "ONE"], ["ALPHA", "ALPHA"])] * 2,
        make_rated_review(10, ["ONE", "TWO"], ["BETA", " beta", "ALPHX"]),
        make_rated_review(2, ["one"], ["ALPHA", "ZZZ", " ", None]),
    ],
    "book_snapshots": make_snapshot_rows(
        [make_book("One", 10), make_book("Two", 20)],
        [
            make_book("One", 11),
            make_book("Two", 21),
            make_book("Two", 21),
            make_book(None),
        ],
        [make_book("One", 10), make_book("Two", None), make_book("New", 5)],
    ),
    "author_snapshots": make_snapshot_rows(
        [make_author("W1", "Danes", "Thais")],
        [make_author("W1", "Thais", "", "Danes")],
        [
            make_author("W1", "Danes", "Danes"),
            make_author("W2", "Thais", None),
            make_author("W3"),
        ],
    ),
    "review_snapshots": make_snapshot_rows(
        [make_review("kept", [], [])] * 2,
        [make_review("kept", [], []), make_review("new", [], [])],
    ),
}

EXPECTED_BY_LANGUAGE = [
    ("Thai", 3, 1, 1e3, 2.0),
    ("Danish", 1, 1, 3600.0, 2.0),
    (None, 1, 1, -3600.0, None),
]

EXPECTED_FULL_RESULTS = {
    "outage_impact": [(1, 1, 0, 1), (2, 3, 2, 1), (3, 0, 0, 0), (4, 0, 0, 0)],
    "movie_book_links": [
        ("Alpha", "One", 2, 5.0),
        ("ALPHA", "One", 2, 5.0),
        ("Beta", "One", 1, None),
        ("Beta", "Two", 1, None),
    ],
    "repair_review_titles": [
        (" beta", 1, "Beta", 0),
        ("ALPHX", 1, "ALPHA", 1),
        ("ZZZ", 1, None, None),
    ],
    "repeated_sessions": [(*DUPLICATE_SESSION, 2, 2, PROMPT, LATE)],
    "check_foreign_key": [("B", 1, PROMPT, PROMPT)],
    "check_primary_key": [("books", N1, "Two", 2, 1), ("books", N1, None, 1, 1)],
    "check_unenforced_links": [
        ("stream_movie", " alpha", 1),
        ("stream_review", " alpha", 1),
        ("review_book", "one", 1),
        ("book_author", "Nobody", 1),
    ],
    "repair_session_keys": [
        ("movie_title", " alpha", 1, 2, None),
        ("user_email", "B", 1, 1, "b"),
    ],
    "arrival_completeness": [(DAY, PROMPT, 1, 4, 80.0), (DAY, LATE, 3, 1, 100.0)],
    "book_snapshot_drift": [(N0, 2, 2, 0, 0), (N1, 1, 0, 1, 1), (N2, 3, 2, 1, 0)],
    "session_quality_by_delivery": [
        (PROMPT, 4, 0, 0, 1, 2, 0, make_timestamp("07:00"), make_timestamp("09:00")),
        (LATE, 2, 1, 1, 0, 0, 1, make_timestamp("07:00"), make_timestamp("07:00")),
    ],
    "peak_concurrency": [
        ("Alpha", 2, make_timestamp("07:00")),
        ("Beta", 1, make_timestamp("07:25")),
    ],
    "simultaneous_viewing": [("a", 2, 300)],
    "half_watched_across_sessions": [
        ("a", "Alpha", 1800, False),
        ("a", "Beta", 3600, True),
    ],
    "half_watched_users_rolling": [
        (date(2021, 12, day), int(day == 25), int(day >= 25)) for day in range(1, 32)
    ],
    "movie_completion": [
        ("Alpha", 3, 2, 0, 0, 0, 1 / 3),
        ("Beta", 1, 1, 1, 0, 0, 0.5),
        ("Idle", 0, 0, 0, 0, 0, None),
    ],
    "hourly_outage_exposure": [
        ("Alpha", make_timestamp("07:00"), 3, 1),
        ("Beta", make_timestamp("07:00"), 1, 1),
        ("Beta", make_timestamp("08:00"), 1, 1),
    ],
    "title_usage": [
        ("Alpha", True, 3, 1, 1000.0, 1.0),
        ("ALPHA", True, 0, 0, None, None),
        ("Beta", True, 1, 1, 3600.0, 2.0),
        ("Idle", True, 0, 0, None, None),
        (" alpha", False, 1, 1, -3600.0, None),
    ],
    "viewer_usage": [
        ("a", 4, 2, 6600, make_timestamp("07:25"), "Thai"),
        ("b", 0, 0, 0, None, None),
    ],
    "viewer_movie_totals": [
        (" alpha", "B", 1, -3600, None),
        ("Alpha", "a", 3, 3000, 2048.0),
        ("Beta", "a", 1, 3600, 2048.0),
        (None, None, 1, None, 512.0),
    ],
    "top_titles_daily": [
        (DAY, 1, " alpha", 1, False),
        (DAY, 2, "Alpha", 1, True),
        (DAY, 3, "Beta", 1, True),
    ],
    "usage_rollup": [
        *(("date_language", DAY, *metrics) for metrics in EXPECTED_BY_LANGUAGE),
        *(("language", None, *metrics) for metrics in EXPECTED_BY_LANGUAGE),
        ("date", DAY, None, 5, 2, 600.0, 4.0),
        ("total", None, None, 5, 2, 600.0, 4.0),
    ],
    "book_share_by_language": [
        ("Thai", 1, 3, 100.0, 100.0),
        ("Danish", 1, 1, 100.0, 100.0),
    ],
    "author_audience": [
        ("W1", 1, 1, 2, 4, 4.0),
        ("W2", 0, 0, 0, 0, 0.0),
        ("W3", 0, 0, 0, 0, 0.0),
    ],
    "publisher_top_adaptations": [("P1", 1, "One", 2, 4), ("P1", 2, "Two", 1, 1)],
    "ratings_versus_viewing": [
        ("Alpha", 3, 4.0, True, 3, 0.0),
        ("ALPHA", 3, 4.0, True, 0, None),
        ("Beta", 1, None, True, 1, 1.0),
        ("Idle", 0, None, False, 0, None),
    ],
    "adaptation_families": [
        *(("movie", title, "ALPHA", 3, 2) for title in ("Alpha", "ALPHA", "Beta")),
        *(("book", name, "ALPHA", 3, 2) for name in ("One", "Two")),
    ],
    "adaptation_reach_by_nationality": [("Danes", date(2021, 12, 1), 2, 4, 1)],
}

# For wide results, compare only the columns that distinguish the test cases.
EXPECTED_PARTIAL_RESULTS = {
    "snapshot_merge_books": (
        "name pages change",
        [
            ("One", 10, "unchanged"),
            ("Two", None, "updated"),
            ("Old", 1, "retained"),
            ("New", 5, "inserted"),
        ],
    ),
    "snapshot_merge_authors": (
        "name nationality_rows labels change",
        [
            ("W1", 2, "Danes|Danes", "unchanged"),
            ("W2", 2, "Thais", "updated"),
            ("W3", 0, "", "inserted"),
        ],
    ),
    "snapshot_merge_reviews": (
        "text copy_no first_seen last_seen retained",
        [
            ("kept", 1, N0, N1, False),
            ("kept", 2, N0, N0, True),
            ("new", 1, N1, N1, False),
        ],
    ),
    "book_history": (
        "name valid_from valid_to pages last_seen",
        [
            ("One", N0, N1, 10, N0),
            ("One", N1, N2, 11, N1),
            ("One", N2, None, 10, N2),
            ("Two", N0, N2, 20, N0),
            ("Two", N2, None, None, N2),
            ("New", N2, None, 5, N2),
        ],
    ),
    "author_history": (
        "name valid_from valid_to labels last_seen",
        [
            ("W1", N0, N2, "Danes|Thais", N1),
            ("W1", N2, None, "Danes|Danes", N2),
            ("W2", N2, None, "Thais", N2),
            ("W3", N2, None, "", N2),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(spark, folder, name):
    assert_rows_equal(BATCH_JOBS[name](spark, folder), EXPECTED_FULL_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_selected_columns_match_expected(spark, folder, name):
    columns, expected = EXPECTED_PARTIAL_RESULTS[name]
    assert_rows_equal(
        BATCH_JOBS[name](spark, folder).select(*columns.split()), expected
    )


def test_session_size_is_prorated_across_hours(spark, folder):
    assert_rows_equal(
        BATCH_JOBS["hourly_traffic_gb"](spark, folder).filter("sessions > 0"),
        [
            (make_timestamp("07:00"), 4, 5100, 2 + 2 * 35 / 60),
            (make_timestamp("08:00"), 1, 1500, 2 * 25 / 60),
        ],
    )


def test_movies_sharing_a_book_have_distance_one(spark, folder):
    distances = BATCH_JOBS["adaptation_distance"](spark, folder, title="Beta")
    assert_rows_equal(distances, [("Beta", 0), ("Alpha", 1), ("ALPHA", 1)])
