"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import deliveries
from tests.compare import assert_rows_equal
from tests.deliveries import make_review
from tests.helpers import make_arrow_table, make_df, stopping_after
from viewlake import schemas
from viewlake.loads.contents import count_movie_book_pairs
from viewlake.operators.spans import merge_spans
from viewlake.sources.tables import STAGING_TABLES
from viewlake.streaming import ingest, vendor, viewing
from viewlake.streaming.job import read_staging_stream


def make_timestamp(time_of_day):
    return datetime.fromisoformat(f"2021-12-25T{time_of_day}")


def night(day):
    return date(2022, 1, day)


def make_session(start, end, user="a", size=1024.0, day=1, title="Alpha"):
    return title, user, size, f"2021-12-25T{start}", f"2021-12-25T{end}", night(day)


def first_batch_progress(job):
    """Process all available input and return the progress metrics of the first micro-batch."""
    query = job.follow(every_s=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query.recentProgress[0]


@pytest.fixture
def play(spark, warehouse, tmp_path):
    """Return a runner that streams batches, crashing and restarting after the last one is written."""

    def run_batches(staging_table, make_job, output_table, *batches):
        source_dir = tmp_path / "inbox"
        source_dir.mkdir()
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        checkpoints_before = set(checkpoint_dir.iterdir())

        def run_job():
            make_job(
                read_staging_stream(spark, str(source_dir), staging_table), warehouse
            ).catch_up()

        for rows in batches:
            table = make_arrow_table(STAGING_TABLES[staging_table].ddl, rows)
            pq.write_table(table, source_dir / f"{uuid.uuid4().hex}.parquet")
            if rows is batches[-1]:
                with stopping_after(warehouse, output_table):
                    run_job()
            run_job()
        assert set(checkpoint_dir.iterdir()) == checkpoints_before

    return run_batches


def test_sessions_are_deduplicated_across_batches(play, warehouse):
    null_size = make_session("07:00:00", "junk", user=None, size=None)
    zero_size = make_session("07:00:00.5", "junk", user=None, size=0.0)
    duplicates = [
        (*null_size[:2], float("nan"), *null_size[3:5], night(9)),
        (*zero_size[:2], -0.0, *zero_size[3:]),
    ]
    batches = [null_size, null_size], [*duplicates, zero_size]
    play("streams", ingest.pass_distinct_sessions, ingest.DISTINCT_SESSIONS, *batches)
    assert_rows_equal(
        warehouse.read(ingest.DISTINCT_SESSIONS),
        [(*null_size[:5], 0), (*zero_size[:5], 1)],
    )


def test_late_sessions_update_hourly_usage(play, warehouse):
    first = [
        make_session("07:00:00", "07:10:00"),
        make_session("08:00:00", "junk", size=None),
    ]
    late = [make_session("07:59:59", "07:54:59"), make_session("junk", "08:00:00")]
    play("streams", viewing.track_hourly_usage, viewing.HOURLY_USAGE, first, late)
    assert_rows_equal(
        warehouse.read(viewing.HOURLY_USAGE),
        [
            (make_timestamp("07:00"), 2, 150.0, 2.0),
            (make_timestamp("08:00"), 1, None, None),
        ],
    )


def test_user_gets_one_notice_per_outage(spark, play, warehouse):
    tickets = [
        (1, "Alpha", make_timestamp("07:00"), make_timestamp("12:00")),
        (2, "Alpha", make_timestamp("13:00"), None),
    ]
    outages = make_df(
        spark,
        schemas.OUTAGES.ddl,
        [*tickets, (3, "Alpha", make_timestamp("08:00"), make_timestamp("08:00"))],
    )
    users = make_df(
        spark, schemas.USER_FEED.ddl, [("a", "Ada", None), ("b", "Ben", "Ito")]
    )

    def make_job(sessions, target):
        return viewing.issue_outage_notices(sessions, outages, users, target)

    first = [
        make_session("06:00:00", "07:00:01"),
        make_session("06:00:00", "07:00:00", user="b"),
    ]
    second = [
        make_session("07:30:00", "14:00:00"),
        make_session("08:00:00", "09:00:00", user="unknown"),
    ]
    play("streams", make_job, viewing.OUTAGE_NOTICES, first, second * 2)
    notices = warehouse.read(viewing.OUTAGE_NOTICES)
    assert_rows_equal(notices, [(1, "a", "Ada", None, 0), (2, "a", "Ada", None, 1)])


def test_sessions_are_filtered_to_outage_range_before_merging(
    spark, play, warehouse, monkeypatch
):
    tickets = [
        (1, "Alpha", make_timestamp("07:00:00"), make_timestamp("08:00:00")),
        (2, "Alpha", make_timestamp("10:00:00"), make_timestamp("11:00:00")),
        (3, "Beta", make_timestamp("07:00:00"), make_timestamp("08:00:00")),
        (4, "Beta", make_timestamp("09:00:00"), None),
    ]
    outages = make_df(spark, schemas.OUTAGES.ddl, tickets)
    users = make_df(
        spark, schemas.USER_FEED.ddl, [(email, None, None) for email in "abcd"]
    )
    merged_users = set()

    def merge_spans_spy(spans, keys):
        merged_users.update(row.user_email for row in spans.collect())
        return merge_spans(spans, keys)

    def make_job(sessions, target):
        return viewing.issue_outage_notices(sessions, outages, users, target)

    between_outages = make_session("08:00:00", "10:00:00")
    negative_duration = make_session("10:40:00", "10:20:00", "b")
    in_open_outage = make_session("22:00:00", "23:00:00", "c", title="Beta")
    out_of_range = [
        make_session("06:00:00", "07:00:00", "d"),
        make_session("11:00:00", "12:00:00", "d"),
    ]
    out_of_range += [make_session("07:00:00", "11:00:00", "d", title="Sound")]
    monkeypatch.setattr(viewing, "merge_spans", merge_spans_spy)
    play(
        "streams",
        make_job,
        viewing.OUTAGE_NOTICES,
        [between_outages, negative_duration, in_open_outage, *out_of_range],
    )
    notices = warehouse.read(viewing.OUTAGE_NOTICES).select("outage_id", "user_email")
    assert_rows_equal(notices, [(2, "b"), (4, "c")])
    assert merged_users == {"a", "c"}


def test_watch_milestone_records_delivery_that_reaches_half_runtime(
    spark, play, warehouse
):
    movies = make_df(spark, schemas.MOVIE_FEED.ddl, [("Alpha", 60), ("Empty", 0)])

    def make_job(sessions, target):
        return viewing.report_watch_progress(sessions, movies, target)

    def make_10min_sessions(user, *days, title="Alpha"):
        return [
            make_session("07:00:00", "07:10:00", user, day=day, title=title)
            for day in days
        ]

    first = (
        make_10min_sessions("a", 1)
        + make_10min_sessions("b", 1, 1, 1, 1)
        + make_10min_sessions("c", 1, title="Empty")
    )
    second = (
        make_10min_sessions("a", 2, 3, 4)
        + make_10min_sessions("b", 2, 2, 2)
        + make_10min_sessions("c", 2, 3)
    )
    play("streams", make_job, viewing.WATCH_MILESTONES, first, second)
    assert_rows_equal(
        warehouse.read(viewing.WATCH_MILESTONES).drop("batch_id"),
        [("a", "Alpha", night(3), 1800), ("b", "Alpha", night(1), 2400)],
    )


def test_watch_progress_state_is_updated_once_without_broadcast(
    spark, warehouse, tmp_path, no_broadcast
):
    movie_rows = [
        ("Alpha", 60),
        ("Twice", 20),
        ("Twice", 20),
        ("Untimed", None),
        (None, 1),
    ]
    movies = make_df(spark, schemas.MOVIE_FEED.ddl, movie_rows)
    rows = [make_session("07:00:00", "07:15:00")] * 2
    rows += [
        make_session("07:00:00", "07:15:00", title=title)
        for title in ("Twice", "Untimed", None)
    ]
    rows += [
        make_session("07:00:00", "09:00:00", user=None),
        make_session("07:00:00", "junk", user="b"),
    ]
    source_dir = str(tmp_path / "inbox")
    make_df(spark, STAGING_TABLES["streams"].ddl, rows).write.parquet(source_dir)
    job = viewing.report_watch_progress(
        read_staging_stream(spark, source_dir, "streams"), movies, warehouse
    )
    [state_metrics] = first_batch_progress(job).stateOperators
    assert_rows_equal(
        warehouse.read(viewing.WATCH_MILESTONES).drop("batch_id"),
        [("a", "Alpha", night(1), 1800)] + [("a", "Twice", night(1), 900)] * 2,
    )
    # Each of the three (user, title) pairs has two state rows: per-delivery and all-time totals.
    assert state_metrics.numRowsUpdated == 6


def test_late_session_merges_two_sittings(play, warehouse):
    first = [make_session("07:00:00", "08:00:00"), make_session("10:00:00", "11:00:00")]
    second = [
        make_session("11:30:01", "11:30:01"),
        make_session("09:00:00", "08:00:00"),
    ]
    late = [make_session("08:30:00", "09:30:00")] * 2 + [
        make_session("08:30:00", "09:30:00", user="b")
    ]
    play("streams", viewing.join_sittings, viewing.SITTING_CHANGES, first, second, late)
    assert_rows_equal(
        viewing.read_current_sittings(warehouse),
        [
            ("a", make_timestamp("07:00"), make_timestamp("11:00"), 4),
            ("a", make_timestamp("11:30:01"), make_timestamp("11:30:01"), 1),
            ("b", make_timestamp("08:30"), make_timestamp("09:30"), 1),
        ],
    )


def test_identical_reviews_get_distinct_ids_across_batches(play, warehouse):
    document = make_review("same", ["B", "B", None], ["M", ""])
    play(
        "reviews",
        vendor.split_reviews,
        schemas.REVIEWS,
        [document],
        [document, document, {}],
    )
    assert warehouse.read(schemas.REVIEWS).select("id").distinct().count() == 4
    assert warehouse.read(schemas.REVIEWS_BOOKS).count() == 9
    assert_rows_equal(count_movie_book_pairs(warehouse), [("M", "B", 3), ("", "B", 3)])
