"""Approximate aggregates stay within their stated error bounds of the exact values."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal, query
from tests.sample import write_tables
from viewlake.periods import Period
from viewlake.plans import estimates
from viewlake.sources.tables import StagedTables


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def data_dir(request, data_root):
    """Return each dataset path, including the largest because sketches are exact on small inputs."""
    is_large = request.param == "large"
    return (
        str(data_root / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def assert_quantile(estimate, values, probability, rank_error):
    assert sum(value < estimate for value in values) <= (
        probability + rank_error
    ) * len(values)
    assert sum(value <= estimate for value in values) >= (
        probability - rank_error
    ) * len(values)


def assert_count(estimate, exact_count, relative_error):
    assert abs(estimate - exact_count) <= (
        max(relative_error * exact_count, 2) if exact_count else 0
    )


def test_median_size(spark, data_dir):
    sql = "SELECT size_mb / 1024 FROM typed_streams WHERE size_mb IS NOT NULL"
    sizes = [size for (size,) in query(data_dir, sql)]
    [(count, median)] = estimates.approx_median_size_gb(spark, data_dir).collect()
    assert count == len(sizes)
    assert (median is None) == (not sizes)
    assert_quantile(median, sizes, 0.5, 0.001)


def test_duration_percentiles(spark, data_dir):
    sql = """
        SELECT start_date, list(duration_s) FROM typed_streams
        WHERE duration_s IS NOT NULL GROUP BY start_date
    """
    durations_by_day = dict(query(data_dir, sql))
    rows = estimates.approx_duration_percentiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(day, len(values)) for day, values in durations_by_day.items()],
    )
    for day, _, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert_quantile(estimate, durations_by_day[day], probability, 0.002)


def test_rolling_viewers(spark, data_dir):
    sql = """
        SELECT day::DATE, count(start_date), count(DISTINCT user_email), count(DISTINCT movie_title)
        FROM range(DATE '2021-12-01', DATE '2022-01-01', INTERVAL 1 DAY) AS days(day)
        LEFT JOIN typed_streams ON start_date BETWEEN day::DATE - 6 AND day::DATE
        GROUP BY day ORDER BY day
    """
    rows = sorted(estimates.approx_rolling_viewers(spark, data_dir).collect())
    for row, (day, sessions, viewers, titles) in zip(
        rows, query(data_dir, sql), strict=True
    ):
        assert row[:2] == (day, sessions)
        assert_count(row.viewers, viewers, 0.05)
        assert_count(row.titles, titles, 0.05)


def test_rolling_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    delivery_date = date(2021, 12, 3)
    streams = [
        ("", f"user{i}", 1.0, "2021-12-02 10:00:00", None, delivery_date)
        for i in range(9000)
    ]
    original_dir = write_tables(tmp_path / "once", streams=streams)
    duplicated_dir = write_tables(tmp_path / "twice", streams=streams[::-1] + streams)
    rows = estimates.approx_rolling_viewers(spark, original_dir).collect()
    assert max(row.titles for row in rows) == 1
    expected = [
        (day, 2 * sessions, viewers, titles) for day, sessions, viewers, titles in rows
    ]
    assert_rows_equal(estimates.approx_rolling_viewers(spark, duplicated_dir), expected)


def test_store_daily_summaries_preserves_other_dates(spark, typical_dir, warehouse):
    tables = StagedTables(spark, typical_dir)
    for first_day, last_day in ((1, 3), (3, 4)):
        period = Period.days(date(2021, 12, first_day), date(2021, 12, last_day))
        estimates.store_daily_summaries(tables, warehouse, period)
    summaries = warehouse.read(estimates.DAILY_SUMMARIES).collect()
    assert sorted(row.start_date.day for row in summaries) == [1, 2, 3, 4]


def test_author_viewers(spark, data_dir):
    sql = """
        SELECT author, count(DISTINCT movie_title), count(DISTINCT user_email)
        FROM (SELECT DISTINCT author, movie FROM review_pairs JOIN books ON book = upper(name))
        JOIN (SELECT DISTINCT movie_title, user_email FROM streams) ON movie = upper(movie_title)
        WHERE author IS NOT NULL GROUP BY author ORDER BY author
    """
    rows = sorted(estimates.approx_author_viewers(spark, data_dir).collect())
    for row, (author, movies, viewers) in zip(rows, query(data_dir, sql), strict=True):
        assert row[:2] == (author, movies)
        assert_count(row.viewers, viewers, 0.1)
