"""Tests that compare the span operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.helpers import make_df
from viewlake.operators.overlaps import (
    weight_spans_for_distinct_count,
    overlap_join,
    overlap_sums,
)
from viewlake.operators.spans import merge_spans, count_concurrent_spans, split_by_hour
from viewlake.periods import Period

SPAN_SCHEMA = "key string, start_ts timestamp_ntz, end_ts timestamp_ntz"
PERIOD_SCHEMA = "key string, began_at timestamp_ntz, ended_at timestamp_ntz"
ORIGIN = datetime(2021, 3, 26)
STEP = timedelta(minutes=30)


def random_spans(seed, lengths=(1, 1, 2, 3, 150), count=120):
    """Generate spans on a coarse ten-day grid, so many are adjacent, identical or cross midnight."""
    rng = random.Random(seed)
    starts = [ORIGIN + rng.randrange(480) * STEP for _ in range(count)]
    spans = [
        (rng.choice("aaabcd"), start, start + rng.choice(lengths) * STEP)
        for start in starts
    ]
    return spans + spans[:10] + [("d", datetime(1, 1, 1), datetime(9999, 12, 31))]


@pytest.fixture(params=["", "a", "abcd"])
def hot(spark, request):
    """Return a key sample in which none, one or all of the keys are detected as hot."""
    return make_df(spark, "key string", zip(request.param))


def test_count_concurrent_spans(spark, hot):
    spans = random_spans(1)
    expected = {
        (
            key,
            ts,
            sum(k == key and start < ts <= end for k, start, end in spans),
            sum(k == key and start <= ts < end for k, start, end in spans),
        )
        for key, *endpoints in spans
        for ts in endpoints
    }
    assert_rows_equal(
        count_concurrent_spans(
            make_df(spark, SPAN_SCHEMA, spans), "key", keys_like=hot
        ),
        expected,
    )


@pytest.mark.parametrize("gap_s", [0, 1799, 1800])
def test_merge_spans(spark, hot, gap_s):
    spans = random_spans(2, lengths=(0, 1, 1, 2, 3) * 8 + (100,))
    expected = []
    for key, start, end in sorted(spans):
        last = expected[-1] if expected else [None]
        if last[0] == key and (start - last[2]).total_seconds() <= gap_s:
            last[2:] = max(last[2], end), last[3] + 1
        else:
            expected.append([key, start, end, 1])
    df = make_df(spark, SPAN_SCHEMA, spans).withColumn("n", F.lit(1))
    assert_rows_equal(
        merge_spans(df, ["key"], [F.sum("n").alias("n")], gap_s, keys_like=hot),
        expected,
    )


def test_split_by_hour_covers_period_exactly_once(spark):
    spans = random_spans(3, lengths=(-2, 0, 1, 3, 150))
    period = Period(ORIGIN + timedelta(days=2), ORIGIN + timedelta(days=4))
    expected = Counter()
    for step in range(96):
        ts = period.start + step * STEP
        expected.update(
            {step // 2: 1800 * sum(start <= ts < end for _, start, end in spans)}
        )
    hourly_spans = split_by_hour(make_df(spark, SPAN_SCHEMA, spans), period)
    assert_rows_equal(hourly_spans.groupBy("hour").sum("overlap_s"), expected.items())
    assert hourly_spans.filter("overlap_s <= 0").isEmpty()


def test_overlap_join_finds_each_pair_once(spark):
    spans = random_spans(4, lengths=(-2, 0, 1, 3, 150))
    periods = random_spans(5, count=30) + [("a", ORIGIN + 200 * STEP, None)]
    expected = [
        (key, start, end, period_start, period_end)
        for key, start, end in spans
        for period_key, period_start, period_end in periods
        if key == period_key
        and end > period_start
        and (period_end is None or start < period_end)
    ]
    joined = overlap_join(
        make_df(
            spark,
            SPAN_SCHEMA,
            [*spans, ("a", None, ORIGIN + 400 * STEP), ("a", ORIGIN, None)],
        ),
        make_df(spark, PERIOD_SCHEMA, periods),
        "key",
    )
    assert_rows_equal(joined, expected)


def test_overlap_sums_count_distinct_owners(spark):
    spans = [
        (*span, i % 17) for i, span in enumerate(random_spans(6, (-9, -2, 0, 1, 3, 40)))
    ]
    half_second = timedelta(seconds=0.5)
    periods = {
        *random_spans(7, lengths=(0, 1, 3, 20, 150)),
        ("a", ORIGIN + 400 * STEP, None),
    }
    periods |= {(key, end - half_second, end + half_second) for key, _, end, _ in spans}
    expected = [
        (key, period_start, period_end, len(owners))
        for key, period_start, period_end in periods
        if (
            owners := {
                owner
                for span_key, start, end, owner in spans
                if span_key == key
                and end > period_start
                and (period_end is None or start < period_end)
            }
        )
    ]
    weighted = weight_spans_for_distinct_count(
        make_df(spark, f"{SPAN_SCHEMA}, owner int", spans), "key", "owner", "owners"
    )
    sums = overlap_sums(
        weighted, make_df(spark, PERIOD_SCHEMA, periods), "key", ["owners"]
    )
    assert_rows_equal(sums.filter("owners <> 0"), expected)
