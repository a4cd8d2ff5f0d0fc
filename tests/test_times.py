"""Tests for timezone-naive timestamp parsing and periods."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df
from viewlake.functions.times import truncate_to_hour, parse_timestamp_ntz
from viewlake.operators.sessions import may_start_in, with_times
from viewlake.periods import Period


def reference_parse_timestamp(text):
    if not re.match(r"\d{4}-\d\d-\d\d.\d\d:\d\d:\d\d", text, re.ASCII | re.DOTALL):
        return None
    try:
        return datetime.strptime(f"{text[:10]} {text[11:19]}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def generate_single_edit_variants(text, characters):
    for i in range(len(text)):
        yield text[:i]
        yield text[:i] + text[i + 1 :]
        for character in characters:
            yield text[:i] + character + text[i:]
            yield text[:i] + character + text[i + 1 :]


def test_parse_timestamp_ntz_matches_strict_parser_on_mutated_input(spark):
    single_edits = set(
        generate_single_edit_variants("2020-02-29T07:05:09.900+0100", "0269 -+:.TZ\n·٣")
    )
    padded = generate_single_edit_variants("2021-01-05 07:05:09", " ")
    inputs = {
        variant
        for text in padded
        for variant in generate_single_edit_variants(text, "0 -+:.Z")
    }
    inputs |= single_edits | {
        "0000-01-01 00:00:00",
        "2021-12-25 24:00:00",
        "2021-12-25 23:59:60",
    }
    parsed = make_df(spark, "text string", zip(inputs)).select(
        "text", parse_timestamp_ntz("text")
    )
    assert dict(parsed.collect()) == {
        text: reference_parse_timestamp(text) for text in inputs
    }


def test_durations_ignore_fractions_offsets_and_daylight_saving(spark):
    sessions = make_df(
        spark,
        "start_at string, end_at string",
        [("2021-03-28T02:30:00.900+0100", "2021-03-28T03:30:00.000-0500")],
    )
    row = (
        with_times(sessions)
        .withColumn("hour", truncate_to_hour(F.col("start_ts")))
        .first()
    )
    assert row.duration_s == 3600
    assert row.start_date == date(2021, 3, 28)
    assert row.hour == datetime(2021, 3, 28, 2)


def test_raw_start_filter_respects_period_date_boundaries(spark):
    inputs = [
        "2021-11-30T23:59:59",
        "2021-12-01 00:00:00",
        "2021-12-31🎬23:59:59",
        "2022-01-01 0",
    ]
    sessions = make_df(spark, "start_at string", zip(inputs))
    filtered = sessions.filter(may_start_in(Period.month(date(2021, 12, 9))))
    assert [row.start_at for row in filtered.collect()] == inputs[1:3]


def test_month_boundaries_and_last_days():
    february = Period.month(date(2024, 2, 10))
    assert (february.first_day, february.last_day) == (
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    assert february.last_days(7) == Period(datetime(2024, 2, 23), datetime(2024, 3, 1))


def test_empty_period_is_rejected():
    with pytest.raises(ValueError, match="must end after"):
        Period(datetime(2021, 1, 1), datetime(2021, 1, 1))
