"""Reports on watch time and movie completion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import movie_seconds, reaches_watch_share
from viewlake.functions.times import seconds_between
from viewlake.operators.ranks import exact_medians
from viewlake.operators.spans import merge_spans
from viewlake.periods import Period
from viewlake.scratch import materialize
from viewlake.sources.tables import open_tables

WEEK_DAYS = 7
COMPLETION_MARKS = (25, 50, 75, 100)


def half_watched_across_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    days: int = WEEK_DAYS,
    share: float = 0.5,
) -> DataFrame:
    """List the user and movie pairs whose total watch time is at least `share` of the runtime.

    Covers the month's last `days` days. Overlapping sessions are merged to avoid double counting.
    """
    tables = open_tables(spark, data_dir)
    group_keys = ["user_email", "movie_title"]
    period = Period.month(month).last_days(days)
    sessions = tables.sessions(
        *group_keys, "start_ts", "end_ts", "duration_s", started=period
    ).filter(F.col("user_email").isNotNull() & (F.col("duration_s") > 0))
    max_duration = F.max("duration_s").alias("duration_s")
    watched_s = F.sum(seconds_between(F.col("start_ts"), F.col("end_ts"))).alias(
        "watched_s"
    )
    viewers = tables.sessions("user_email", started=period)
    merged_spans = merge_spans(sessions, group_keys, [max_duration], keys_like=viewers)
    watch_totals = merged_spans.groupBy(*group_keys).agg(watched_s, max_duration)
    return (
        tables.with_movie(watch_totals, "duration_mins", started=period)
        .filter(
            (F.col("duration_mins") > 0) & (F.col("watched_s") >= movie_seconds(share))
        )
        .select(
            *group_keys, "watched_s", reaches_watch_share(share).alias("in_one_session")
        )
    )


def half_watched_users_rolling(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    share: float = 0.5,
) -> DataFrame:
    """Count the month's daily and rolling 7-day users who watched at least `share` of a movie.

    The month and a six-day lookback fit into one 64-bit bitmask per user, so both distinct
    counts for all days need a single shuffle of one row per user.
    """
    tables = open_tables(spark, data_dir)
    period = Period.month(month)
    month_days = period.length.days
    lookback = period.last_days(month_days + WEEK_DAYS - 1)
    sessions = tables.sessions(
        "movie_title", "user_email", "start_date", "duration_s", started=lookback
    )
    activity_bitmasks = (
        tables.with_movie(sessions, "duration_mins", started=lookback)
        .filter(F.col("user_email").isNotNull() & reaches_watch_share(share))
        .withColumn("day", F.datediff("start_date", F.lit(lookback.first_day)))
        .groupBy("user_email")
        .agg(F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"))
    )
    week_bits = F.expr("shiftright(days, day)").bitwiseAND(2**WEEK_DAYS - 1)
    counts = (
        activity_bitmasks.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(month_days - 1)))
        )
        .groupBy(F.date_add(F.lit(period.first_day), "day").alias("report_date"))
        .agg(
            F.count_if(week_bits >= 2 ** (WEEK_DAYS - 1)).alias("users_1d"),
            F.count_if(week_bits > 0).alias("users_7d"),
        )
    )
    return report_dates(spark, period).join(counts, "report_date", "left").fillna(0)


def movie_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's session counts at each completion mark and its median share watched."""
    tables = open_tables(spark, data_dir)
    valid_sessions = tables.sessions("movie_title", "duration_s").filter(
        F.col("duration_s") >= 0
    )
    sessions = materialize(tables.with_movie(valid_sessions, "duration_mins"))
    completion_aggs = {
        f"reached_{pct}": F.count_if(reaches_watch_share(pct / 100))
        for pct in COMPLETION_MARKS
    }
    counts = sessions.groupBy("movie_title").agg(
        F.count("*").alias("sessions"),
        *(expr.alias(name) for name, expr in completion_aggs.items()),
    )
    title_stats = counts.join(
        exact_medians(sessions, "duration_s", "movie_title"), "movie_title"
    )
    return (
        tables.movies()
        .filter(F.col("duration_mins") > 0)
        .join(title_stats, F.col("title") == F.col("movie_title"), "left")
        .select(
            "title",
            "sessions",
            *completion_aggs,
            (F.col("median") / movie_seconds()).alias("median_share"),
        )
        .fillna(0, ["sessions", *completion_aggs])
    )


def report_dates(spark: SparkSession, period: Period) -> DataFrame:
    """Build a date spine (`report_date`) for the period, so days with no activity get a row."""
    dates = F.sequence(F.lit(period.first_day), F.lit(period.last_day))
    return spark.range(1, numPartitions=1).select(F.explode(dates).alias("report_date"))
