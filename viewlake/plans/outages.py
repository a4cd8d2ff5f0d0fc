"""Reports on outage impact, session concurrency and hourly traffic."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import mb_to_gb
from viewlake.functions.times import (
    HOUR_S,
    add_seconds,
    timestamp_ntz_literal,
    seconds_between,
)
from viewlake.operators.overlaps import (
    weight_spans_for_distinct_count,
    overlap_join,
    overlap_sums,
)
from viewlake.operators.skew import skew_join
from viewlake.operators.spans import count_concurrent_spans, split_by_hour
from viewlake.periods import Period
from viewlake.scratch import materialize
from viewlake.sources.tables import open_tables

# Titles with more expected incident overlaps per session than this use overlap sums instead of
# an overlap join. This is the break-even point: the sums need about this many rows per session.
DENSE_OVERLAP_THRESHOLD = 20
TYPICAL_SESSION_S = 2 * HOUR_S

INCIDENT_KEYS = ["movie_title", "began_at", "ended_at"]


def filter_valid_outages(outages: DataFrame) -> DataFrame:
    """Keep outages with a title, a start time, and an end time that is null or after the start."""
    began_at = F.col("began_at")
    ended_at = F.col("ended_at")
    return outages.filter(
        F.col("movie_title").isNotNull()
        & began_at.isNotNull()
        & (ended_at.isNull() | (ended_at > began_at))
    )


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each outage's overlapping sessions, those that started before it, and affected users.

    Tickets are deduplicated by title and period, so each incident is computed once.
    """
    tables = open_tables(spark, data_dir)
    tickets = tables.outages().withColumn("incident", F.struct(*INCIDENT_KEYS))
    incidents = filter_valid_outages(tickets).drop("outage_id").distinct()
    sessions = tables.sessions("movie_title", "user_email", "start_ts", "end_ts")
    overlap_estimates = incidents.groupBy("movie_title").agg(
        _expected_overlaps().alias("hits")
    )
    dense_titles = overlap_estimates.filter(
        F.col("hits") > DENSE_OVERLAP_THRESHOLD
    ).select("movie_title")

    def join_dense_titles(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_join(df, dense_titles, ["movie_title"], how)

    if dense_titles.isEmpty():
        impact = _impact_from_overlap_join(sessions, incidents)
    else:
        impact = _impact_from_overlap_join(
            sessions, join_dense_titles(incidents, "left_anti")
        ).unionByName(
            _impact_from_overlap_sums(
                materialize(join_dense_titles(sessions)), join_dense_titles(incidents)
            )
        )
    per_ticket = skew_join(
        tickets.select("outage_id", "incident"), impact, ["incident"], "left"
    )
    return per_ticket.drop("incident").fillna(0)


def hourly_outage_exposure(
    spark: SparkSession, data_dir: str, *, month: date = defaults.MONTH
) -> DataFrame:
    """Count the sessions and users an outage would affect, per movie and hour of the month."""
    period = Period.month(month)
    sessions = open_tables(spark, data_dir).sessions(
        "movie_title",
        "user_email",
        "start_ts",
        "end_ts",
        started=Period.before(period.end),
    )
    return (
        split_by_hour(sessions.filter(F.col("movie_title").isNotNull()), period)
        .groupBy("movie_title", "hour")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_email").alias("users"),
        )
        .select("movie_title", _hour_start(period), "sessions", "users")
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's peak concurrent session count and when it was first reached."""
    tables = open_tables(spark, data_dir)
    spans = tables.sessions("movie_title", "start_ts", "end_ts").filter(
        F.col("movie_title").isNotNull() & (F.col("end_ts") > F.col("start_ts"))
    )
    peak_sort_key = F.struct((-F.col("after")).alias("negated"), "at")
    peaks = (
        count_concurrent_spans(
            spans, "movie_title", keys_like=tables.sessions("movie_title")
        )
        .groupBy("movie_title")
        .agg(F.min(peak_sort_key).alias("peak"))
    )
    return peaks.select(
        "movie_title",
        (-F.col("peak.negated")).alias("peak_sessions"),
        F.col("peak.at").alias("peak_at"),
    )


def hourly_traffic_gb(
    spark: SparkSession, data_dir: str, *, month: date = defaults.MONTH
) -> DataFrame:
    """Compute traffic per hour of the month, prorating each session's size over its duration."""
    period = Period.month(month)
    sessions = open_tables(spark, data_dir).sessions(
        "size_mb", "start_ts", "end_ts", "duration_s", started=Period.before(period.end)
    )
    prorated_size_mb = F.col("size_mb") * F.col("overlap_s") / F.col("duration_s")
    traffic = (
        split_by_hour(sessions, period)
        .groupBy("hour")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("overlap_s").alias("viewing_s"),
            mb_to_gb(F.sum(prorated_size_mb)).alias("size_gb"),
        )
    )
    hour_spine = spark.range(period.length // timedelta(hours=1)).toDF("hour")
    filled_traffic = hour_spine.join(traffic, "hour", "left").fillna(0)
    return filled_traffic.select(
        _hour_start(period), "sessions", "viewing_s", "size_gb"
    )


def _expected_overlaps() -> Column:
    """Estimate incident overlaps per session over the time range of a title's incidents."""
    began_at = F.col("began_at")
    ended_at = F.col("ended_at")
    exposure_s = F.sum(seconds_between(began_at, ended_at) + float(TYPICAL_SESSION_S))
    time_range_s = seconds_between(F.min(began_at), F.max(began_at)) + TYPICAL_SESSION_S
    return F.least(exposure_s / time_range_s, F.count(ended_at)) + F.count_if(
        ended_at.isNull()
    )


def _impact_from_overlap_join(sessions: DataFrame, incidents: DataFrame) -> DataFrame:
    overlaps = overlap_join(sessions, incidents, "movie_title")
    return overlaps.groupBy("incident").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("start_ts") < F.col("began_at")).alias("started_before"),
        F.count_distinct("user_email").alias("affected_users"),
    )


def _impact_from_overlap_sums(sessions: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute impact from overlap sums; `started_before` counts overlaps at the incident start."""
    user_spans = weight_spans_for_distinct_count(
        sessions, "movie_title", "user_email", "users"
    )
    spans = sessions.withColumn("sessions", F.lit(1)).unionByName(
        user_spans, allowMissingColumns=True
    )
    periods = incidents.unionByName(incidents.withColumn("ended_at", F.col("began_at")))
    is_instant = F.col("ended_at").eqNullSafe(F.col("began_at"))
    sums = overlap_sums(spans, periods, "movie_title", ["sessions", "users"])
    return sums.groupBy("incident").agg(
        F.sum(F.when(~is_instant, F.col("sessions"))).alias("sessions"),
        F.sum(F.when(is_instant, F.col("sessions"))).alias("started_before"),
        F.sum(F.when(~is_instant, F.col("users"))).alias("affected_users"),
    )


def _hour_start(period: Period) -> Column:
    return add_seconds(
        timestamp_ntz_literal(period.start), F.col("hour") * HOUR_S
    ).alias("hour_start")
