"""Detect unreported outages from spikes in session abandonment."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.measures import movie_seconds
from viewlake.functions.times import (
    EPOCH,
    HOUR_S,
    add_seconds,
    epoch_seconds,
    timestamp_ntz_literal,
)
from viewlake.operators.sessions import parse_sessions
from viewlake.operators.skew import skew_join
from viewlake.scratch import materialize
from viewlake.sources.tables import StagedTables, Tables, open_tables

# A session is abandoned if it is shorter than this fraction of the movie's mean watch time.
EARLY_EXIT_SHARE = 0.05
# Prior strength: at this many sessions, a movie's own rate and the overall rate have equal weight.
PRIOR_SESSIONS = 50
# Assumed fraction of otherwise normal sessions that are abandoned during a fault.
FAULT_ABANDON_RATE = 0.7
# A fault ends once its cumulative log-likelihood ratio drops more than this below its peak.
RECOVERY_SCORE_THRESHOLD = 8.0
# Number of times the baseline rate is re-estimated, excluding the periods flagged in the last pass.
BASELINE_ITERATIONS = 3
# Approximate number of effectively independent candidate periods starting in each active hour.
PERIODS_PER_HOUR = 9
# Family-wise error rate: the maximum probability of any false conclusive period in a job run.
FALSE_ALARM_PROBABILITY = 0.05

SESSION_COLUMNS = ("movie_title", "user_email", "start_ts", "duration_s")
_PERIOD_SCHEMA = "struct<first: bigint, last: bigint, sessions: bigint, broken_off: bigint, gain: double>"


def detect_playback_faults(
    spark: SparkSession, data_dir: str, *, least_score: float = 8.0
) -> DataFrame:
    """Flag periods of any length in which a movie's abandonment rate is far above its baseline.

    `usual_rate` is the movie's baseline rate outside its flagged periods. `score` is the
    log-likelihood ratio of the period's rate against that baseline; a score of s has a p-value
    below exp(-s). A period is `conclusive` if it remains significant after correcting for
    multiple comparisons across all candidate periods.
    """
    tables = open_tables(spark, data_dir)
    return _detect_faults(tables, tables.sessions(*SESSION_COLUMNS), least_score)


def detect_logged_faults(
    spark: SparkSession, data_dir: str, *, least_score: float = 8.0
) -> DataFrame:
    """Run the same detection as `detect_playback_faults` on the staged `playback_sessions` log."""
    staged = StagedTables(spark, data_dir)
    sessions = parse_sessions(staged.read("playback_sessions"), *SESSION_COLUMNS)
    return _detect_faults(staged, sessions, least_score)


def _detect_faults(
    tables: Tables, sessions: DataFrame, least_score: float
) -> DataFrame:
    # Deduplicate so that redelivered sessions do not count as additional evidence.
    hourly_df = _count_hourly_abandonments(
        tables.with_movie(sessions.distinct(), "duration_mins")
    )
    totals = [F.sum(name).alias(name) for name in ("sessions", "broken_off")]
    active_hours, session_count, abandoned_count = hourly_df.agg(
        F.count("*"), *totals
    ).first()
    overall_rate = ((abandoned_count or 0) + 1) / ((session_count or 0) + 2)

    def estimate_rate_excluding(periods: Column) -> Column:
        def count_remaining(name: str) -> Column:
            return F.aggregate(
                periods, F.col(name), lambda acc, period: acc - period[name]
            )

        prior = PRIOR_SESSIONS * overall_rate
        return (count_remaining("broken_off") + prior) / (
            count_remaining("sessions") + PRIOR_SESSIONS
        )

    def flag_periods(baseline: Column) -> Column:
        return F.filter(
            _find_anomalous_periods(baseline),
            lambda candidate: _log_likelihood_ratio(candidate, baseline) >= least_score,
        )

    refined_rate = F.aggregate(
        F.sequence(F.lit(1), F.lit(BASELINE_ITERATIONS)),
        estimate_rate_excluding(F.array().cast(f"array<{_PERIOD_SCHEMA}>")),
        lambda baseline, _: estimate_rate_excluding(flag_periods(baseline)),
    )
    # Each movie has at most one row per hour, so the array size is bounded by the date range.
    timeline = F.sort_array(F.collect_list(F.struct("hour", "sessions", "broken_off")))
    significance_threshold = math.log1p(
        active_hours * PERIODS_PER_HOUR / FALSE_ALARM_PROBABILITY
    )
    period = F.col("period")
    baseline_rate = F.col("usual_rate")
    return (
        hourly_df.groupBy("movie_title")
        .agg(timeline.alias("hours"), *totals)
        .withColumn("usual_rate", refined_rate)
        .withColumn("period", F.explode(flag_periods(baseline_rate)))
        .select(
            "movie_title",
            add_seconds(timestamp_ntz_literal(EPOCH), period["first"] * HOUR_S).alias(
                "began_at"
            ),
            add_seconds(
                timestamp_ntz_literal(EPOCH), (period["last"] + 1) * HOUR_S
            ).alias("ended_at"),
            "period.sessions",
            "period.broken_off",
            "usual_rate",
            _log_likelihood_ratio(period, baseline_rate).alias("score"),
        )
        .withColumn("conclusive", F.col("score") > significance_threshold)
    )


def _count_hourly_abandonments(sessions: DataFrame) -> DataFrame:
    """Count started (`sessions`) and abandoned (`broken_off`) sessions per movie and epoch hour."""
    # Cap watch time at the movie's runtime so that sessions left open do not inflate the mean.
    runtime = F.when(F.col("duration_mins") > 0, movie_seconds())
    watch_times = materialize(
        sessions.filter(F.col("duration_s") >= 0).select(
            "movie_title",
            F.floor(epoch_seconds(F.col("start_ts")) / HOUR_S).alias("hour"),
            F.least("duration_s", runtime).alias("watched_s"),
        )
    )
    mean_watch_times = watch_times.groupBy("movie_title").agg(
        F.avg("watched_s").alias("usual_s")
    )
    is_abandoned = F.col("watched_s") < EARLY_EXIT_SHARE * F.col("usual_s")
    return materialize(
        skew_join(watch_times, mean_watch_times, ["movie_title"])
        .groupBy("movie_title", "hour")
        .agg(
            F.count("*").alias("sessions"), F.count_if(is_abandoned).alias("broken_off")
        )
    )


def _find_anomalous_periods(baseline: Column) -> Column:
    """Find periods in a movie's `hours` that fit the fault model better than the `baseline` rate.

    Uses Page's cumulative sum (CUSUM). A run continues while its log-likelihood gain is positive
    and within `RECOVERY_SCORE_THRESHOLD` of its peak. The reported period ends at that peak.
    """
    abandoned_llr = F.log((baseline + FAULT_ABANDON_RATE * (1 - baseline)) / baseline)
    normal_llr = math.log(1 - FAULT_ABANDON_RATE)
    null_period = F.lit(None).cast(_PERIOD_SCHEMA)

    def build_state(periods: Column, run: Column, peak: Column) -> Column:
        return F.struct(periods.alias("found"), run.alias("run"), peak.alias("peak"))

    def finalize_periods(acc: Column) -> Column:
        periods, peak = acc["found"], acc["peak"]
        return F.when(peak.isNull(), periods).otherwise(
            F.concat(periods, F.array(peak))
        )

    def update_state(acc: Column, hour: Column) -> Column:
        previous, peak = acc["run"], acc["peak"]
        hourly_gain = (
            hour["broken_off"] * (abandoned_llr - normal_llr)
            + hour["sessions"] * normal_llr
        )
        gain = F.zeroifnull(previous["gain"]) + hourly_gain
        peak_gain = F.zeroifnull(peak["gain"])
        counts = (
            F.zeroifnull(previous[name]) + hour[name]
            for name in ("sessions", "broken_off")
        )
        start_hour = F.coalesce(previous["first"], hour["hour"])
        run = F.struct(start_hour, hour["hour"], *counts, gain).cast(_PERIOD_SCHEMA)
        next_state = build_state(
            acc["found"], run, F.when(gain > peak_gain, run).otherwise(peak)
        )
        should_reset = (gain <= 0) | (gain < peak_gain - RECOVERY_SCORE_THRESHOLD)
        return F.when(
            should_reset, build_state(finalize_periods(acc), null_period, null_period)
        ).otherwise(next_state)

    empty_periods = F.array().cast(f"array<{_PERIOD_SCHEMA}>")
    return F.aggregate(
        "hours",
        build_state(empty_periods, null_period, null_period),
        update_state,
        finalize_periods,
    )


def _log_likelihood_ratio(period: Column, baseline: Column) -> Column:
    """Return the binomial log-likelihood ratio of a period's observed rate against `baseline`."""
    session_count = period["sessions"]
    abandoned_count = period["broken_off"]

    def compute_term(count: Column, rate: Column) -> Column:
        return F.when(
            count > 0, count * F.log(count / (session_count * rate))
        ).otherwise(0.0)

    return compute_term(abandoned_count, baseline) + compute_term(
        session_count - abandoned_count, 1 - baseline
    )
