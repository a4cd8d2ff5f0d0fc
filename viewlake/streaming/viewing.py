"""Streaming jobs that update viewing metrics and notices as sessions arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.measures import mb_to_gb, movie_seconds
from viewlake.functions.times import (
    add_seconds,
    truncate_to_hour,
    timestamp_ntz_literal,
)
from viewlake.operators.overlaps import overlap_join
from viewlake.operators.sessions import parse_sessions
from viewlake.operators.skew import skew_join
from viewlake.operators.spans import merge_spans
from viewlake.plans.outages import INCIDENT_KEYS, filter_valid_outages
from viewlake.schemas import Table
from viewlake.scratch import holding
from viewlake.sources.warehouse import Warehouse
from viewlake.streaming.job import BATCH_ID_COLUMNS, StreamJob, read_previous_batches

# Maximum inactivity gap, in seconds, between sessions in the same sitting.
SITTING_GAP_S = 1800

HOURLY_USAGE = Table(
    "hourly_usage",
    {
        "hour_start": "timestamp_ntz",
        "sessions": "bigint",
        "average_duration": "double",
        "size_gb": "double",
    },
)
OUTAGE_NOTICES = Table(
    "outage_notices",
    {
        "outage_id": "bigint",
        "user_email": "string",
        "first_name": "string",
        "last_name": "string",
    }
    | BATCH_ID_COLUMNS,
    partition_by=("batch_id",),
)
WATCH_MILESTONES = Table(
    "watch_milestones",
    {
        "user_email": "string",
        "movie_title": "string",
        "reached_on": "date",
        "watched_s": "bigint",
    }
    | BATCH_ID_COLUMNS,
    partition_by=("batch_id",),
)
# Changelog: a positive session count adds a sitting, and the negated count retracts it.
SITTING_CHANGES = Table(
    "sitting_changes",
    {
        "user_email": "string",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "sessions": "bigint",
    }
    | BATCH_ID_COLUMNS,
    partition_by=("batch_id",),
)


def track_hourly_usage(sessions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert session metrics per start hour into `HOURLY_USAGE`, including late sessions."""
    hourly_metrics = (
        parse_sessions(sessions, "size_mb", "start_ts", "duration_s")
        .filter(F.col("start_ts").isNotNull())
        .groupBy(truncate_to_hour(F.col("start_ts")).alias("hour_start"))
        .agg(
            F.count("*").alias("sessions"),
            F.avg("duration_s").alias("average_duration"),
            mb_to_gb(F.sum("size_mb")).alias("size_gb"),
        )
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        with holding() as persist:
            updates = persist(updates)
            unchanged = warehouse.read(HOURLY_USAGE).join(
                updates, "hour_start", "left_anti"
            )
            warehouse.replace(HOURLY_USAGE, unchanged.unionByName(updates))

    return StreamJob("hourly_usage", warehouse, hourly_metrics, write_batch)


def issue_outage_notices(
    sessions: DataFrame, outages: DataFrame, users: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Append one row to `OUTAGE_NOTICES` for each outage and each known user it affected.

    The first join filters out sessions outside their title's overall outage time range.
    Tickets are deduplicated and each user's overlapping sessions are merged before the overlap
    join, which keeps the number of matches close to the number of notices. Existing notices are
    looked up only for the matched outages.
    """
    notice_keys = ["outage_id", "user_email"]
    user_lookup = users.withColumnRenamed("email", "user_email")
    tickets = filter_valid_outages(outages).withColumn(
        "incident", F.struct(*INCIDENT_KEYS)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with holding() as persist:
            candidates = persist(
                _filter_overlapping_sessions(
                    persist(batch_df), persist(_outage_bounds_by_title(tickets))
                )
            )
            is_reversed = F.col("end_ts") < F.col("start_ts")
            merged = merge_spans(
                candidates.filter(~is_reversed), ["user_email", "movie_title"]
            )
            spans = persist(merged.unionByName(candidates.filter(is_reversed)))
            matches = overlap_join(
                spans, tickets.drop("outage_id").distinct(), "movie_title", persist
            )
            affected_users = persist(
                matches.select("incident", "user_email").distinct()
            )
            candidate_notices = skew_join(
                affected_users, tickets.select("incident", "outage_id"), ["incident"]
            )
            matched_incidents = affected_users.select("incident").distinct()
            matched_outages = persist(
                tickets.join(matched_incidents, "incident", "left_semi").select(
                    "outage_id"
                )
            )
            existing_notices = read_previous_batches(
                warehouse, OUTAGE_NOTICES, batch_id
            ).select(*notice_keys)
            existing_notices = skew_join(
                existing_notices, matched_outages, ["outage_id"], "left_semi"
            )
            new_notices = candidate_notices.select(*notice_keys).join(
                existing_notices, notice_keys, "left_anti"
            )
            enriched_notices = skew_join(
                new_notices, user_lookup, ["user_email"], keys_like=affected_users
            )
            warehouse.replace_partition(OUTAGE_NOTICES, enriched_notices, batch_id)

    parsed_sessions = parse_sessions(
        sessions, "movie_title", "user_email", "start_ts", "end_ts"
    ).dropna()
    return StreamJob("outage_notices", warehouse, parsed_sessions, write_batch)


def report_watch_progress(
    sessions: DataFrame, movies: DataFrame, warehouse: Warehouse, fraction: float = 0.5
) -> StreamJob:
    """Append to `WATCH_MILESTONES` when a user's watch time reaches `fraction` of a movie's length.

    Deliveries must arrive complete and in date order, but several may arrive together. The state
    holds each user-movie pair's seconds per delivery, plus a total row with a null delivery.
    """
    keys = ["user_email", "movie_title"]
    watch_time = (
        parse_sessions(sessions, *keys, "delivery", "duration_s")
        .dropna()
        .filter(F.col("duration_s") > 0)
        .withColumn("delivery", F.explode(F.array("delivery", F.lit(None))))
        .groupBy(*keys, "delivery")
        .agg(F.sum("duration_s").alias("seconds"))
    )
    thresholds = movies.filter(F.col("duration_mins") > 0).select(
        F.col("title").alias("movie_title"), movie_seconds(fraction).alias("goal_s")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        # The running total at a delivery is the current total minus all later deliveries.
        newest_first = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("delivery"))
        signed_seconds = F.when(F.col("delivery").isNull(), 1).otherwise(-1) * F.col(
            "seconds"
        )
        running_total = F.sum(signed_seconds).over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        progress = updates.withColumn("watched_s", running_total).filter(
            F.col("delivery").isNotNull()
        )
        watched = F.col("watched_s")
        threshold = F.col("goal_s")
        with holding() as persist:
            milestones = (
                skew_join(persist(progress), thresholds, ["movie_title"])
                .filter(
                    (watched - F.col("seconds") < threshold) & (threshold <= watched)
                )
                .withColumnRenamed("delivery", "reached_on")
            )
            warehouse.replace_partition(WATCH_MILESTONES, milestones, batch_id)

    return StreamJob("watch_progress", warehouse, watch_time, write_batch)


def join_sittings(
    sessions: DataFrame, warehouse: Warehouse, gap_s: int = SITTING_GAP_S
) -> StreamJob:
    """Merge each user's consecutive sessions into sittings; read them with `read_current_sittings`.

    A late session can extend or merge sittings of any age, so Spark's session windows would
    have to emit all sittings after every batch. This job writes only those that change, and
    recomputes each user's sittings only from `gap_s` before that user's earliest new session.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with holding() as persist:
            batch_df = persist(batch_df)
            cutoff = add_seconds(F.min("start_ts"), -gap_s).alias("reach")
            user_cutoffs = persist(batch_df.groupBy("user_email").agg(cutoff))
            min_start_ts = batch_df.agg(F.min("start_ts")).first()[0]
            if min_start_ts is None:
                return
            changelog = read_previous_batches(warehouse, SITTING_CHANGES, batch_id)
            recent_changes = changelog.filter(
                F.col("end_ts")
                >= add_seconds(timestamp_ntz_literal(min_start_ts), -gap_s)
            )
            existing = persist(
                _consolidate_changes(
                    skew_join(recent_changes, user_cutoffs, ["user_email"]).filter(
                        "end_ts >= reach"
                    )
                )
            )
            session_count = F.sum("sessions").alias("sessions")
            merged = merge_spans(
                existing.unionByName(batch_df), ["user_email"], [session_count], gap_s
            )
            changes = _consolidate_changes(
                merged.unionByName(existing.withColumn("sessions", -F.col("sessions")))
            )
            warehouse.replace_partition(SITTING_CHANGES, changes, batch_id)

    spans = (
        parse_sessions(sessions, "user_email", "start_ts", "end_ts")
        .filter(
            F.col("user_email").isNotNull() & (F.col("end_ts") >= F.col("start_ts"))
        )
        .withColumn("sessions", F.lit(1))
    )
    return StreamJob("sittings", warehouse, spans, write_batch)


def read_current_sittings(warehouse: Warehouse) -> DataFrame:
    """Return each user's sittings with `sitting_start`, `sitting_end` and the session count."""
    sittings = _consolidate_changes(warehouse.read(SITTING_CHANGES))
    return sittings.withColumnsRenamed(
        {"start_ts": "sitting_start", "end_ts": "sitting_end"}
    )


def _outage_bounds_by_title(tickets: DataFrame) -> DataFrame:
    """Return each title's earliest outage start and latest end (null if any outage is ongoing)."""
    last_end = F.when(F.every(F.isnotnull("ended_at")), F.max("ended_at"))
    bounds = F.min("began_at").alias("began_at"), last_end.alias("ended_at")
    return tickets.groupBy("movie_title").agg(*bounds)


def _filter_overlapping_sessions(
    sessions: DataFrame, outage_bounds: DataFrame
) -> DataFrame:
    """Keep sessions that overlap their title's range in `outage_bounds` (one row per title)."""
    overlaps = "end_ts > began_at AND (ended_at IS NULL OR start_ts < ended_at)"
    return (
        skew_join(sessions, outage_bounds, ["movie_title"])
        .filter(overlaps)
        .select(*sessions.columns)
    )


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the additions and retractions for each sitting, dropping those that net to zero."""
    grouped = changes.groupBy("user_email", "start_ts", "end_ts")
    return grouped.agg(F.sum("sessions").alias("sessions")).filter(
        F.col("sessions") != 0
    )
