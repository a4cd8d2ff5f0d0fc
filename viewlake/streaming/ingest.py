"""Streaming session ingestion that processes each file, or each distinct session, exactly once."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.loads.feeds import store_sessions
from viewlake.operators.keys import anti_join_aggregated
from viewlake.operators.sessions import parse_sessions
from viewlake.schemas import DELIVERY_COLUMNS, SESSION_FEED, Table
from viewlake.scratch import holding
from viewlake.sources.csv_files import (
    BROADCAST_HEADERS,
    QUOTED_CSV,
    file_lines,
    parse_files,
)
from viewlake.sources.landing import DELIVERY_PREFIX, Landing
from viewlake.sources.tables import LoadedTables
from viewlake.sources.warehouse import Warehouse
from viewlake.streaming.job import BATCH_ID_COLUMNS, StreamJob

# Limiting the files per micro-batch bounds the size of all per-file broadcast data.
FILES_PER_BATCH = BROADCAST_HEADERS

DISTINCT_SESSIONS = Table(
    "distinct_sessions",
    SESSION_FEED.columns | BATCH_ID_COLUMNS,
    partition_by=("batch_id",),
)
REJECTED_FILES = Table(
    "rejected_files",
    DELIVERY_COLUMNS | {"file_name": "string", "reason": "string"} | BATCH_ID_COLUMNS,
    partition_by=("batch_id",),
)

log = logging.getLogger(__name__)


def ingest_deliveries(landing: Landing, warehouse: Warehouse) -> StreamJob:
    """Append each new session CSV file to the sessions table, without key validation.

    Files are read with the landing folder's CSV settings. NaN sizes are allowed, and a corrupt
    file fails the job. Files are tracked by full path, so names may be reused in later
    deliveries, and a file added to an earlier delivery is appended like any other.
    """

    def write_batch(sessions: DataFrame, batch_id: int) -> None:
        store_sessions(
            warehouse,
            sessions.withColumns(_source_file_columns()),
            f"ingest-{batch_id}",
        )

    def parse_and_write_batch(lines: DataFrame, batch_id: int) -> None:
        with holding() as persist:
            records = parse_files(
                lines, SESSION_FEED, FILES_PER_BATCH, non_finite=True, hold=persist
            )
            write_batch(_fail_on_corrupt_records(records), batch_id)

    if not landing.multiline_csv:
        return StreamJob(
            "ingest", warehouse, _read_line_stream(landing), parse_and_write_batch
        )
    reader = landing.spark.readStream.options(**QUOTED_CSV, mode="FAILFAST")
    csv_stream = reader.csv(
        _delivery_glob(landing), SESSION_FEED.ddl, recursiveFileLookup=True
    )
    with_file_name = csv_stream.withColumn("file_name", F.col("_metadata.file_path"))
    return StreamJob("ingest", warehouse, with_file_name, write_batch)


def watch_session_files(landing: Landing, warehouse: Warehouse) -> StreamJob:
    """Append valid session files as they arrive, and reject invalid ones without failing the job.

    Columns are mapped by each file's own header. A file that is malformed, or has an email missing
    from the users table at processing time, is recorded in `REJECTED_FILES` with the reason.
    """

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        with holding() as persist:
            records = persist(parse_files(lines, SESSION_FEED, FILES_PER_BATCH))
            file_emails = records.select("file_name", "user_email").dropna().distinct()
            known_emails = LoadedTables(warehouse).users().select("email")
            unknown_users = anti_join_aggregated(
                file_emails, F.col("user_email"), known_emails
            ).select("file_name", F.concat(F.lit("unknown user "), "user_email"))
            errors = (
                records.filter("status != 'ok'")
                .select("file_name", "status")
                .union(unknown_users)
            )
            rejected = persist(
                errors.groupBy("file_name").agg(F.min("status").alias("reason"))
            )
            rejection_report = rejected.withColumns(_source_file_columns())
            if count := warehouse.replace_partition(
                REJECTED_FILES, rejection_report, batch_id
            ):
                log.warning(
                    "rejected %s file(s), such as %s",
                    count,
                    rejection_report.first().asDict(),
                )
            valid_df = records.join(
                F.broadcast(rejected.drop("reason")), "file_name", "left_anti"
            )
            store_sessions(
                warehouse,
                valid_df.withColumns(_source_file_columns()),
                f"watch-{batch_id}",
            )

    return StreamJob(
        "watch_session_files", warehouse, _read_line_stream(landing), write_batch
    )


def summarise_delivered_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored session count and total megabytes per delivery and start date."""
    keys = ["delivery", "start_date"]
    sessions = LoadedTables(warehouse).sessions(*keys, "size_mb")
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("sessions"), F.sum("size_mb").alias("size_mb")
    )


def pass_distinct_sessions(sessions: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate sessions into `DISTINCT_SESSIONS`, no matter how late duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of a session to one task, whereas an aggregation
    combines them map-side. A session is new if it was first and last seen in the same batch.
    """
    columns = list(SESSION_FEED.columns)
    new_sessions = (
        parse_sessions(sessions, *columns)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    write_batch = partial(warehouse.replace_partition, DISTINCT_SESSIONS)
    return StreamJob("distinct_sessions", warehouse, new_sessions, write_batch)


def _delivery_glob(landing: Landing) -> str:
    return f"{landing.feed_folder(SESSION_FEED)}/{DELIVERY_PREFIX}*"


def _read_line_stream(landing: Landing) -> DataFrame:
    reader = landing.spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    return file_lines(
        reader.text(_delivery_glob(landing), lineSep="\n", recursiveFileLookup=True)
    )


def _fail_on_corrupt_records(records: DataFrame) -> DataFrame:
    """Add a lazy check that fails the write on any corrupt record, so nothing is committed."""
    failure = F.raise_error(F.concat_ws(" in ", "status", "file_name"))
    file_name = F.when(F.col("status") == "ok", F.col("file_name")).otherwise(failure)
    return records.withColumn("file_name", file_name)


def _source_file_columns() -> dict[str, Column]:
    """Extract the `delivery` date and delivery-relative `file_name` from the source file URL."""
    path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    pattern = rf"(?s).*/{SESSION_FEED.name}/{DELIVERY_PREFIX}([^/]+)/(.*)"
    delivery_date, file_name = (
        F.regexp_extract(path, pattern, group) for group in (1, 2)
    )
    return {"delivery": delivery_date.cast("date"), "file_name": file_name}
