"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewlake.loads import export
from viewlake.loads.audit import audit_stored_keys
from viewlake.loads.monthly import monthly_report
from viewlake.loads.nightly import NightlyLoad
from viewlake.loads.publishing import Publisher
from viewlake.loads.snapshots import (
    author_history,
    book_history,
    snapshot_merge_authors,
    snapshot_merge_books,
    snapshot_merge_reviews,
)
from viewlake.loads.totals import update_totals_for_delivery
from viewlake.loads.vendor import LEDGER, load_vendor_night
from viewlake.models.faults import detect_logged_faults, detect_playback_faults
from viewlake.models.ratings import predict_review_rating
from viewlake.models.recommendations import recommend_movies
from viewlake.models.segments import viewer_segments
from viewlake.models.sessions import impute_session_size, predict_half_watched
from viewlake.operators.columns import create_literal_df
from viewlake.periods import Period
from viewlake.plans.catalog import REPORTS
from viewlake.schemas import CSV_FEEDS, JSON_FEEDS, OUTAGES
from viewlake.sources.database import CONNECTIONS, Database
from viewlake.sources.landing import Landing
from viewlake.sources.tables import LoadedTables, StagedTables
from viewlake.sources.warehouse import Warehouse
from viewlake.streaming import ingest, vendor, viewing
from viewlake.streaming.job import StreamJob, read_staging_stream

BATCH_JOBS = REPORTS | {
    job.__name__: job
    for job in (
        monthly_report,
        audit_stored_keys,
        snapshot_merge_books,
        snapshot_merge_authors,
        snapshot_merge_reviews,
        book_history,
        author_history,
        recommend_movies,
        predict_review_rating,
        impute_session_size,
        predict_half_watched,
        viewer_segments,
        detect_playback_faults,
        detect_logged_faults,
    )
}

# Parsers for command-line parameter values, keyed by annotated type.
PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: lambda text: Period(*map(datetime.fromisoformat, text.split("/"))),
    int: int,
    float: float,
}

STREAM_JOB_NAMES = (
    "ingest",
    "session-files",
    "distinct-sessions",
    "hourly-usage",
    "outage-notices",
    "watch-progress",
    "sittings",
    "books",
    "reviews",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if a delivery was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewlake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"viewlake {arguments.command}").getOrCreate()
    return arguments.handler(spark, arguments) or 0


def _load(spark: SparkSession, arguments: Namespace) -> int:
    """Load pending deliveries from a landing directory."""
    landing = Landing(spark, arguments.landing, multiline_csv=arguments.multiline_csv)
    publisher = (
        Publisher(_connect_database(spark, arguments)) if arguments.url else None
    )
    load = NightlyLoad(
        landing, Warehouse(spark, arguments.warehouse), publisher=publisher
    )
    if arguments.night:
        run = load.run_to_completion if arguments.quarantine else load.run
        return int(run(arguments.night) is not None)
    return int(bool(load.catch_up(quarantine_offenders=arguments.quarantine)))


def _vendor_night(spark: SparkSession, arguments: Namespace) -> None:
    """Load the staged vendor snapshots for one delivery date."""
    warehouse = Warehouse(spark, arguments.warehouse)
    load_vendor_night(
        StagedTables(spark, arguments.staging), warehouse, arguments.night
    )
    ledger = warehouse.read(LEDGER)
    ledger.filter(ledger.delivery == arguments.night).show()


def _totals(spark: SparkSession, arguments: Namespace) -> None:
    """Update the daily totals with the sessions from one delivery."""
    warehouse = _open_existing_warehouse(spark, arguments.warehouse)
    update_totals_for_delivery(LoadedTables(warehouse), warehouse, arguments.night)


def _export(spark: SparkSession, arguments: Namespace) -> None:
    """Publish users, movies and sessions to a relational database."""
    if arguments.keys and (arguments.since or arguments.before):
        raise SystemExit("--keys sends whatever the database lacks, and takes no dates")
    database = _connect_database(spark, arguments)
    warehouse = _open_existing_warehouse(spark, arguments.warehouse)
    if arguments.keys:
        export.export_with_keys(warehouse, database, CSV_FEEDS)
    else:
        export.export_tables(
            LoadedTables(warehouse), database, arguments.since, arguments.before
        )
    export.reconcile(database, export.SERVICE_KEYS).show()
    if arguments.vendor:
        export.export_with_keys(warehouse, database, JSON_FEEDS)
        export.reconcile(database, export.VENDOR_KEYS).show()


def _sync_vendor(spark: SparkSession, arguments: Namespace) -> None:
    """Sync changes from one delivery of staged vendor snapshots to a database."""
    staged = StagedTables(spark, arguments.staging)
    database = _connect_database(spark, arguments)
    warehouse = Warehouse(spark, arguments.warehouse)
    changes = export.sync_vendor_delivery(staged, database, arguments.night, warehouse)
    create_literal_df(spark, changes, export.VENDOR_CHANGES_SCHEMA).show()


def _outages(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the warehouse's outage tickets with the staged ones."""
    tickets = StagedTables(spark, arguments.staging).outages()
    Warehouse(spark, arguments.warehouse).replace(OUTAGES, tickets)


def _sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables, and show or store its result."""
    LoadedTables(_open_existing_warehouse(spark, arguments.warehouse)).register_views()
    _write_or_show(spark.sql(arguments.query), arguments.output)


def _run(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report or a model, and show or store its result."""
    job = BATCH_JOBS[arguments.job]
    _write_or_show(
        job(spark, arguments.data, **_parse_parameters(job, arguments.parameters)),
        arguments.output,
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job over incoming files in a source directory."""
    job = _build_stream_job(
        arguments.job, arguments.source, Warehouse(spark, arguments.warehouse)
    )
    if arguments.every:
        job.follow(arguments.every).awaitTermination()
    else:
        job.catch_up()


def _build_stream_job(name: str, source: str, warehouse: Warehouse) -> StreamJob:
    spark = warehouse.spark
    tables = LoadedTables(warehouse)
    if name == "ingest":
        return ingest.ingest_deliveries(Landing(spark, source), warehouse)
    if name == "session-files":
        return ingest.watch_session_files(Landing(spark, source), warehouse)
    if name == "books":
        return vendor.upsert_books(
            read_staging_stream(spark, source, "book_snapshots"), warehouse
        )
    if name == "reviews":
        return vendor.split_reviews(
            read_staging_stream(spark, source, "reviews"), warehouse
        )
    sessions = read_staging_stream(spark, source, "streams")
    if name == "outage-notices":
        return viewing.issue_outage_notices(
            sessions, tables.outages(), tables.users(), warehouse
        )
    if name == "watch-progress":
        return viewing.report_watch_progress(sessions, tables.movies(), warehouse)
    session_jobs = {
        "distinct-sessions": ingest.pass_distinct_sessions,
        "hourly-usage": viewing.track_hourly_usage,
        "sittings": viewing.join_sittings,
    }
    return session_jobs[name](sessions, warehouse)


def _connect_database(spark: SparkSession, arguments: Namespace) -> Database:
    return Database(spark, arguments.url, connections=arguments.connections)


def _open_existing_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open a warehouse, exiting if it is missing so a mistyped path is not read as empty tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists():
        raise SystemExit(f"{warehouse_dir} is no warehouse")
    return warehouse


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


def _parse_parameters(
    job: Callable[..., DataFrame], raw_params: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments using the job's type annotations."""
    job_params = inspect.signature(job).parameters.values()
    types = {
        param.name: param.annotation
        for param in job_params
        if param.kind is param.KEYWORD_ONLY
    }
    kwargs = {}
    for name, _, raw_value in (raw_param.partition("=") for raw_param in raw_params):
        if name not in types:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it takes {list(types)}"
            )
        try:
            kwargs[name] = PARAMETER_PARSERS.get(types[name], str)(raw_value)
        except (TypeError, ValueError) as error:
            raise SystemExit(f"cannot read {name}={raw_value}: {error}") from error
    return kwargs


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="viewlake")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[..., int | None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("landing")
    load_parser.add_argument("warehouse")
    load_parser.add_argument(
        "--night", type=date.fromisoformat, help="run only this night, even again"
    )
    load_parser.add_argument(
        "--quarantine", action="store_true", help="set bad keys aside and carry on"
    )
    load_parser.add_argument(
        "--multiline-csv", action="store_true", help="fields may hold line breaks"
    )
    load_parser.add_argument(
        "--database", dest="url", help="a JDBC URL to publish each feed to"
    )

    vendor_parser = add_command("vendor-night", _vendor_night)
    vendor_parser.add_argument("staging")
    vendor_parser.add_argument("warehouse")
    vendor_parser.add_argument("night", type=date.fromisoformat)

    totals_parser = add_command("totals", _totals)
    totals_parser.add_argument("warehouse")
    totals_parser.add_argument("night", type=date.fromisoformat)

    export_parser = add_command("export", _export)
    export_parser.add_argument("warehouse")
    export_parser.add_argument("url", help="a JDBC URL")
    export_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first delivery to export"
    )
    export_parser.add_argument(
        "--before", type=date.fromisoformat, help="the first one to leave out"
    )
    export_parser.add_argument(
        "--vendor", action="store_true", help="export the vendor's tables too"
    )
    export_parser.add_argument(
        "--keys", action="store_true", help="declare keys; send only what is new"
    )

    sync_parser = add_command("sync-vendor", _sync_vendor)
    sync_parser.add_argument("staging")
    sync_parser.add_argument(
        "warehouse", help="where records with bad keys are quarantined"
    )
    sync_parser.add_argument("url", help="a JDBC URL")
    sync_parser.add_argument("night", type=date.fromisoformat)
    for command_parser in (load_parser, export_parser, sync_parser):
        command_parser.add_argument("--connections", type=int, default=CONNECTIONS)

    outages_parser = add_command("outages", _outages)
    outages_parser.add_argument("staging")
    outages_parser.add_argument("warehouse")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=BATCH_JOBS, metavar="job", help=", ".join(BATCH_JOBS)
    )
    run_parser.add_argument("data", help="a warehouse or a folder of staging tables")
    run_parser.add_argument("parameters", nargs="*", metavar="name=value")
    for command_parser in (sql_parser, run_parser):
        command_parser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOB_NAMES)
    stream_parser.add_argument("source", help="the folder in which files arrive")
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )
    return parser
