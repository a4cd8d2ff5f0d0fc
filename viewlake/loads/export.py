"""Export tables to a relational database and reconcile the results.

If no `url` is passed or set in the Spark session config, jobs do a trial run against an
in-process database.
"""

from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.digests import digest
from viewlake.loads.backfill import as_warehouse
from viewlake.loads.feeds import LOAD_ORDER, FeedLoader
from viewlake.loads.nightly import NightlyLoad
from viewlake.loads.publishing import Publisher
from viewlake.loads.quarantine import quarantine
from viewlake.loads.vendor import SNAPSHOT_TABLES
from viewlake.operators.columns import create_literal_df
from viewlake.schemas import JSON_FEEDS, SESSION_FEED, VENDOR_TABLES, Table
from viewlake.scratch import holding
from viewlake.sources.database import ALL_ROWS, CONNECTIONS, Database, Layout
from viewlake.sources.landing import Landing
from viewlake.sources.tables import StagedTables, Tables, open_tables
from viewlake.sources.warehouse import Warehouse

URL_CONFIG_KEY = "spark.viewlake.export.url"

# Maps each exported table to the column whose distinct count is used for reconciliation.
SERVICE_KEYS = {"users": "email", "movies": "title", "streams": "movie_title"}
VENDOR_KEYS = {
    "books": "name",
    "authors": "name",
    "nationalities": "author",
    "reviews": "id",
    "reviews_books": "review_id",
    "reviews_movies": "review_id",
}

EXPORT_STATUS_SCHEMA = """delivery date, table_name string, status string,
    row_count bigint, has_primary_key boolean, refers_to string"""
VENDOR_CHANGES_SCHEMA = """table_name string, delivery date,
    rows_written bigint, rows_removed bigint, row_count bigint"""


def landing_to_database(
    landing: Landing, database: Database, warehouse: Warehouse
) -> DataFrame:
    """Load pending deliveries into the warehouse and publish them with key constraints.

    Feeds are validated and stored as in `load_all`, and archived only after they are published.
    Returns one row per processed delivery date for each of the nine tables, with the feed's
    `status` and the table's state in the database after that load.
    """
    publisher = Publisher(database)
    load = NightlyLoad(landing, warehouse, publisher=publisher)
    status_rows = []
    with closing(load.inspector.one_ahead(load.waiting_nights())) as deliveries:
        for delivery in deliveries:
            load.run(delivery)
            statuses = load.statuses(delivery)
            status_rows += [
                (
                    delivery,
                    table.name,
                    statuses[loader.feed.name],
                    *publisher.state(table),
                )
                for loader in load.loaders
                for table in loader.tables
            ]
    return create_literal_df(database.spark, status_rows, EXPORT_STATUS_SCHEMA)


def sync_vendor_delivery(
    staged: StagedTables, database: Database, delivery: date, warehouse: Warehouse
) -> list[tuple]:
    """Upsert one delivery of vendor snapshots directly into the database.

    Records with a null or duplicate key are quarantined in the warehouse. Records deleted by the
    vendor are retained. Returns `VENDOR_CHANGES_SCHEMA` rows for the feeds delivered on that date.
    """
    publisher = Publisher(database, VENDOR_TABLES)

    def sync_feed(loader: FeedLoader, records: DataFrame) -> list[tuple]:
        if records.isEmpty():
            return []
        valid_df, invalid_df = loader.screen(records.drop("delivery"))
        if loader.primary_key:
            quarantine(warehouse, loader.feed, invalid_df, F.lit(delivery))
        with holding() as persist:
            changes = publisher.merge(
                loader.tables, loader.split(valid_df, persist), night=delivery
            )
        return [
            (name, delivery, *change, database.count(name))
            for name, change in changes.items()
        ]

    return [
        change
        for loader, table in SNAPSHOT_TABLES.items()
        for change in sync_feed(
            loader(warehouse), staged.read(table).filter(F.col("delivery") == delivery)
        )
    ]


def sync_vendor_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    connections: int = CONNECTIONS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Apply all staged vendor snapshots to the database, oldest delivery first."""
    staged = StagedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    database = connect(spark, url, connections)
    changes = []
    for delivery in staged.deliveries(*SNAPSHOT_TABLES.values()):
        changes += sync_vendor_delivery(staged, database, delivery, warehouse)
    return create_literal_df(spark, changes, VENDOR_CHANGES_SCHEMA)


def export_with_keys(
    warehouse: Warehouse, database: Database, feeds: Sequence[Table]
) -> None:
    """Incrementally export feeds from a validated warehouse, declaring their key constraints."""
    table_groups = [loader.tables for loader in LOAD_ORDER if loader.feed in feeds]
    publisher = Publisher(
        database, [table for tables in table_groups for table in tables]
    )
    for tables in table_groups:
        publisher.publish(warehouse, tables)


def export_tables(
    tables: Tables,
    database: Database,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Overwrite users and movies, and append the sessions delivered in [`since`, `before`).

    The tables have no key constraints, so no rows are rejected. Sessions are written directly to
    the target table, replacing earlier exports of the same deliveries, so reruns are idempotent.
    """
    sessions = tables.sessions(*SESSION_FEED.columns, "delivery")
    conditions = [ALL_ROWS]
    if since:
        sessions = sessions.filter(F.col("delivery") >= since)
        conditions.append(f"\"delivery\" >= '{since}'")
    if before:
        sessions = sessions.filter(F.col("delivery") < before)
        conditions.append(f"\"delivery\" < '{before}'")
    for name, df in (("users", tables.users()), ("movies", tables.movies())):
        hashed_df = df.withColumn("digest", digest(df.columns))
        database.replace(hashed_df, name, Layout(index="digest"))
    database.create("streams", sessions.schema, Layout(index="delivery"))
    database.fill(sessions, "streams", " AND ".join(conditions))


def reconcile(database: Database, keys: Mapping[str, str]) -> DataFrame:
    """Read each table back and return its row count, distinct key count and total `size_mb`.

    Counts are computed in Spark because the database collation may treat distinct strings as equal.
    """

    def compute_metrics(table: str, key: str) -> DataFrame:
        df = database.read(table, "delivery" if table == "streams" else "digest")
        size = F.col("size_mb") if "size_mb" in df.columns else F.lit(None)
        return df.select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.sum(size.cast("double")).alias("total_size_mb"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_metrics(table, key) for table, key in keys.items()),
    )


def export_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    connections: int = CONNECTIONS,
    cutoff: date = defaults.MONTH_CLOSE,
) -> DataFrame:
    """Export the service tables in two batches: deliveries before the cutoff, then the rest."""
    database = connect(spark, url, connections)
    tables = open_tables(spark, data_dir)
    export_tables(tables, database, before=cutoff)
    export_tables(tables, database, since=cutoff)
    return reconcile(database, SERVICE_KEYS)


def export_vendor_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    connections: int = CONNECTIONS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export the vendor documents as six relational tables with key constraints."""
    database = connect(spark, url, connections)
    export_with_keys(
        as_warehouse(spark, data_dir, JSON_FEEDS, warehouse_dir), database, JSON_FEEDS
    )
    return reconcile(database, VENDOR_KEYS).drop("total_size_mb")


def connect(
    spark: SparkSession, url: str | None = None, connections: int = CONNECTIONS
) -> Database:
    """Connect to `url`, falling back to `URL_CONFIG_KEY` and then to a new in-process database."""
    if url := url or spark.conf.get(URL_CONFIG_KEY, None):
        return Database(spark, url, connections=connections)
    return Database.in_process(spark, connections)
