"""Daily totals per movie, updated incrementally with each delivery of sessions."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.times import calendar_day
from viewlake.operators.skew import skew_join
from viewlake.periods import Period
from viewlake.schemas import Table
from viewlake.scratch import holding
from viewlake.sources.tables import Tables, open_tables
from viewlake.sources.warehouse import Warehouse

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "start_date": "date",
        "movie_title": "string",
        "sessions": "bigint",
        "viewers": "bigint",
        "size_mb": "double",
        "last_delivery": "date",
    },
    partition_by=("start_date",),
)
GROUP_KEYS = ["start_date", "movie_title"]

# The first delivery to load incrementally rather than as part of the initial backfill.
FIRST_DELIVERY_DATE = date(2022, 1, 3)


def build_totals(tables: Tables, warehouse: Warehouse, max_delivery: date) -> None:
    """Compute totals for all days from deliveries up to and including `max_delivery`."""
    warehouse.replace_partitions(
        DAILY_TOTALS, _totals(_get_sessions_through(tables, max_delivery))
    )


def update_totals_for_delivery(
    tables: Tables, warehouse: Warehouse, night: date
) -> None:
    """Update totals for every start date in a delivery, including late-arriving sessions.

    Distinct viewer counts are not additive, so each affected (date, title) group is recomputed.
    Other titles on those dates are carried over, and other partitions are neither read nor written.
    Reprocessing any delivery, even an old one, is idempotent. An affected date with no stored
    totals, for example after an interrupted write, is recomputed in full.
    """
    incoming_df = (
        tables.sessions("delivery", *GROUP_KEYS)
        .dropna()
        .filter(F.col("delivery") == night)
    )
    with holding() as persist:
        affected_keys = persist(incoming_df.select(*GROUP_KEYS).distinct())
        days = {
            day for (day,) in affected_keys.select("start_date").distinct().collect()
        }
        if not days:
            return
        existing_df = warehouse.read(DAILY_TOTALS).filter(_start_date_in(days))
        watermarks = dict(
            existing_df.groupBy("start_date").agg(F.max("last_delivery")).collect()
        )
        max_delivery = max([night, *watermarks.values()])
        sessions = _get_sessions_through(
            tables, max_delivery, Period.days(min(days), max(days))
        )
        affected_df = skew_join(
            sessions.filter(_start_date_in(watermarks)),
            affected_keys,
            GROUP_KEYS,
            "left_semi",
        )
        affected_df = affected_df.unionByName(
            sessions.filter(_start_date_in(days - set(watermarks)))
        )
        unchanged_df = existing_df.join(affected_keys, GROUP_KEYS, "left_anti")
        warehouse.replace_partitions(
            DAILY_TOTALS, unchanged_df.unionByName(_totals(affected_df))
        )


def refresh_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    first_night: date = FIRST_DELIVERY_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill totals from deliveries before `first_night`, then apply the rest in date order."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    build_totals(tables, warehouse, first_night - timedelta(days=1))
    deliveries = (
        tables.sessions("delivery").filter(F.col("delivery") >= first_night).distinct()
    )
    for (delivery,) in sorted(deliveries.collect()):
        update_totals_for_delivery(tables, warehouse, delivery)
    return warehouse.read(DAILY_TOTALS)


def _start_date_in(days: Iterable[date]) -> Column:
    return F.col("start_date").isin([calendar_day(day) for day in days])


def _get_sessions_through(
    tables: Tables, max_delivery: date, started: Period | None = None
) -> DataFrame:
    sessions = tables.sessions(
        *GROUP_KEYS, "user_email", "size_mb", "delivery", started=started
    )
    return sessions.filter(F.col("delivery") <= max_delivery).dropna(subset=GROUP_KEYS)


def _totals(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_email").alias("viewers"),
        F.sum("size_mb").alias("size_mb"),
        F.max("delivery").alias("last_delivery"),
    )
