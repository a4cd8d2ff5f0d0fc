"""Answer all six business questions in one run and publish the report as one row per month."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.loads.backfill import as_warehouse
from viewlake.periods import Period
from viewlake.plans import questions
from viewlake.schemas import JSON_FEEDS, MOVIE_FEED, SESSION_FEED, Table
from viewlake.sources.warehouse import Warehouse

REPORTED_FEEDS = (MOVIE_FEED, SESSION_FEED, *JSON_FEEDS)

MONTHLY_ANSWERS = Table(
    "monthly_answers",
    {
        "month": "date",
        "percentage": "double",
        "affected_users": "bigint",
        "movies": "bigint",
        "average_duration": "double",
        "median_size_gb": "double",
        "users": "bigint",
    },
    partition_by=("month",),
)


def publish_answers(
    warehouse: Warehouse, month: date, title: str, outage: Period, nationality: str
) -> DataFrame:
    """Answer the six questions from the warehouse and overwrite the month's partition."""
    spark, root = warehouse.spark, warehouse.root
    month = month.replace(day=1)
    answers = (
        questions.book_based_share(spark, root),
        questions.outage_affected_users(spark, root, title=title, outage=outage),
        questions.adapted_movie_count(
            spark, root, nationality=nationality, month=month
        ),
        questions.average_duration(spark, root),
        questions.median_size_gb(spark, root),
        questions.half_watched_users(spark, root, month=month),
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), answers
    )
    report_df = union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))
    warehouse.replace_partition(MONTHLY_ANSWERS, report_df, month)
    return warehouse.read_partition(MONTHLY_ANSWERS, month).drop("month")


def monthly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    title: str = defaults.OUTAGE_TITLE,
    outage: Period = defaults.OUTAGE,
    nationality: str = defaults.NATIONALITY,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish a month's answers to the six business questions as originally specified.

    If `data_dir` is a warehouse, the answers are published there. Otherwise, its staging tables
    are first loaded into flat tables in `warehouse_dir`.
    """
    warehouse = as_warehouse(spark, data_dir, REPORTED_FEEDS, warehouse_dir)
    return publish_answers(warehouse, month, title, outage, nationality)
