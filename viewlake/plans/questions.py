"""Reports for the six recurring business questions.

Four of them have two variants. The established reports (`outage_sessions`,
`adaptations_by_nationality`, `mean_size_gb`, `half_watched_sessions`) preserve the historically
published metric definitions. Their counterparts (`outage_affected_users`,
`adapted_movie_count`, `median_size_gb`, `half_watched_users`) answer the question as stated.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import (
    mb_to_gb,
    movie_seconds,
    percentage,
    reaches_watch_share,
)
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators.ranks import exact_median
from viewlake.operators.skew import skew_join
from viewlake.periods import Period
from viewlake.plans.links import mark_book_based, with_titles
from viewlake.sources.tables import Tables, open_tables


def book_based_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of distinct streamed titles that are based on books."""
    tables = open_tables(spark, data_dir)
    titles = tables.sessions("movie_title").dropna().distinct()
    share = percentage(F.count_if("book_based"), F.count("*"))
    return mark_book_based(tables, titles).agg(share.alias("percentage"))


def outage_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = defaults.OUTAGE_TITLE,
    outage: Period = defaults.OUTAGE,
) -> DataFrame:
    """List the matching user for each session of the title that started during the outage."""
    tables = open_tables(spark, data_dir)
    sessions = tables.sessions("movie_title", "user_email", started=outage)
    emails = sessions.filter(F.col("movie_title") == title).select("user_email")
    users = tables.users().withColumnRenamed("email", "user_email")
    session_users = skew_join(emails, users, ["user_email"])
    return session_users.select("first_name", "last_name", "user_email")


def outage_affected_users(
    spark: SparkSession,
    data_dir: str,
    *,
    title: str = defaults.OUTAGE_TITLE,
    outage: Period = defaults.OUTAGE,
) -> DataFrame:
    """Count distinct users watching the title during the outage, even if they started earlier."""
    sessions = open_tables(spark, data_dir).sessions(
        "movie_title", "user_email", "end_ts", started=Period.before(outage.end)
    )
    is_affected = (F.col("movie_title") == title) & (
        F.col("end_ts") > timestamp_ntz_literal(outage.start)
    )
    return sessions.filter(is_affected).agg(
        F.count_distinct("user_email").alias("affected_users")
    )


def adaptations_by_nationality(
    spark: SparkSession,
    data_dir: str,
    *,
    nationality: str = defaults.NATIONALITY,
    month: date = defaults.MONTH,
) -> DataFrame:
    """List the month's streamed movies with their books by authors of the given nationality.

    The cutoff is 23:59 on the last day of the month.
    """
    tables = open_tables(spark, data_dir)
    adaptations = _streamed_adaptations(
        tables, nationality, _trim_last_minute(Period.month(month))
    )
    return adaptations.select("movie_title", "movie", "book").orderBy("movie_title")


def adapted_movie_count(
    spark: SparkSession,
    data_dir: str,
    *,
    nationality: str = defaults.NATIONALITY,
    month: date = defaults.MONTH,
) -> DataFrame:
    """Count the month's streamed movies based on books by authors of the given nationality."""
    adaptations = _streamed_adaptations(
        open_tables(spark, data_dir), nationality, Period.month(month)
    )
    return adaptations.agg(F.count_distinct("movie_title").alias("movies"))


def average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session duration in seconds, including negative values and outliers."""
    sessions = open_tables(spark, data_dir).sessions("duration_s")
    return sessions.agg(F.avg("duration_s").alias("average_duration"))


def mean_size_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session size in gigabytes, treating null sizes as zero.

    The column keeps its published name, `median_size`, for backward compatibility.
    """
    mean = F.try_divide(F.sum("size_mb"), F.count("*"))
    sizes = open_tables(spark, data_dir).sessions("size_mb")
    return sizes.agg(mb_to_gb(mean).alias("median_size"))


def median_size_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of the non-null session sizes, in gigabytes."""
    median = exact_median(open_tables(spark, data_dir).sessions("size_mb"), "size_mb")
    return median.select(mb_to_gb(F.col("median")).alias("median_size_gb"))


def half_watched_sessions(
    spark: SparkSession, data_dir: str, *, month: date = defaults.MONTH, days: int = 7
) -> DataFrame:
    """Count sessions longer than half the movie's runtime in the month's last `days` days.

    The cutoff is 23:59 on the last day of the month, and sessions without a user are excluded.
    The column keeps its published name, `users_watched_50`, although users are not deduplicated.
    """
    tables = open_tables(spark, data_dir)
    period = _trim_last_minute(Period.month(month).last_days(days))
    half_watched = _sessions_with_movie_duration(tables, period).filter(
        F.col("duration_s") > movie_seconds(0.5)
    )
    return half_watched.agg(F.count("user_email").alias("users_watched_50"))


def half_watched_users(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    days: int = 7,
    share: float = 0.5,
) -> DataFrame:
    """Count users with a session of at least `share` of a movie in the month's last `days` days."""
    sessions = _sessions_with_movie_duration(
        open_tables(spark, data_dir), Period.month(month).last_days(days)
    )
    return sessions.filter(reaches_watch_share(share)).agg(
        F.count_distinct("user_email").alias("users")
    )


def _trim_last_minute(period: Period) -> Period:
    return Period(period.start, period.end - timedelta(minutes=1))


def _sessions_with_movie_duration(tables: Tables, period: Period) -> DataFrame:
    sessions = tables.sessions(
        "movie_title", "user_email", "duration_s", started=period
    )
    return tables.with_movie(sessions, "duration_mins", started=period)


def _streamed_adaptations(
    tables: Tables, nationality: str, period: Period
) -> DataFrame:
    """Pair each `movie_title` started in the period with its books by authors of `nationality`.

    Join inputs are deduplicated first to avoid fan-out.
    """
    authors = (
        tables.nationalities().filter(F.col("label") == nationality).select("author")
    )
    books = skew_join(
        tables.books().select("name", "author"),
        authors.distinct(),
        ["author"],
        "left_semi",
    )
    book_keys = books.select(F.upper("name").alias("book"))
    movie_book_pairs = skew_join(
        tables.cited_together(), book_keys, ["book"], "left_semi"
    ).distinct()
    titles = tables.sessions("movie_title", started=period).distinct()
    return with_titles(movie_book_pairs, titles, "movie_title")
