"""Usage reports by title, account, day and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.measures import mb_to_gb
from viewlake.functions.times import epoch_seconds
from viewlake.operators.ranks import exact_medians, top_per_group
from viewlake.operators.spans import count_concurrent_spans
from viewlake.plans.links import mark_book_based
from viewlake.sources.tables import open_tables

# The grains of `usage_rollup`, in the order of Spark's grouping ids.
GRAINS = ("date_language", "date", "language", "total")


def viewer_movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, duration and size per movie and user, sorted by both with nulls last."""
    group_keys = ["movie_title", "user_email"]
    return (
        open_tables(spark, data_dir)
        .sessions(*group_keys, "duration_s", "size_mb")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sessions"),
            F.sum("duration_s").alias("duration_s"),
            F.sum("size_mb").alias("size_mb"),
        )
        .orderBy(*(F.asc_nulls_last(name) for name in group_keys))
    )


def title_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per title, including unwatched movies and titles not in the catalogue."""
    tables = open_tables(spark, data_dir)
    title_stats = (
        tables.sessions("movie_title", "user_email", "duration_s")
        .filter(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_email").alias("viewers"),
            F.avg("duration_s").alias("average_duration"),
        )
    )
    median_sizes = exact_medians(
        tables.sessions("movie_title", "size_mb"), "size_mb", "movie_title"
    )
    catalogue = tables.movies().select("title", F.lit(True).alias("in_catalogue"))
    streamed = title_stats.join(median_sizes, "movie_title", "left").withColumnRenamed(
        "movie_title", "title"
    )
    return (
        catalogue.join(streamed, "title", "full")
        .withColumn("median_size_gb", mb_to_gb(F.col("median")))
        .drop("median")
        .fillna({"in_catalogue": False, "sessions": 0, "viewers": 0})
    )


def viewer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's usage and top language, including accounts with no sessions."""
    tables = open_tables(spark, data_dir)
    sessions = tables.sessions("user_email", "movie_title", "start_ts", "duration_s")
    per_user_title = (
        sessions.filter(F.col("user_email").isNotNull())
        .groupBy(F.col("user_email").alias("email"), "movie_title")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("duration_s").alias("duration_s"),
            F.max("start_ts").alias("last_start"),
        )
        .withColumn("titles", F.col("movie_title").isNotNull().cast("bigint"))
    )
    metric_columns = ["sessions", "titles", "duration_s"]
    agg_exprs = [F.sum(name).alias(name) for name in metric_columns]
    agg_exprs.append(F.max("last_start").alias("last_start"))
    language = F.col("original_language")
    language_sort_key = F.when(
        language.isNotNull(), F.struct(-F.col("sessions"), language)
    )
    per_user = (
        tables.with_movie(per_user_title, "original_language", how="left")
        .groupBy("email", language)
        .agg(*agg_exprs)
        .groupBy("email")
        .agg(
            *agg_exprs,
            F.min(language_sort_key)["original_language"].alias("top_language")
        )
    )
    return (
        tables.users()
        .select("email")
        .join(per_user, "email", "left")
        .fillna(0, metric_columns)
    )


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, viewers, duration and size by day and language, with all subtotals."""
    tables = open_tables(spark, data_dir)
    sessions = tables.sessions(
        "movie_title", "user_email", "start_date", "duration_s", "size_mb"
    ).filter(F.col("start_date").isNotNull())
    cube = (
        tables.with_movie(sessions, "original_language", how="left")
        .cube("start_date", "original_language")
        .agg(
            F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
            F.count("*").alias("sessions"),
            F.count_distinct("user_email").alias("viewers"),
            F.avg("duration_s").alias("average_duration"),
            mb_to_gb(F.sum("size_mb")).alias("size_gb"),
        )
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))


def top_titles_daily(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each day's top titles by distinct viewers, flagging those based on a book."""
    tables = open_tables(spark, data_dir)
    viewer_counts = (
        tables.sessions("start_date", "movie_title", "user_email")
        .dropna()
        .groupBy("start_date", "movie_title")
        .agg(F.count_distinct("user_email").alias("viewers"))
    )
    order_by = [F.desc("viewers"), F.asc("movie_title")]
    top_titles = mark_book_based(
        tables, top_per_group(viewer_counts, ["start_date"], order_by, places)
    )
    return top_titles.select(
        "start_date", "place", "movie_title", "viewers", "book_based"
    )


def simultaneous_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with overlapping sessions, a sign of account sharing or sessions left open.

    Sessions are deduplicated first so that duplicates do not count as overlaps.
    """
    tables = open_tables(spark, data_dir)
    sessions = (
        tables.sessions("user_email", "movie_title", "start_ts", "end_ts")
        .filter(F.col("user_email").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
        .distinct()
    )
    # Total overlap duration is sum(overlap ends) - sum(overlap starts), so count end timestamps
    # as positive and start timestamps as negative.
    was_concurrent = F.col("before") > 1
    is_concurrent = F.col("after") > 1
    signed_epoch_s = epoch_seconds(F.col("at")) * (
        was_concurrent.cast("int") - is_concurrent.cast("int")
    )
    return (
        count_concurrent_spans(
            sessions, "user_email", keys_like=tables.sessions("user_email")
        )
        .filter(was_concurrent | is_concurrent)
        .groupBy("user_email")
        .agg(
            F.max("after").alias("peak_sessions"),
            F.sum(signed_epoch_s).alias("overlap_s"),
        )
    )
