"""Data quality reports: key violations, invalid values and duplicates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlake.functions.measures import percentage
from viewlake.functions.times import calendar_day
from viewlake.operators.documents import explode_distinct_titles
from viewlake.operators.keys import (
    find_orphan_keys,
    validate_primary_key,
    anti_join_aggregated,
)
from viewlake.schemas import SESSION_FEED
from viewlake.sources.tables import StagedTables, open_tables


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the null and duplicate names in each staged vendor delivery.

    `versions` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    staged = StagedTables(spark, data_dir)
    books = _find_invalid_snapshot_keys("books", staged.read("book_snapshots"), "name")
    authors = _find_invalid_snapshot_keys(
        "authors", staged.read("author_snapshots"), "metadata.name"
    )
    return books.unionByName(authors)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the session emails that have no matching user."""
    tables = open_tables(spark, data_dir)
    session_emails = (
        tables.sessions("user_email", "delivery")
        .filter(F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(F.count("*").alias("sessions"), *_delivery_range())
    )
    return anti_join_aggregated(
        session_emails, F.col("user_email"), tables.users().select("email")
    )


def check_unenforced_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan keys that reports drop in joins with no foreign key constraint."""
    tables = open_tables(spark, data_dir)
    streamed = tables.sessions("movie_title")
    reviews = tables.reviews()
    books = tables.books()
    reviewed = reviews.select(explode_distinct_titles("movies")).distinct()
    orphans_by_link = {
        "stream_movie": find_orphan_keys(streamed, tables.movies().select("title")),
        "stream_review": find_orphan_keys(streamed, reviewed, F.upper("value")),
        "review_book": find_orphan_keys(
            reviews.select(F.explode("books")), books.select(F.upper("name"))
        ),
        "book_author": find_orphan_keys(books.select("author"), tables.author_names()),
    }
    labelled_dfs = (
        df.select(F.lit(link).alias("link"), "*")
        for link, df in orphans_by_link.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def repair_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for session titles and emails that fail to match due to case or padding.

    Returns one row per orphan key. `proposal` is set only when `candidates` is exactly 1, to
    avoid attributing a session to the wrong account.
    """
    tables = open_tables(spark, data_dir)
    title_repairs = _suggest_key_repairs(
        tables.sessions("movie_title"), tables.movies().select("title")
    )
    email_repairs = _suggest_key_repairs(
        tables.sessions("user_email"), tables.users().select("email")
    )
    return title_repairs.unionByName(email_repairs)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative percentage of each day's sessions received per contributing delivery.

    This shows how many nights to wait for late data before a day's metrics are reliable.
    """
    day_window = Window.partitionBy("start_date")
    cumulative_sessions = F.sum("sessions").over(day_window.orderBy("delivery"))
    return (
        open_tables(spark, data_dir)
        .sessions("start_date", "delivery")
        .dropna()
        .groupBy(
            "start_date",
            "delivery",
            F.datediff("delivery", "start_date").alias("nights"),
        )
        .agg(F.count("*").alias("sessions"))
        .withColumn(
            "arrived_percentage",
            percentage(cumulative_sessions, F.sum("sessions").over(day_window)),
        )
    )


def book_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged book snapshot with the previous one to detect bad snapshots.

    Counts the `books` with a valid primary key, and those inserted (`appeared`), updated
    (`changed`) or deleted (`vanished`). All books in the first snapshot count as inserted.
    """
    staged = StagedTables(spark, data_dir)
    delivery_dates = F.array(
        *map(calendar_day, staged.deliveries("book_snapshots"))
    ).cast("array<date>")
    books = validate_primary_key(
        staged.read("book_snapshots"), "name", within=["delivery"]
    ).sound
    attributes = F.struct("pages", "author", "publisher")
    next_delivery = F.get(
        delivery_dates, F.array_position(delivery_dates, F.col("delivery")).cast("int")
    )
    current = books.select("name", "delivery", attributes.alias("new"))
    previous = books.select(
        "name", next_delivery.alias("delivery"), attributes.alias("old")
    ).dropna()
    return (
        current.join(previous, ["name", "delivery"], "full")
        .groupBy("delivery")
        .agg(
            F.count("new").alias("books"),
            F.count_if(F.col("old").isNull()).alias("appeared"),
            F.count_if(F.col("old") != F.col("new")).alias("changed"),
            F.count_if(F.col("new").isNull()).alias("vanished"),
        )
    )


def session_quality_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid timestamps, negative durations, missing sizes and late rows per delivery.

    A row is late when it arrives more than one day after the session's end date.
    """
    sessions = open_tables(spark, data_dir).sessions(
        "delivery", "size_mb", "start_ts", "end_ts"
    )
    start, end = F.col("start_ts"), F.col("end_ts")
    return sessions.groupBy("delivery").agg(
        F.count("*").alias("sessions"),
        F.count_if(start.isNull()).alias("bad_start"),
        F.count_if(end.isNull()).alias("bad_end"),
        F.count_if(end < start).alias("negative_duration"),
        F.count_if(F.col("size_mb").isNull()).alias("missing_size"),
        F.count_if(F.datediff("delivery", end.cast("date")) > 1).alias("late"),
        F.min(start).alias("first_start"),
        F.max(start).alias("last_start"),
    )


def repeated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sessions within or across deliveries.

    Counting deliveries with `collect_set` needs only one shuffle, and the set size is bounded
    by the number of delivery dates.
    """
    feed_columns = list(SESSION_FEED.columns)
    return (
        open_tables(spark, data_dir)
        .sessions(*feed_columns, "delivery")
        .groupBy(*feed_columns)
        .agg(
            F.count("*").alias("copies"),
            F.size(F.collect_set("delivery")).cast("bigint").alias("deliveries"),
            *_delivery_range(),
        )
        .filter(F.col("copies") > 1)
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four flat feeds, to decide what to drop and what to fill."""
    tables = open_tables(spark, data_dir)
    feeds = {
        "users": tables.users(),
        "movies": tables.movies(),
        "streams": tables.sessions(*SESSION_FEED.columns, "delivery"),
        "books": tables.books(),
    }
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in feeds.items())
    )


def _find_invalid_snapshot_keys(feed: str, snapshots: DataFrame, key: str) -> DataFrame:
    row = F.struct(*snapshots.columns).alias("row")
    return (
        snapshots.groupBy("delivery", F.col(key).alias("name"), row)
        .agg(F.count("*").alias("copies"))
        .groupBy("delivery", "name")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("name").isNull() | (F.col("row_count") > 1))
        .select(F.lit(feed).alias("feed"), "*")
    )


def _suggest_key_repairs(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    candidates = (
        parent_keys.toDF("known")
        .groupBy(F.upper(F.trim("known")).alias("cleaned"))
        .agg(F.count("*").alias("candidates"), F.min("known").alias("known"))
    )
    orphans = find_orphan_keys(child_keys, parent_keys).withColumn(
        "cleaned", F.upper(F.trim("value"))
    )
    return orphans.join(candidates, "cleaned", "left").select(
        F.lit(child_keys.columns[0]).alias("column_name"),
        "value",
        F.col("occurrences").alias("sessions"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("known")).alias("proposal"),
    )


def _delivery_range() -> list[Column]:
    return [
        F.min("delivery").alias("first_delivery"),
        F.max("delivery").alias("last_delivery"),
    ]


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row of statistics per column in a single scan, even if the table is empty."""
    column_profiles = F.array(
        *(_profile_column(name, dtype) for name, dtype in df.dtypes)
    )
    summary = df.agg(column_profiles.alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _profile_column(name: str, dtype: str) -> Column:
    is_string = dtype == "string"
    blank_count = F.count_if(F.trim(name) == "") if is_string else F.lit(None)
    max_length = F.max(F.length(name)) if is_string else F.lit(None)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(name)).alias("missing"),
        F.count_distinct(name).alias("distinct_values"),
        blank_count.cast("bigint").alias("blank"),
        max_length.cast("int").alias("max_length"),
    )
