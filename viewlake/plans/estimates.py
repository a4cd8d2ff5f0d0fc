"""Approximate reports based on bounded-size sketches, for when exact reports are too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import mb_to_gb
from viewlake.operators.skew import skew_join
from viewlake.periods import Period
from viewlake.plans.links import linked_pairs, with_books
from viewlake.plans.watching import WEEK_DAYS, report_dates
from viewlake.schemas import Table
from viewlake.scratch import materialize
from viewlake.sources.tables import Tables, open_tables
from viewlake.sources.warehouse import Warehouse

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog precisions (log2 of the bucket count), with standard errors of about 0.8% and 1.6%.
DAILY_SKETCH_BITS = 14
MOVIE_SKETCH_BITS = 12

DAILY_SUMMARIES = Table(
    "daily_summaries",
    {
        "start_date": "date",
        "sessions": "bigint",
        "viewers": "binary",
        "titles": "binary",
    },
)


def approx_median_size_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median session size in gigabytes, in one pass."""
    median = F.percentile_approx("size_mb", 0.5, QUANTILE_ACCURACY)
    sizes = open_tables(spark, data_dir).sessions("size_mb")
    return sizes.agg(
        F.count("size_mb").alias("sized_sessions"),
        mb_to_gb(median).alias("median_size_gb"),
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p90 and p99 session durations, to show the spread that an average hides."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("duration_s").cast("double"),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    daily_stats = (
        open_tables(spark, data_dir)
        .sessions("start_date", "duration_s")
        .dropna()
        .groupBy("start_date")
        .agg(F.count("*").alias("sessions"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(f"p{p}_s")
        for index, p in enumerate(percentiles)
    )
    return daily_stats.select("start_date", "sessions", *percentile_cols)


def store_daily_summaries(tables: Tables, warehouse: Warehouse, period: Period) -> None:
    """Overwrite the summaries for `period`, which must cover whole days, preserving all other days."""
    new_summaries = (
        tables.sessions("start_date", "user_email", "movie_title", started=period)
        .groupBy("start_date")
        .agg(
            F.count("*").alias("sessions"),
            _build_hll_sketch("user_email", DAILY_SKETCH_BITS).alias("viewers"),
            _build_hll_sketch("movie_title", DAILY_SKETCH_BITS).alias("titles"),
        )
    )
    unchanged_summaries = warehouse.read(DAILY_SUMMARIES).filter(
        ~period.holds_day("start_date")
    )
    warehouse.replace(DAILY_SUMMARIES, unchanged_summaries.unionByName(new_summaries))


def approx_rolling_viewers(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    days: int = WEEK_DAYS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct viewers and titles over a rolling `days`-day window from stored daily summaries."""
    period = Period.month(month)
    warehouse = Warehouse(spark, warehouse_dir)
    lookback = period.last_days(period.length.days + days - 1)
    store_daily_summaries(open_tables(spark, data_dir), warehouse, lookback)
    window_end_dates = F.sequence("start_date", F.date_add("start_date", days - 1))
    rolling_stats = (
        warehouse.read(DAILY_SUMMARIES)
        .withColumn("report_date", F.explode(window_end_dates))
        .filter(period.holds_day("report_date"))
        .groupBy("report_date")
        .agg(
            F.sum("sessions").alias("sessions"),
            _estimate_distinct_count("viewers"),
            _estimate_distinct_count("titles"),
        )
    )
    return (
        report_dates(spark, period).join(rolling_stats, "report_date", "left").fillna(0)
    )


def approx_author_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct viewers across all adaptations of each author's books.

    A popular movie is joined to each of its many authors as one small sketch, not one row per viewer.
    """
    tables = open_tables(spark, data_dir)
    # Spark estimates a sketch at a few bytes, so materialize to get accurate sizes before the join.
    viewer_sketches = materialize(
        tables.sessions("movie_title", "user_email")
        .filter(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(_build_hll_sketch("user_email", MOVIE_SKETCH_BITS).alias("viewers"))
        .select(F.upper("movie_title").alias("movie"), "viewers")
    )
    books = tables.books().select("name", "author").filter(F.col("author").isNotNull())
    adaptations = (
        with_books(linked_pairs(tables), books).select("author", "movie").distinct()
    )
    return (
        skew_join(adaptations, viewer_sketches, ["movie"])
        .groupBy("author")
        .agg(F.count("*").alias("movies"), _estimate_distinct_count("viewers"))
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the titles and accounts that have at least `share` of all sessions.

    The first pass finds candidates using a fixed number of counters and the second counts only
    those, so the long tail of values is never shuffled.
    """
    col_names = ["movie_title", "user_email"]
    sessions = open_tables(spark, data_dir).sessions(*col_names)
    candidates = sessions.freqItems(col_names, share / 2).first()
    total_sessions = sessions.count()
    candidate_cols = (
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(col_names, candidates, strict=True)
    )
    return (
        sessions.select(*candidate_cols)
        .unpivot([], col_names, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("sessions"))
        .filter(F.try_divide("sessions", F.lit(total_sessions)) >= share)
    )


def _build_hll_sketch(col_name: str, precision: int) -> Column:
    """Build an HLL sketch of non-null values, hashed first so Spark does not skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), precision
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge the HLL sketches in `sketch_col` and estimate their combined distinct count.

    The estimate of a sketch that was never merged depends on insertion order. Merging it with
    itself makes the estimate depend only on the set of values.
    """
    merged_sketch = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
        sketch_col
    )
