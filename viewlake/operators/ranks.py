"""Skew-safe medians and rankings that never shuffle a large group into a single task."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewlake.operators.skew import transform_with_hot_key_split, skew_join

# Medians bucket values on a log scale; each bucket is about 0.4% wide.
BUCKETS_PER_LOG_UNIT = 256
# `rank_by_count` hashes items with the same count into this many buckets.
TIE_BUCKETS = 256


def exact_median(rows: DataFrame, value: str) -> DataFrame:
    """Compute the `median` of the non-null values, averaging the middle two for an even count.

    Spark's built-in `median` would hold all distinct values in one task's memory.
    """
    return _bucketed_median(rows.filter(F.col(value).isNotNull()), value, [])


def exact_medians(rows: DataFrame, value: str, key: str) -> DataFrame:
    """Compute the `exact_median` for each non-null key that has non-null values."""

    def compute_sorted_median(df: DataFrame) -> DataFrame:
        median_rows = _filter_median_entries(
            df.withColumn("_rows", F.lit(1)), Window.partitionBy(key).orderBy(value)
        )
        return median_rows.groupBy(key).agg(F.avg(value).alias("median"))

    non_null_rows = rows.select(key, value).filter(
        F.col(key).isNotNull() & F.col(value).isNotNull()
    )
    compute_bucketed_median = partial(_bucketed_median, value=value, keys=[key])
    return transform_with_hot_key_split(
        non_null_rows, key, compute_sorted_median, compute_bucketed_median
    )


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so a large group is never fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def rank_by_count(
    rows: DataFrame, group_col: str, item_col: str, count_col: str
) -> DataFrame:
    """Add a 1-based `rank` within each group by descending count, breaking ties deterministically.

    Items of a hot group are ranked within small buckets of equal count. Only the bucket sizes,
    of which a group has few, are summed in a single task to get each bucket's rank offset.
    """
    bucket_keys = [group_col, count_col, "_tie"]

    def rank_with_window(df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy(group_col).orderBy(
            F.desc(count_col), "_tie", item_col
        )
        return df.withColumn("rank", F.row_number().over(rank_window).cast("bigint"))

    def rank_with_buckets(df: DataFrame) -> DataFrame:
        offset_window = Window.partitionBy(group_col).orderBy(F.desc(count_col), "_tie")
        offsets = (
            df.groupBy(*bucket_keys)
            .agg(F.count("*").alias("_rows"))
            .select(*bucket_keys, _sum_preceding_rows(offset_window).alias("_offset"))
        )
        rank_in_bucket = F.row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(item_col)
        )
        with_offsets = skew_join(df, offsets, bucket_keys)
        return with_offsets.withColumn("rank", F.col("_offset") + rank_in_bucket).drop(
            "_offset"
        )

    bucketed = rows.withColumn("_tie", F.pmod(F.xxhash64(item_col), F.lit(TIE_BUCKETS)))
    return transform_with_hot_key_split(
        bucketed, group_col, rank_with_window, rank_with_buckets
    ).select(*rows.columns, "rank")


def _bucketed_median(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Compute the median by finding its histogram bucket and sorting only that bucket's distinct values.

    The range of doubles bounds the number of buckets.
    """
    double_value = F.col(value).cast("double")
    bucket = F.floor(
        F.signum(double_value)
        * F.least(F.log1p(F.abs(double_value)), F.lit(1e3))
        * BUCKETS_PER_LOG_UNIT
    )
    bucketed = rows.withColumn("_band", bucket)
    row_count = F.count("*").alias("_rows")
    histogram = bucketed.groupBy(*keys, "_band").agg(row_count)
    median_buckets = _filter_median_entries(
        histogram, Window.partitionBy(*keys).orderBy("_band")
    ).drop("_rows")
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value)
    return (
        # Safe to broadcast: at most two buckets for each of the few hot keys.
        bucketed.join(F.broadcast(median_buckets), [*keys, "_band"])
        .groupBy(*median_buckets.columns, value)
        .agg(row_count)
        .withColumn("_below", F.col("_below") + _sum_preceding_rows(bucket_window))
        .filter(_contains_median())
        .groupBy(*keys)
        .agg(F.avg(double_value).alias("median"))
    )


def _filter_median_entries(entries: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep the one or two entries that contain the median, weighting each entry by `_rows`."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positions = {
        "_below": _sum_preceding_rows(window),
        "_total": F.sum("_rows").over(unbounded_window),
    }
    return entries.withColumns(positions).filter(_contains_median())


def _contains_median() -> Column:
    return F.col("_total").between(
        2 * F.col("_below"), 2 * (F.col("_below") + F.col("_rows"))
    )


def _sum_preceding_rows(window: WindowSpec) -> Column:
    """Return the running total of `_rows`, excluding the current row."""
    return F.sum("_rows").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_rows")
