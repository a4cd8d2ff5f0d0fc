"""Interval overlap joins and aggregations between spans and periods.

A span, from `start_ts` to `end_ts` in whole seconds, overlaps a period with the same key if it
starts before `ended_at` and ends after `began_at`. A null `ended_at` marks an open-ended period.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.times import (
    HOUR_S,
    epoch_seconds,
    timestamp_ntz_literal,
    seconds_between,
)
from viewlake.operators.skew import skew_join
from viewlake.scratch import materialize

# Number of time bins in `overlap_join`. Each bin is at least as wide as a few typical spans.
NUM_TIME_BINS = 128
MIN_BIN_WIDTH_S = 6 * HOUR_S
# Bits needed to represent the number of seconds from year 1 to year 9999.
TIMESTAMP_BITS = 39


def overlap_join(
    spans: DataFrame,
    periods: DataFrame,
    key: str,
    hold: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Pair each span with the periods that it overlaps. Periods must end after they begin.

    Rows meet only if they share a slot of time, so the work follows the matches rather than all
    pairs of a key. The first and last slot are endless, which bounds the copies of any one row.
    The periods' copies are computed first, by `hold`, so that Spark knows their size.
    """
    start_percentiles = F.percentile_approx(
        epoch_seconds(F.col("began_at")), [0.01, 0.99]
    )
    lower_bound, upper_bound = periods.agg(start_percentiles).first()[0] or (0, 0)
    bin_width_s = max((upper_bound - lower_bound) // NUM_TIME_BINS, MIN_BIN_WIDTH_S)

    def get_bin(timestamp: Column) -> Column:
        # `least` skips nulls, so a null end falls into the last bin.
        unclamped = F.floor((epoch_seconds(timestamp) - lower_bound) / bin_width_s)
        return F.greatest(F.least(unclamped, F.lit(NUM_TIME_BINS)), F.lit(0))

    def explode_bins(
        df: DataFrame, start: Column, end: Column, position_col: str
    ) -> DataFrame:
        bins = F.sequence(get_bin(start), get_bin(end))
        return df.select("*", F.posexplode(bins).alias(position_col, "_slot"))

    start, end = F.col("start_ts"), F.col("end_ts")
    period_start = F.col("began_at")
    period_end = F.col("ended_at")
    valid_spans = spans.filter(start.isNotNull() & end.isNotNull())
    candidates = skew_join(
        explode_bins(valid_spans, start, F.greatest(start, end), "_span_step"),
        hold(explode_bins(periods, period_start, period_end, "_period_step")),
        [key, "_slot"],
    )
    is_first_shared_bin = (F.col("_span_step") == 0) | (F.col("_period_step") == 0)
    overlaps = (end > period_start) & (period_end.isNull() | (start < period_end))
    return candidates.filter(is_first_shared_bin & overlaps).drop(
        "_slot", "_span_step", "_period_step"
    )


def overlap_sums(
    spans: DataFrame, periods: DataFrame, key: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Sum `weight_cols` over the spans overlapping each distinct period, without enumerating pairs.

    A span's end is after a period's start if it has a 1 at the highest bit where they differ.
    Spans are therefore bucketed by the prefix before each 1 bit of their end, and periods by the
    prefix before each 0 bit of their start. A pair shares at most one bucket, where a running sum
    by span start totals the spans starting before the period ends. A bucket has at most one entry
    per second.
    """

    def explode_buckets(df: DataFrame, timestamp_col: str, bit_value: int) -> DataFrame:
        return (
            df.withColumn(
                "_second",
                seconds_between(
                    timestamp_ntz_literal(datetime.min), F.col(timestamp_col)
                ),
            )
            .withColumn(
                "_bit", F.explode(F.sequence(F.lit(0), F.lit(TIMESTAMP_BITS - 1)))
            )
            .filter(F.getbit("_second", "_bit") == bit_value)
            .withColumn("_prefix", F.expr("shiftright(_second, _bit + 1)"))
        )

    bucket_cols = [key, "_bit", "_prefix"]
    sums = [F.sum(name).alias(name) for name in weight_cols]
    period_buckets = materialize(
        explode_buckets(periods, "began_at", 0).withColumn("_at", F.col("ended_at"))
    )
    valid_spans = spans.filter(F.col("start_ts").isNotNull())
    span_totals = (
        skew_join(
            explode_buckets(valid_spans, "end_ts", 1),
            period_buckets.select(*bucket_cols).distinct(),
            bucket_cols,
        )
        .groupBy(*bucket_cols, F.col("start_ts").alias("_at"))
        .agg(*sums)
    )
    # On ties, sort the period first to exclude spans that start exactly when it ends.
    by_start = Window.partitionBy(*bucket_cols).orderBy(
        *map(F.asc_nulls_last, ["_at", "began_at"])
    )
    return (
        span_totals.unionByName(period_buckets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(by_start) for name in weight_cols})
        .filter(F.col("began_at").isNotNull())
        .groupBy(*periods.columns)
        .agg(*sums)
    )


def weight_spans_for_distinct_count(
    spans: DataFrame, key: str, owner_col: str, weight_col: str
) -> DataFrame:
    """Return spans with a `weight_col` of 1 or -1, so that `overlap_sums` counts distinct owners.

    A span that ends after all of its owner's earlier spans gets weight 1. A -1 row cancels it for
    periods that also overlap an earlier span: those that begin before the latest earlier end.
    Even for a hot owner, the window partition holds at most one row per second.
    """
    by_start = Window.partitionBy(key, owner_col).orderBy("start_ts")
    previous_max_end = F.max("end_ts").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_ends = F.array(
        F.struct("end_ts", F.lit(1).alias(weight_col)),
        F.struct(F.col("reach").alias("end_ts"), F.lit(-1).alias(weight_col)),
    )
    return (
        spans.dropna(subset=[owner_col, "start_ts", "end_ts"])
        .groupBy(key, owner_col, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"))
        .withColumn("reach", previous_max_end)
        .filter(F.col("reach").isNull() | (F.col("end_ts") > F.col("reach")))
        .select(key, "start_ts", F.inline(weighted_ends))
        .dropna(subset=["end_ts"])
    )
