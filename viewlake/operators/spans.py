"""Operators on time spans, defined by the columns `start_ts` and `end_ts` in whole seconds.

Rows of a hot key are pre-aggregated per second and then partitioned by day, so a window partition
holds at most one day of seconds, however skewed the key. See `skew_join` for `keys_like`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewlake.functions.times import (
    HOUR_S,
    add_seconds,
    timestamp_ntz_literal,
    seconds_between,
)
from viewlake.operators.skew import transform_with_hot_key_split
from viewlake.periods import Period


def count_concurrent_spans(
    spans: DataFrame, key: str, keys_like: DataFrame | None = None
) -> DataFrame:
    """Count each key's active spans `before` and `after` every start or end timestamp `at`.

    Spans are half-open intervals and must end after they start. Each day of a hot key is counted
    separately, starting from the number of open spans carried over from earlier days.
    """

    def compute_running_counts(
        deltas: DataFrame, group_cols: Sequence[str] = (key,)
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("at")
        running_counts = deltas.withColumns(
            {
                "after": F.sum("change").over(_cumulative_window(group_cols, "at", 0)),
                "next_at": F.lead("at").over(window),
            }
        )
        last_per_timestamp = running_counts.filter(
            ~F.col("at").eqNullSafe(F.col("next_at"))
        )
        previous_count = F.lag("after", default=0).over(window)
        return last_per_timestamp.select(
            key, "at", previous_count.alias("before"), "after"
        )

    def compute_running_counts_by_day(deltas: DataFrame) -> DataFrame:
        net_change = F.sum("change").alias("change")
        per_second = deltas.groupBy(key, "at").agg(
            net_change, F.col("at").cast("date").alias("day")
        )
        carryover = (
            per_second.groupBy(key, "day")
            .agg(net_change)
            .withColumn(
                "change", F.sum("change").over(_cumulative_window([key], "day", -1))
            )
            .filter(F.col("change") > 0)
        )
        # Carryover rows have a null `at`, so each sorts first within its day.
        with_carryover = per_second.unionByName(carryover, allowMissingColumns=True)
        return compute_running_counts(with_carryover, [key, "day"]).filter(
            F.col("at").isNotNull()
        )

    events = F.array(
        F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change")),
    )
    return transform_with_hot_key_split(
        spans.select(key, F.inline(events)),
        key,
        compute_running_counts,
        compute_running_counts_by_day,
        keys_like,
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column] = (),
    max_gap_s: int = 0,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Merge the spans of each key that overlap or are at most `max_gap_s` seconds apart.

    `agg_exprs` are additional aggregates to compute per merged span. They may be reapplied to
    their own output, so each must be aliased to its input column name, as in
    `F.sum("sessions").alias("sessions")`.
    """

    def aggregate_by_start(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, "start_ts").agg(
            F.max("end_ts").alias("end_ts"), *agg_exprs
        )

    def merge(df: DataFrame, group_cols: Sequence[str] = keys) -> DataFrame:
        merge_cutoff = add_seconds(
            F.max("end_ts").over(_cumulative_window(group_cols, "start_ts", -1)),
            max_gap_s,
        )
        new_span_start = F.when(F.col("start_ts") <= merge_cutoff, None).otherwise(
            F.col("start_ts")
        )
        merged_start = F.max("opened").over(
            Window.partitionBy(*group_cols).orderBy("start_ts")
        )
        with_merged_start = df.withColumn("opened", new_span_start).withColumn(
            "start_ts", merged_start
        )
        return aggregate_by_start(with_merged_start, group_cols)

    def merge_by_day(df: DataFrame) -> DataFrame:
        per_second = aggregate_by_start(df, keys).withColumn(
            "day", F.col("start_ts").cast("date")
        )
        return merge(merge(per_second, [*keys, "day"]))

    return transform_with_hot_key_split(spans, keys[0], merge, merge_by_day, keys_like)


def split_by_hour(spans: DataFrame, period: Period) -> DataFrame:
    """Explode each span into one row per hour of `period` that it overlaps.

    Adds `hour`, indexed from 0 at the period's start, and `overlap_s`, the overlap in seconds.
    """
    length_s = int(period.length.total_seconds())
    start_s = F.col("_first_s")
    end_s = F.col("_last_s")
    clipped = spans.filter(F.col("end_ts") > F.col("start_ts")).withColumns(
        {
            "_first_s": F.greatest(_offset_seconds(period, "start_ts"), F.lit(0)),
            "_last_s": F.least(_offset_seconds(period, "end_ts"), F.lit(length_s)),
        }
    )
    hours = F.sequence(F.floor(start_s / HOUR_S), F.floor((end_s - 1) / HOUR_S))
    hour_start_s = F.col("hour") * HOUR_S
    return (
        clipped.withColumn("hour", F.explode(F.when(start_s < end_s, hours)))
        .withColumn(
            "overlap_s",
            F.least(end_s, hour_start_s + HOUR_S) - F.greatest(start_s, hour_start_s),
        )
        .drop("_first_s", "_last_s")
    )


def _cumulative_window(
    group_cols: Sequence[str], order_col: str, end_offset: int
) -> WindowSpec:
    """Build a window frame from the partition's first row to `end_offset` rows from the current row."""
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def _offset_seconds(period: Period, timestamp_col: str) -> Column:
    return seconds_between(timestamp_ntz_literal(period.start), F.col(timestamp_col))
