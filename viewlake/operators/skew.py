"""Joins and row expansions that keep partitions balanced under data skew."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot when its row count exceeds this fraction of the average rows per task.
HOT_KEY_TASK_FRACTION = 0.25
# Maximum number of copies of a row that `repeat_rows` generates per block.
REPEAT_BLOCK_SIZE = 10_000


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `facts`, whose join keys may be skewed, to a `lookup` with few rows per key.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. A lookup within the session's broadcast
    threshold is left for Spark to broadcast, which avoids shuffling the facts. Otherwise the facts
    of each hot key are salted across many tasks and only those keys' lookup rows are replicated;
    adaptive query execution still broadcasts a lookup that turns out to be small.

    Hot key detection scans the facts, or `keys_like` if given: a cheaper DataFrame with a similar
    key distribution. It affects only partition balance, never the result.
    """
    keys = list(keys)
    if _is_broadcastable(facts) or _is_broadcastable(lookup):
        return facts.join(lookup, keys, how)

    hot_hashes, num_salts = _find_hot_keys(
        facts if keys_like is None else keys_like, keys
    )
    if not hot_hashes:
        return facts.join(lookup, keys, how)
    salts_per_key = (
        F.when(F.xxhash64(*keys).isin(hot_hashes), num_salts)
        .otherwise(1)
        .cast("bigint")
    )
    # The partition ID spreads out duplicate rows, and hashing keeps salts stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *_hashable_columns(facts))
    salted_facts = facts.withColumn("_salt", F.pmod(row_hash, salts_per_key))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def reusable_skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a `skew_join` that shuffles the facts at most once, however often its result is read.

    The lookup is materialized so that its actual size is known. The result is also materialized
    only if the lookup then exceeds the session's broadcast threshold.
    """
    lookup = materialize(lookup)
    joined = skew_join(facts, lookup, keys, how)
    return joined if _is_broadcastable(lookup) else materialize(joined)


def transform_with_hot_key_split(
    df: DataFrame,
    key: str,
    default_transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Apply `hot_transform` to hot keys and `default_transform` to the rest, and union the results.

    The transforms must be logically equivalent. `default_transform` may process a whole key in one
    task, which is cheapest, while `hot_transform` uses extra shuffles to avoid that. See
    `skew_join` for `keys_like`.
    """
    hot_hashes, _ = _find_hot_keys(df if keys_like is None else keys_like, [key])
    if not hot_hashes:
        return default_transform(df)
    is_hot = F.xxhash64(key).isin(hot_hashes)
    return default_transform(df.filter(~is_hot)).unionByName(
        hot_transform(df.filter(is_hot))
    )


@dataclass(frozen=True)
class KeyPartitionedRows:
    """Rows pre-partitioned by `key`, so joins and aggregations on it need no further shuffle.

    Rows with hot keys are kept separately and stay distributed across tasks.
    """

    key: str
    is_hot: Column
    ordinary: DataFrame
    hot: DataFrame

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transform that processes each key independently."""
        return replace(self, ordinary=transform(self.ordinary), hot=transform(self.hot))

    def join(self, lookup: DataFrame) -> Self:
        """Inner-join a `lookup` with few rows per key, broadcasting its rows for the hot keys."""
        hot_joined = self.hot.join(F.broadcast(lookup.filter(self.is_hot)), self.key)
        return replace(
            self, ordinary=self.ordinary.join(lookup, self.key), hot=hot_joined
        )

    def rows(self) -> DataFrame:
        """Return the union of the hot and non-hot rows."""
        return self.ordinary.unionByName(self.hot)


def make_key_partitioner(
    keys_like: DataFrame, key: str
) -> Callable[[DataFrame], KeyPartitionedRows]:
    """Return a function that partitions rows by `key`. Hot keys are detected once, in `keys_like`."""
    hot_hashes, _ = _find_hot_keys(keys_like, [key])
    is_hot = F.xxhash64(key).isin(hot_hashes)
    num_partitions = get_shuffle_parallelism(keys_like.sparkSession)

    def partition_by_key(df: DataFrame) -> KeyPartitionedRows:
        non_hot_rows = df.filter(~is_hot).repartition(num_partitions, key)
        return KeyPartitionedRows(key, is_hot, non_hot_rows, df.filter(is_hot))

    return partition_by_key


def repeat_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times, numbering the copies from 1 in `index_col`.

    Rows with very many copies are first split into blocks that are repartitioned across all tasks.
    """
    num_copies = num_copies.cast("bigint")
    single_block_rows = df.filter(num_copies.between(1, REPEAT_BLOCK_SIZE)).withColumn(
        "_first", F.lit(1)
    )
    multi_block_rows = (
        df.filter(num_copies > REPEAT_BLOCK_SIZE)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(REPEAT_BLOCK_SIZE))),
        )
        .repartition(
            get_shuffle_parallelism(df.sparkSession), *_hashable_columns(df), "_first"
        )
    )
    block_end = F.least(F.col("_first") + (REPEAT_BLOCK_SIZE - 1), num_copies)
    return (
        single_block_rows.unionByName(multi_block_rows)
        .withColumn(index_col, F.explode(F.sequence("_first", block_end)))
        .drop("_first")
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions for this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _hashable_columns(df: DataFrame) -> list[str]:
    """Return the columns that contain no map type, since Spark cannot hash maps."""
    return [name for name, dtype in df.dtypes if "map<" not in dtype]


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _get_cached_row_count(df: DataFrame) -> int | None:
    """Return the row count from the cache statistics, or None if `df` is not fully cached."""
    if not df.is_cached:
        return None
    row_count = df._jdf.queryExecution().optimizedPlan().stats().rowCount()
    return int(str(row_count.get())) if row_count.isDefined() else None


def _find_hot_keys(df: DataFrame, keys: list[str]) -> tuple[list[int], int]:
    """Return the hashes of the hot keys and the number of salts needed for the most frequent one.

    Only hot keys are collected to the driver. Each has more than `1 / num_slices` of the rows, so
    there are fewer than `num_slices` of them.
    """
    num_slices = math.ceil(
        get_shuffle_parallelism(df.sparkSession) / HOT_KEY_TASK_FRACTION
    )
    key_counts = df.groupBy(F.xxhash64(*keys).alias("hash")).agg(
        F.count("*").alias("size")
    )
    # Prefer the cached count: a subquery may miss a micro-batch's cache and recompute the whole batch.
    if (total_rows := _get_cached_row_count(df)) is None:
        total_rows = key_counts.agg(F.sum("size")).scalar()
    slices_per_key = F.col("size") * num_slices / total_rows
    hot_key_slices = dict(
        key_counts.select("hash", slices_per_key.alias("slices"))
        .filter("slices > 1")
        .collect()
    )
    return sorted(hot_key_slices), math.ceil(max(hot_key_slices.values(), default=1))
