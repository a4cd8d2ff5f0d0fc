"""Shuffle a corpus into shards in two passes, holding only one small bucket in memory at a time.

The first pass partitions records into buckets by a seeded hash. The second shuffles each bucket
with Fisher-Yates and writes it. Concatenating the buckets gives a uniformly random permutation of
all records (Rao, 1961; Sandelius, 1962), which is split into equally sized shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.corpus import null_to_empty, checkpoint_to_scratch
from viewlake.operators.skew import repeat_rows

BUCKET_BYTES = 32 * 2**20
# Estimated per-record overhead, excluding the text.
RECORD_BYTES = 128
# Keep parallelism high even for a small corpus.
MIN_BUCKETS = 128
# Practical limit on Spark shuffle partitions. Also bounds the size of the bucket offset table.
MAX_BUCKETS = 2**24


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the documents in random order to new `path/shard=N` partitions and return them.

    Adds a `shard` column and a `slot` column (the contiguous, zero-based index within the shard),
    replacing existing columns with those names. Shard row counts differ by at most one. The order
    depends on the rows, `seed` and `bucket_bytes`, but not on the partitioning or the cluster.

    All rows are kept, including nulls and duplicates. Each is bucketed independently, even if
    others share its `key` or its entire content. A unique `key` saves one shuffle.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError("shards must be positive, and the seed must not be negative")
    docs = docs.drop("shard", "slot")
    key_hash = F.xxhash64(F.lit(seed), *key)
    records = docs.select(key_hash.alias("draw"), F.struct("*").alias("record"))
    total_bytes, num_collisions = _count_bytes_and_collisions(records)
    num_buckets = max(MIN_BUCKETS, -(-total_bytes // bucket_bytes))
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{total_bytes} bytes need buckets of more than {bucket_bytes} bytes"
        )

    if num_collisions:
        records = checkpoint_to_scratch(_rehash_draws(records))
    bucketed = records.withColumn("bucket", F.pmod("draw", num_buckets).cast("int"))
    bucket_offsets = docs.sparkSession.sparkContext.broadcast(
        _compute_bucket_offsets(bucketed, num_buckets)
    )

    def shuffle_bucket(records: pa.Table) -> pa.Table:
        bucket = records["bucket"][0].as_py()
        # Sort first so that task retries are deterministic.
        order = pc.sort_indices(records["draw"]).to_pylist()
        fisher_yates(order, np.random.default_rng([seed, bucket]))
        positions = bucket_offsets.value[bucket] + np.arange(len(order))
        shard_starts = np.arange(num_shards) * bucket_offsets.value[-1] // num_shards
        shard = shard_starts.searchsorted(positions, "right").astype(np.int32) - 1
        slot = positions - shard_starts[shard]
        return pa.table(
            {"record": records["record"].take(order), "shard": shard, "slot": slot}
        )

    output_schema = (
        bucketed.select("record").schema.add("shard", "integer").add("slot", "long")
    )
    sharded = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(shuffle_bucket, output_schema)
        .select("record.*", "slot", "shard")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(items: list, rng: np.random.Generator) -> None:
    """Shuffle in place by swapping each item with a random item at or after its index."""
    swap_indices = rng.integers(np.arange(len(items)), len(items))
    for i, j in enumerate(swap_indices.tolist()):
        items[i], items[j] = items[j], items[i]


def _count_bytes_and_collisions(records: DataFrame) -> tuple[int, int]:
    """Return the estimated total bytes and the number of `draw` hashes shared by multiple rows."""
    size = F.octet_length(null_to_empty("record.text")) + RECORD_BYTES
    hash_stats = records.groupBy("draw").agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    return hash_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.count_if(F.col("rows") > 1)
    ).first()


def _rehash_draws(records: DataFrame) -> DataFrame:
    """Rehash each record's `draw` with its content and its index among identical records.

    Duplicates are counted and then expanded, so numbering them does not pull them into one task.
    """
    copies = repeat_rows(
        records.groupBy("draw", "record").count(), F.col("count"), "copy_no"
    )
    record_hash = F.xxhash64("draw", F.col("record").cast("string"), "copy_no")
    return copies.select(record_hash.alias("draw"), "record")


def _compute_bucket_offsets(bucketed: DataFrame, num_buckets: int) -> np.ndarray:
    """Return each bucket's starting row offset, followed by the total row count."""
    bucket_counts = bucketed.groupBy("bucket").count().toArrow()
    sizes = np.zeros(num_buckets + 1, np.int64)
    sizes[bucket_counts["bucket"].to_numpy() + 1] = bucket_counts["count"].to_numpy()
    return sizes.cumsum()
