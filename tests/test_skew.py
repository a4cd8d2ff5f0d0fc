"""Tests that skew handling distributes hot keys across partitions without changing results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.helpers import make_df, get_physical_plan, setting
from viewlake.operators.skew import (
    REPEAT_BLOCK_SIZE,
    make_key_partitioner,
    repeat_rows,
    skew_join,
)
from viewlake.scratch import holding


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows are identical and 10% have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 500)
    return spark.range(20_000, numPartitions=64).select(
        key.alias("key"), F.lit("x").alias("fact")
    )


@pytest.fixture
def lookup(spark):
    rows = [(key, "a") for key in range(400)] + [(0, "b"), (None, "c")]
    return make_df(spark, "key bigint, label string", rows)


def largest_partition_share(df):
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_counts = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcast, facts, lookup, how):
    assert_rows_equal(
        skew_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how).collect()
    )


def test_salted_join_distributes_duplicate_rows(no_broadcast, facts, lookup):
    assert largest_partition_share(facts.join(lookup, "key", "left")) > 0.6
    assert largest_partition_share(skew_join(facts, lookup, ["key"], "left")) < 0.3


def test_salted_join_distributes_materialized_facts(no_broadcast, facts, lookup):
    with holding() as materialize:
        joined = skew_join(materialize(facts), lookup, ["key"], "left")
        assert_rows_equal(joined, facts.join(lookup, "key", "left").collect())
        assert largest_partition_share(joined) < 0.3
        assert skew_join(
            materialize(facts.filter("key < 0")), lookup, ["key"]
        ).isEmpty()


def test_key_partitioner_preserves_join_results_and_distributes_hot_keys(
    no_broadcast, facts, lookup
):
    partitioned = make_key_partitioner(facts, "key")(facts)
    assert_rows_equal(partitioned.rows(), facts.collect())
    assert_rows_equal(
        partitioned.join(lookup).rows(), facts.join(lookup, "key").collect()
    )
    assert largest_partition_share(partitioned.join(lookup).rows()) < 0.3


def test_salted_join_supports_map_columns(no_broadcast, facts, lookup):
    tagged = facts.withColumn(
        "tags", F.struct(F.create_map("fact", "key").alias("by_fact"))
    )
    joined = skew_join(tagged, lookup, ["key"])
    assert_rows_equal(
        joined.select("tags.by_fact.x"),
        facts.join(lookup, "key").select("key").collect(),
    )


def test_salted_join_partitioning_is_deterministic_on_task_retry(
    spark, no_broadcast, facts
):
    """Nondeterministic partitioning would drop or duplicate rows if an executor is lost mid-join."""
    facts_with_id = facts.withColumn("no", F.monotonically_increasing_id())
    lookup = make_df(spark, "key bigint", [(0,)])

    def get_partition_assignments(order):
        joined = skew_join(
            facts_with_id.sortWithinPartitions(order), lookup, ["key"], "left"
        )
        return joined.select("no", F.spark_partition_id()).collect()

    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert_rows_equal(
            get_partition_assignments(F.asc("no")),
            get_partition_assignments(F.desc("no")),
        )


def test_small_lookup_avoids_shuffle(facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        skew_join(facts, lookup, ["key"])
    )


def test_large_lookup_is_not_checkpointed(spark, no_broadcast, facts, lookup):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    skew_join(facts, lookup, ["key"]).collect()
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_collects_only_hot_keys_regardless_of_partition_count(
    spark, no_broadcast, lookup
):
    """Collecting every task's top keys would exceed the test session's low result size limit."""
    facts = spark.range(1_000_000).select(F.greatest("id", F.lit(200_000)).alias("key"))
    with (
        setting(spark, "spark.sql.shuffle.partitions", "400"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        assert "_salt" in get_physical_plan(skew_join(facts, lookup, ["key"]))


def test_salted_join_handles_empty_input(no_broadcast, facts, lookup):
    assert skew_join(facts.filter("key < 0"), lookup, ["key"]).isEmpty()


def test_repeat_rows_numbers_copies_uniquely_and_distributes_them(spark):
    repeat_counts = [
        0,
        1,
        REPEAT_BLOCK_SIZE,
        REPEAT_BLOCK_SIZE + 1,
        100 * REPEAT_BLOCK_SIZE,
    ]
    copies = repeat_rows(
        make_df(spark, "times int", zip([*repeat_counts, None])), F.col("times"), "no"
    )
    copy_stats = copies.groupBy("times").agg(
        F.count("*"), F.count_distinct("no"), F.min("no"), F.max("no")
    )
    assert_rows_equal(copy_stats, [(n, n, n, 1, n) for n in repeat_counts[1:]])
    assert largest_partition_share(copies) < 0.3
