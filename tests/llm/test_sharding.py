"""Test that shards contain every row exactly once, in a reproducible random order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.helpers import make_df
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_clashing_columns,
)
from viewlake.llm import sharding
from viewlake.llm.queries import shuffled_shards
from viewlake.llm.sharding import fisher_yates, write_shards


@pytest.fixture(autouse=True)
def few_buckets(monkeypatch):
    monkeypatch.setattr(sharding, "MIN_BUCKETS", 3)


def test_edge_case_rows_round_trip_through_balanced_contiguous_shards(spark, tmp_path):
    rows = [(i % 5 or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 3 + [
        (9, "y" * 10**6)
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    sharded_df = write_shards(
        docs.withColumn("shard", docs.text), f"{tmp_path}/shards", 4
    )
    assert_rows_equal(sharded_df.drop("shard", "slot"), docs.collect())
    expected_slots = [
        (shard, slot) for shard, size in enumerate((6, 6, 6, 7)) for slot in range(size)
    ]
    assert_rows_equal(sharded_df.select("shard", "slot"), expected_slots)


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    docs = make_documents_df(spark, ["same"] * 1_000)

    def write_and_get_order(df, name, seed):
        write_shards(df, str(tmp_path / name), 1, seed=seed, bucket_bytes=20_000)
        tables = [
            pq.read_table(path)
            for path in sorted((tmp_path / name).glob("*/*.parquet"))
        ]
        assert max(map(len, tables)) < 200
        assert [slot for table in tables for slot in table["slot"].to_pylist()] == list(
            range(1_000)
        )
        return [doc_id for table in tables for doc_id in table["doc_id"].to_pylist()]

    baseline = write_and_get_order(docs, "a", 1)
    assert (
        baseline
        == write_and_get_order(docs.repartition(5), "b", 1)
        != write_and_get_order(docs, "c", 2)
    )
    assert abs(np.corrcoef(baseline, range(1_000))[0, 1]) < 0.1


def test_duplicate_rows_and_null_ids_do_not_skew_buckets(spark, tmp_path):
    rows = [
        row
        for i in range(600)
        for row in [(i, "own"), (7, "copy"), (None, f"text {i}")]
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "tags", F.create_map(F.lit("of"), "text")
    )

    def write_and_get_order(df, name):
        sharded_df = write_shards(df, str(tmp_path / name), 1, bucket_bytes=20_000)
        files = (tmp_path / name).glob("*/*.parquet")
        assert max(pq.read_metadata(path).num_rows for path in files) < 200
        return [
            (row.doc_id, row.tags["of"]) for row in sharded_df.orderBy("slot").collect()
        ]

    baseline = write_and_get_order(docs, "a")
    assert Counter(baseline) == Counter(rows)
    assert baseline == write_and_get_order(docs.repartition(5), "b")


def test_all_permutations_are_equally_likely():
    rng, counts = np.random.default_rng(0), Counter()
    for _ in range(12_000):
        fisher_yates(items := list("abcd"), rng)
        counts[tuple(items)] += 1
    assert len(counts) == 24
    assert 420 < min(counts.values()) <= max(counts.values()) < 580


@pytest.mark.parametrize(
    ("texts", "digests"), [([], []), ([None, "é"], [(0, 1, 0), (1, 3, 0x0E048D3E)])]
)
def test_listing_with_fewer_rows_than_shards(spark, tmp_path, texts, digests):
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    listing_df = shuffled_shards(spark, str(tmp_path))
    assert_rows_equal(listing_df.select("doc_id", "size", "text_crc32"), digests)
