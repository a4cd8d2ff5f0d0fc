"""Test top-k vector search against brute-force scoring."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import make_df
from tests.llm.texts import with_clashing_columns
from viewlake.llm import search
from viewlake.llm.queries import nearest_vectors
from viewlake.llm.statements import NEAREST_VECTORS_SQL


def run_top_k(spark, queries, vectors, k, **options):
    return search.top_k(
        with_clashing_columns(
            make_df(spark, "query_id bigint, vector array<bigint>", queries)
        ),
        with_clashing_columns(
            make_df(spark, "vec_id bigint, vector array<bigint>", vectors)
        ),
        k,
        **options,
    )


def test_nearest_vectors_matches_sql(spark, typical_dir):
    assert_matches_sql(
        nearest_vectors(spark, typical_dir), NEAREST_VECTORS_SQL, typical_dir
    )


@pytest.mark.parametrize("scale", [1, 300_000_001])
def test_breaks_ties_by_lowest_id_across_shards_and_blocks(spark, scale):
    points = np.random.default_rng(0).integers(-2, 3, (5_000, 3)) * scale
    vectors = list(enumerate(points.tolist()))
    expected = []
    for query_id, vector in vectors[::25]:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(points @ vector)
            if vec_id != query_id
        )
        expected += [
            (query_id, i + 1, vec_id, -int(neg_score))
            for i, (neg_score, vec_id) in enumerate(ranked[:60])
        ]
    options = {"skip_own_id": True, "shard_rows": 300, "block_rows": 70}
    assert_rows_equal(run_top_k(spark, vectors[::25], vectors, 60, **options), expected)


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [2, 3]),
        (1, [2, 3]),
        (2, [-4]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9]),
    ]
    queries = [(7, [1, 1, 1]), (7, [5]), (8, None)]
    expected = [(7, 1, 1, 5), (7, 2, 1, 5), (7, 3, 3, 0), (7, 4, 2, -4)]
    assert_rows_equal(run_top_k(spark, queries, vectors, 9), expected)
    assert run_top_k(spark, queries, [], 9).isEmpty()
    assert run_top_k(spark, [], vectors, 9).isEmpty()


def test_duplicate_rows_are_distributed_across_shards(spark, monkeypatch):
    search_cell = search._search_cell

    def search_cell_with_size_limit(block, shard, **options):
        if len(shard) > 400:
            raise MemoryError(f"{len(shard)} vectors in one task")
        return search_cell(block, shard, **options)

    monkeypatch.setattr(search, "_search_cell", search_cell_with_size_limit)
    vectors = [(i, [i]) for i in range(2_000)] + [(-1, [1_998])] * 1_000
    hits_df = run_top_k(spark, [(0, [1])], vectors, 3, shard_rows=300)
    assert_rows_equal(
        hits_df, [(0, 1, 1_999, 1_999), (0, 2, -1, 1_998), (0, 3, -1, 1_998)]
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None]
    quantized_df = make_df(spark, "x array<float>", zip(rows)).select(
        search.quantize(F.col("x"), 256)
    )
    assert_rows_equal(quantized_df, [([128, -1],)] + [(None,)] * 4)


def test_bounds_and_shared_threshold_prune_most_of_clustered_shard():
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (64, 16))
    points = np.repeat(centres, 256, axis=0).astype(float) + rng.integers(
        -9, 9, (16_384, 16)
    )
    tree = search.BallTreeNode(np.arange(len(points)), points)
    queries = centres.astype(float)

    def count_dot_products(thresholds):
        block = search.BlockSearch(queries, thresholds, np.full(64, search.HIGHEST), 5)
        block.run(tree)
        return block.products

    assert count_dot_products(np.full(64, search.LOWEST)) < 0.5 * 64 * len(points)
    assert count_dot_products(np.full(64, 10**9)) <= 64 * search.LEAF_VECTORS
