"""Exact top-k search by inner product, with a ball tree in each shard.

Vectors are partitioned into shards and queries into blocks; a task searches one shard-block pair.
No vector in a ball with centre c and radius r scores above q.c + |q| r (Ram and Gray, "Maximum
Inner-Product Search using Cone Trees", 2012). Nodes are visited in order of this upper bound, and
pruned when it cannot beat a query's kth score. A few pilot shards are searched first, and their
kth scores become the pruning thresholds for the remaining shards.
"""

from __future__ import annotations

import heapq
import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.corpus import checkpoint_to_scratch

LEAF_VECTORS = 128
# One in this many shards is searched first, to set the pruning thresholds for the rest.
SCOUTING_RATIO = 8

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id, rank, vec_id, score`.

    `queries` has a `query_id` and `vectors` a `vec_id`, each with an integer `vector`. Ties are
    broken by lowest `vec_id`. `skip_own_id` excludes vectors with the same id as the query.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Shorter
    vectors are zero-padded. Rows with a duplicate `vec_id` are all candidates, while queries are
    deduplicated by `query_id`, keeping the minimum vector. Scores beyond 64 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Shard by checkpointed row id, so that even duplicate rows cannot cause skew.
    vectors = checkpoint_to_scratch(
        _filter_valid_vectors(vectors, "vec_id").withColumn(
            "no", F.monotonically_increasing_id()
        )
    )
    unique_queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    unique_queries = checkpoint_to_scratch(unique_queries)
    n_shards = max(math.ceil(vectors.count() / shard_rows), SCOUTING_RATIO)
    n_blocks = max(math.ceil(unique_queries.count() / block_rows), 1)
    vectors = vectors.withColumn(
        "shard", F.pmod(F.xxhash64("no"), n_shards).cast("int")
    ).drop("no")
    unique_queries = unique_queries.withColumn(
        "block", F.pmod(F.hash("query_id"), n_blocks)
    )
    search_cell = partial(_search_cell, k=k, skip_own_id=skip_own_id)

    def search_shards(first: int, last: int, query_df: DataFrame) -> DataFrame:
        shard_ids = F.explode(F.sequence(F.lit(first), F.lit(last)))
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        candidates = vectors.filter(F.col("shard").between(first, last)).withColumn(
            "block", block_ids
        )
        query_groups = query_df.withColumn("shard", shard_ids).groupBy("shard", "block")
        cogrouped = query_groups.cogroup(candidates.groupBy("shard", "block"))
        return cogrouped.applyInArrow(
            lambda block, shard: search_cell(block, shard), HITS_SCHEMA
        )

    def keep_top_k(hits: DataFrame) -> DataFrame:
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )

    n_pilot_shards = n_shards // SCOUTING_RATIO
    null_thresholds = dict.fromkeys(("bar_score", "bar_id"), F.lit(None).cast("bigint"))
    pilot_hits = checkpoint_to_scratch(
        keep_top_k(
            search_shards(
                0, n_pilot_shards - 1, unique_queries.withColumns(null_thresholds)
            )
        )
    )
    thresholds = pilot_hits.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("bar_score"), F.col("vec_id").alias("bar_id")
    )
    remaining_hits = search_shards(
        n_pilot_shards,
        n_shards - 1,
        unique_queries.join(thresholds, "query_id", "left"),
    )
    ranked = keep_top_k(pilot_hits.drop("rank").unionByName(remaining_hits))
    return ranked.select("query_id", "rank", "vec_id", "score")


class BallTreeNode:
    """A ball tree node. Leaves store `ids` and `points`; internal nodes have two `children`."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max()
        self.least_id = ids.min()
        self.children: list[BallTreeNode] = []
        if len(ids) <= LEAF_VECTORS:
            self.ids, self.points = ids, points
            return
        pivot_a = points[distances.argmax()].astype(float)
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        order = np.lexsort((ids, points @ (pivot_a - pivot_b)))
        self.children = [
            BallTreeNode(ids[half], points[half]) for half in np.array_split(order, 2)
        ]


class BlockSearch:
    """Branch-and-bound search for a block of queries that share one tree traversal.

    Each query's top hits are initialized to `k` placeholders at its pruning threshold, the kth
    hit from previously searched shards.
    """

    def __init__(
        self,
        queries: np.ndarray,
        threshold_scores: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
        own_ids: np.ndarray | None = None,
    ) -> None:
        self.queries, self.own_ids = queries, own_ids
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)
        self.products = 0

    def run(self, root: BallTreeNode) -> None:
        """Update each query's top `scores` and `ids`, flagging hits from this tree in `found`."""
        all_queries = np.arange(len(self.queries))
        scanned = dict(self._dive(root, all_queries))
        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            kth_score = self.scores[active, -1]
            kth_id = self.ids[active, -1]
            active = active[
                (bounds > kth_score)
                | ((bounds == kth_score) & (node.least_id <= kth_id))
            ]
            if not node.children:
                self._scan(
                    node,
                    np.setdiff1d(active, scanned.get(node, []), assume_unique=True),
                )
            for child in node.children if len(active) else ():
                bounds = self._bounds(child, active)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )

    def _dive(
        self, node: BallTreeNode, active: np.ndarray
    ) -> list[tuple[BallTreeNode, np.ndarray]]:
        """Scan each query's most promising leaf, so that pruning starts from a good kth score."""
        if not len(active):
            return []
        if not node.children:
            self._scan(node, active)
            return [(node, active)]
        left, right = node.children
        goes_left = self.queries[active] @ (left.centre - right.centre) >= 0
        return self._dive(left, active[goes_left]) + self._dive(
            right, active[~goes_left]
        )

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        # The margin far exceeds floating-point error, so the upper bound is never underestimated.
        padded_radius = node.radius + 1e-9 * (node.radius + np.linalg.norm(node.centre))
        return np.floor(
            self.queries[active] @ node.centre + self.norms[active] * padded_radius
        )

    def _scan(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        scores = (self.queries[active] @ leaf.points.T).astype(np.int64)
        self.products += scores.size
        if self.own_ids is not None:
            scores[self.own_ids[active, None] == leaf.ids] = LOWEST
        can_improve = (scores >= self.scores[active, -1:]).any(axis=1)
        active = active[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[active], np.broadcast_to(leaf.ids, scores.shape)])
        found = np.hstack([self.found[active], scores > LOWEST])
        scores = np.hstack([self.scores[active], scores])
        order = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        for best, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            best[active] = np.take_along_axis(merged, order, axis=1)


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(F.isnotnull(id_column) & F.forall("vector", F.isnotnull))


def _search_cell(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    queries, points = _to_padded_matrices(block["vector"], shard["vector"])
    query_ids = block["query_id"].to_numpy()
    search = BlockSearch(
        queries,
        block["bar_score"].fill_null(LOWEST).to_numpy(),
        block["bar_id"].fill_null(HIGHEST).to_numpy(),
        k,
        query_ids if skip_own_id else None,
    )
    search.run(BallTreeNode(shard["vec_id"].to_numpy(), points))
    query_idx, hit_idx = search.found.nonzero()
    hits = {
        "vec_id": search.ids[query_idx, hit_idx],
        "score": search.scores[query_idx, hit_idx],
    }
    return pa.table({"query_id": query_ids[query_idx], **hits})


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Zero-pad the vectors to a common width, using doubles for speed when scores stay exact."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(lengths.max() for lengths in column_lengths)
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in column_lengths]
    for matrix, lengths, column in zip(matrices, column_lengths, columns, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    if score_bound >= HIGHEST:
        raise OverflowError(
            "the vectors are too long for their scores to fit in 64 bits"
        )
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2**52
        else matrices
    )
