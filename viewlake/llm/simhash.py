"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm import golay
from viewlake.llm.batches import map_rows
from viewlake.llm.corpus import document_key, null_to_empty, checkpoint_to_scratch
from viewlake.operators.graph import connected_components
from viewlake.operators.skew import skew_join

HASH_SEED = 42
# Per-task batch sizes for unpacking shingle hashes into bits and for merging edges.
SHINGLE_BATCH_SIZE = 2**15
EDGE_BATCH_SIZE = 2**18


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Documents are connected when their fingerprints differ in at most `max_distance` bits, with no
    false negatives. Null, empty and blank texts have fingerprint zero and are matched as usual.
    Rows with null or duplicate ids are included; a group with only null ids gets a null id.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, per group of `find_near_duplicate_groups`."""
    groups = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter("key = keeper").select("key").distinct()
    keyed_docs = docs.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    canonical_docs = skew_join(
        keyed_docs, canonical_keys, ["key"], "left_semi", keys_like=groups
    )
    return (
        canonical_docs.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select("document.*")
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a signed 64-bit SimHash from the XXH64 hashes of the text's shingles.

    A bit is set if it is set in more than half of the hashes. Only ASCII letters are lowercased,
    and a text with fewer than `shingle_words` words is treated as a single shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect the distinct `fingerprint` values into near-duplicate groups.

    The edges give the same connected components as all pairs within `max_distance` would.
    Candidates are joined on their Golay keys and verified in the join. Each task then contracts
    its edges to star graphs, so the pairs of a dense group are never shuffled or materialized.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {golay.MAX_DISTANCE}")
    index_keys, probe_keys = golay.build_index_and_probe_keys(fingerprints)
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might broadcast.
    candidates = index_keys.withColumnRenamed("fingerprint", "partner").hint("merge")
    src, dst = F.col("fingerprint"), F.col("partner")
    edges = (
        skew_join(probe_keys, candidates, ["key"], keys_like=index_keys)
        .filter((F.col("key") >= 0) | (src < dst))
        .filter(F.bit_count(src.bitwiseXOR(dst)) <= max_distance)
    )
    return map_rows(
        edges.select(src, dst), _contract_to_stars, "fingerprint bigint, partner bigint"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's minimum key as `keeper`."""
    simhash = fingerprint(null_to_empty("text"), shingle_words).alias("fingerprint")
    hashed_docs = checkpoint_to_scratch(
        docs.select(document_key().alias("key"), simhash)
    )
    fingerprints = checkpoint_to_scratch(
        hashed_docs.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    )
    labelled = checkpoint_to_scratch(
        fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "key",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_keys = labelled.groupBy("component").agg(F.min("key").alias("keeper"))
    canonical_keys = skew_join(labelled.drop("key"), min_keys, ["component"]).drop(
        "component"
    )
    return skew_join(hashed_docs, canonical_keys, ["fingerprint"])


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _contract_to_stars(links: Iterator[tuple]) -> Iterator[tuple]:
    """Run union-find per batch of edges, pairing non-root nodes with their component's minimum."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    while batch := list(islice(links, EDGE_BATCH_SIZE)):
        for edge in batch:
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        yield from [(node, find_root(node)) for node in parents]
        parents.clear()
