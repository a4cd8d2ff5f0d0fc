"""Remove exact and near-duplicate lines across a corpus, without Python workers.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character
shingles, and lines that agree on a signature band share an LSH bucket. Within each bucket, lines
are linked by exact Jaccard similarity, and the edges are merged into connected components.

To avoid enumerating all pairs in a bucket, each line is compared with the bucket's pivot (its most
central line), which connects a large cluster with one comparison per member. Only lines left
outside the bucket's largest component are then compared with its other lines, so no match is lost.
Compact sketches prune nearly all of those comparisons, using a bound with no false negatives.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.corpus import (
    document_key,
    has_word,
    null_to_empty,
    apply_with_isolated_columns,
    checkpoint_to_scratch,
)
from viewlake.operators.columns import computed_once
from viewlake.operators.graph import connected_components
from viewlake.operators.skew import (
    HOT_KEY_TASK_FRACTION,
    skew_join,
    get_shuffle_parallelism,
)

# Shingles hashed per exploded row, to amortise the cost of MinHash updates. Must be a power of two.
SHINGLES_PER_ROW = 16
# Additional hash rotation per permutation, in bits. An odd value gives 64 distinct rotations.
ROTATION_BITS = 19
# Large buckets are split into blocks of about this many lines, each searched in a separate task.
BLOCK_LINES = 1_024
# Number of 64-bit words in a line's parity sketch. Must be a power of two.
SKETCH_WORDS = 16
# Sample one in this many entries to detect buckets too large for one task. Does not affect results.
HOT_BUCKET_PROBE = 64


@dataclass(frozen=True)
class LineMatching:
    """MinHash LSH settings. Lines match if their Jaccard similarity is at least `threshold`.

    Similarity is computed over sets of shingles, each `shingle` UTF-16 code units long. Text is not
    normalised, and lines and shingles are identified by 64-bit hashes. Signatures have `bands`
    bands of `band_rows` MinHash values each.
    """

    shingle: int = 9
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 3

    def recall(self, similarity: float) -> float:
        """Return the bucket collision probability: by default 99.7% at 0.8 and 99.997% at 0.9."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


DEFAULT_MATCHING = LineMatching()


def dedup_lines(
    docs_df: DataFrame, config: LineMatching = DEFAULT_MATCHING
) -> DataFrame:
    """Remove duplicate lines from `text`, keeping the first line of each connected component.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position. Blank
    lines and null or empty texts are preserved. Rows with the same `doc_id` and `text` count as
    one document and get the same result. Adds `n_lines` (the original line count) and
    `removed_lines`; all other columns are unchanged.
    """
    output_cols = ("n_lines", "removed_lines")
    return apply_with_isolated_columns(
        docs_df, ("doc_id", "text"), lambda df: _dedup(df, config), output_cols
    )


def drop_duplicate_lines(
    docs_df: DataFrame, config: LineMatching = DEFAULT_MATCHING
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but add no columns and drop documents with no lines left."""
    has_lines_left = (F.col("removed_lines") == 0) | F.col("first_lines").isNotNull()
    return apply_with_isolated_columns(
        docs_df,
        ("doc_id", "text"),
        lambda df: _dedup(df, config).filter(has_lines_left),
    )


def _dedup(docs_df: DataFrame, config: LineMatching) -> DataFrame:
    keyed_df = docs_df.withColumn("key", document_key())
    lines_df = checkpoint_to_scratch(
        _with_shared_buckets(_distinct_lines(keyed_df), config)
    )
    singletons_df = lines_df.filter(F.isnull("centrality")).select("place")
    candidates_df = checkpoint_to_scratch(lines_df.filter(F.isnotnull("centrality")))
    representatives_df = (
        _with_component(candidates_df, _components(candidates_df, config))
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    first_occurrences_df = (
        singletons_df.unionByName(representatives_df.select("place"))
        # Grouping keys sort much faster with a leading numeric column than with a leading struct.
        .groupBy("place.key.text_hash", "place.key")
        .agg(F.collect_list("place.line_no").alias("first_lines"))
        .drop("text_hash")
    )

    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~has_word(line), i))
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("first_lines", F.array()), blank_indices)
    )
    deduped_text = F.array_join(
        F.transform("staying", lambda i: F.col("lines")[i]), "\n"
    )
    return (
        keyed_df.join(first_occurrences_df, "key", "left")
        .withColumn("lines", F.split(null_to_empty("text"), "\n"))
        .withColumn("staying", retained_indices)
        .withColumns(
            {
                "text": F.when(F.isnotnull("text"), deduped_text),
                "n_lines": F.size("lines").cast("bigint"),
                "removed_lines": (F.size("lines") - F.size("staying")).cast("bigint"),
            }
        )
    )


def _distinct_lines(keyed_df: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its `line_id` and first occurrence (`place`).

    A single aggregate computes both `line` and `place`, so all plan branches reuse one shuffle.
    """
    first_occurrence = F.min(
        F.struct(F.struct("key", "line_no").alias("place"), "line")
    )
    return (
        keyed_df.select(
            "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(has_word(F.col("line")))
        .groupBy(F.xxhash64("line").alias("line_id"))
        .agg(first_occurrence.alias("first"))
        .select("line_id", "first.*")
    )


def _with_shared_buckets(lines: DataFrame, config: LineMatching) -> DataFrame:
    """Add the `buckets` each line shares with other lines, and their total size as `centrality`.

    Lines with no shared bucket have their text set to null, since it is no longer needed.
    """
    # The signatures are read several times. Adding a shuffle lets Spark compute them only once.
    signatures_df = _band_hashes(lines, config).repartition(F.hash("line_id"))
    entries_df = signatures_df.select(
        "line_id", F.explode_outer("bands").alias("bucket")
    )
    memberships_df = (
        _with_bucket_size(entries_df)
        .filter("count > 1")
        .groupBy("line_id")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    joined_df = lines.join(memberships_df.hint("merge"), "line_id", "left")
    return joined_df.withColumn(
        "line", F.when(F.isnotnull("centrality"), F.col("line"))
    )


def _with_bucket_size(entries_df: DataFrame) -> DataFrame:
    """Add the exact size of each entry's `bucket` as `count`, shuffling each entry at most once.

    Most buckets contain one line, so map-side aggregation only pays off for hot buckets.
    """
    hot_buckets_df = (
        entries_df.filter(F.xxhash64("line_id", "bucket") % HOT_BUCKET_PROBE == 0)
        .groupBy("bucket")
        .count()
        .orderBy(F.desc("count"), "bucket")
        .limit(
            int(
                get_shuffle_parallelism(entries_df.sparkSession) / HOT_KEY_TASK_FRACTION
            )
        )
    )
    hot_sizes_df = (
        entries_df.join(F.broadcast(hot_buckets_df), "bucket", "left_semi")
        .groupBy("bucket")
        .count()
    )
    non_hot_df = entries_df.join(F.broadcast(hot_buckets_df), "bucket", "left_anti")
    counted_df = non_hot_df.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    )
    return counted_df.unionByName(entries_df.join(F.broadcast(hot_sizes_df), "bucket"))


def _band_hashes(lines: DataFrame, config: LineMatching) -> DataFrame:
    """Return each `line_id` with `bands`, an array of one hash per MinHash signature band."""
    utf16_bytes = F.col("units")
    last_start = F.col("last")
    # This runs once per character, so use bitwise operations to avoid overflow checks.
    starts = (
        F.col("start").bitwiseOR(2 * offset) for offset in range(SHINGLES_PER_ROW)
    )
    hash_cols = {
        f"hash_{i}": _shingle_hash(utf16_bytes, F.least(start, last_start), config)
        for i, start in enumerate(starts)
    }
    hashed_df = (
        lines.withColumn("units", _encode_utf16(F.col("line")))
        .withColumn("last", _last_shingle_start(utf16_bytes, config))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), last_start, F.lit(2 * SHINGLES_PER_ROW))),
        )
        .withColumns(hash_cols)
    )

    def compute_minhash(permutation: int) -> Column:
        # High bits determine the minimum, so XOR without rotation would often pick the same shingle.
        shift = permutation * ROTATION_BITS % 64
        mask = random.Random(permutation).getrandbits(64) - 2**63
        permuted = (
            f"(({name} << {shift}) | ({name} >>> {-shift % 64})) ^ {mask}"
            for name in hash_cols
        )
        return F.expr(f"min(least({', '.join(permuted)}))")

    band_rows = config.band_rows
    bands = (
        F.xxhash64(
            F.lit(band),
            *map(compute_minhash, range(band * band_rows, (band + 1) * band_rows)),
        )
        for band in range(config.bands)
    )
    return hashed_df.groupBy("line_id").agg(F.array(*bands).alias("bands"))


def _components(candidates_df: DataFrame, config: LineMatching) -> DataFrame:
    """Return the connected `component` of each line (`node`) with a match in one of its buckets."""
    members_df = candidates_df.select(
        "line_id", "centrality", F.explode("buckets").alias("bucket")
    )
    pivot_id = F.max(F.struct("centrality", "line_id"))["line_id"]
    pivots_df = members_df.groupBy("bucket").agg(pivot_id.alias("pivot_id"))
    non_pivots_df = checkpoint_to_scratch(
        skew_join(members_df.drop("centrality"), pivots_df, ["bucket"]).filter(
            "line_id != pivot_id"
        )
    )
    pivot_pairs_df = checkpoint_to_scratch(
        non_pivots_df.select("line_id", "pivot_id").distinct()
    )
    components_df = connected_components(
        _filter_matching_pairs(pivot_pairs_df, candidates_df, config)
    )
    multi_component_df = checkpoint_to_scratch(
        _find_multi_component_buckets(_with_component(non_pivots_df, components_df))
    )
    if multi_component_df.isEmpty():
        return components_df
    candidate_pairs_df = checkpoint_to_scratch(
        _find_cross_component_pairs(
            checkpoint_to_scratch(
                _with_sketch(multi_component_df, candidates_df, config)
            ),
            config,
        )
    )
    edges_df = _filter_matching_pairs(candidate_pairs_df, candidates_df, config).select(
        "component", "other_component"
    )
    merged_df = connected_components(edges_df)
    joined_df = skew_join(
        components_df, merged_df.toDF("component", "merged"), ["component"], "left"
    )
    new_nodes_df = merged_df.join(components_df, "node", "left_anti")
    relabelled_df = joined_df.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return relabelled_df.unionByName(new_nodes_df)


def _filter_matching_pairs(
    pairs_df: DataFrame, candidates_df: DataFrame, config: LineMatching
) -> DataFrame:
    """Keep rows whose first two columns are IDs of matching lines. The second may be skewed."""
    left_id_col, right_id_col, *_ = pairs_df.columns
    texts_df = candidates_df.select("line_id", "line")
    with_left_text_df = pairs_df.join(texts_df.toDF(left_id_col, "one"), left_id_col)
    pair_texts_df = skew_join(
        with_left_text_df,
        texts_df.toDF(right_id_col, "other"),
        [right_id_col],
        keys_like=pairs_df,
    )
    is_left_longer = F.octet_length("one") > F.octet_length("other")
    longer_line = F.when(is_left_longer, F.col("one")).otherwise(F.col("other"))
    shorter_line = F.when(is_left_longer, F.col("other")).otherwise(F.col("one"))
    # Byte length is an upper bound on shingle count, so skip shingling lines too short to match.
    may_match = F.octet_length(shorter_line) / F.size("longer") >= config.threshold
    difference_size = F.col("extra")
    jaccard = (F.size("shorter") - difference_size) / (
        F.size("longer") + difference_size
    )
    scored_df = (
        pair_texts_df.withColumn(
            "longer", _distinct_shingle_hashes(longer_line, config)
        )
        .withColumn(
            "shorter", F.when(may_match, _distinct_shingle_hashes(shorter_line, config))
        )
        .withColumn("extra", F.array_size(F.array_except("shorter", "longer")))
        .select(*pairs_df.columns, jaccard.alias("jaccard"))
    )
    matches_df = computed_once(scored_df, ["jaccard"]).filter(
        F.col("jaccard") >= config.threshold
    )
    return matches_df.drop("jaccard")


def _find_multi_component_buckets(non_pivots_df: DataFrame) -> DataFrame:
    """Return the lines in buckets that still span multiple components; `main` is the largest."""
    bucket_stats_df = (
        non_pivots_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.ceil(F.sum("count") / BLOCK_LINES).alias("blocks"),
        )
        .filter("components > 1")
    )
    members_df = skew_join(non_pivots_df, bucket_stats_df, ["bucket"])
    return members_df.select("bucket", "blocks", "main", "component", "line_id")


def _with_sketch(
    members_df: DataFrame, candidates_df: DataFrame, config: LineMatching
) -> DataFrame:
    """Add each line's `buckets`, shingle count (`shingles`) and parity sketch.

    Each shingle flips one bit, so the Hamming distance between two sketches is a lower bound on
    the size of the symmetric difference of their shingle sets.
    """
    lines_df = candidates_df.join(members_df, "line_id", "left_semi")
    word_index = F.shiftright("shingle", 6).bitwiseAND(SKETCH_WORDS - 1)
    bit_mask = F.expr("shiftleft(1L, CAST(shingle & 63 AS int))")
    sketch_exprs = (
        f"bit_xor(if(word = {i}, parity, 0)) AS sketch_{i}" for i in range(SKETCH_WORDS)
    )
    # Project the shingles as a separate column first, or Spark will not use codegen for the explode.
    sketches_df = (
        lines_df.select(
            "line_id", _distinct_shingle_hashes(F.col("line"), config).alias("shingles")
        )
        .select("line_id", F.explode_outer("shingles").alias("shingle"))
        .groupBy("line_id", word_index.alias("word"))
        .agg(F.count("*").alias("shingles"), F.bit_xor(bit_mask).alias("parity"))
        .groupBy("line_id")
        .agg(F.sum("shingles").alias("shingles"), *map(F.expr, sketch_exprs))
    )
    buckets_df = candidates_df.select("line_id", "buckets")
    return members_df.join(sketches_df, "line_id").join(buckets_df, "line_id")


def _find_cross_component_pairs(
    members_df: DataFrame, config: LineMatching
) -> DataFrame:
    """Pair each line outside its bucket's main component with candidates from other components."""
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    probe_df = (
        members_df.filter("component != main")
        .withColumn("block", all_blocks)
        .alias("stray")
    )
    index_df = members_df.withColumn("block", F.pmod("line_id", "blocks")).alias(
        "other"
    )

    should_compare = F.expr(
        "other.component = other.main OR other.component < stray.component"
    )
    hamming_distance = sum(
        F.bit_count(F.expr(f"stray.sketch_{i} ^ other.sketch_{i}")).cast("double")
        for i in range(SKETCH_WORDS)
    )
    size, other_size = (
        F.col(f"{side}.shingles").cast("double") for side in ("stray", "other")
    )
    max_distance = (size + other_size) * (
        (1 - config.threshold) / (1 + config.threshold)
    ) + 1e-6
    may_match = (F.abs(size - other_size) <= max_distance) & (
        hamming_distance <= max_distance
    )
    first_shared_bucket = F.array_min(
        F.array_intersect("stray.buckets", "other.buckets")
    )
    return (
        probe_df.join(index_df.hint("merge"), ["bucket", "block"])
        .filter(
            F.when(should_compare & may_match, first_shared_bucket).eqNullSafe(
                F.col("bucket")
            )
        )
        .select("other.line_id", "stray.line_id", "stray.component", "other.component")
        .toDF("other_id", "line_id", "component", "other_component")
    )


def _with_component(lines: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = lines.join(
        components_df.withColumnRenamed("node", "line_id"), "line_id", "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "line_id"))


def _encode_utf16(line: Column) -> Column:
    """Encode a line as UTF-16, whose two-byte code units allow constant-time shingle slicing."""
    # Making the result non-nullable avoids a null check for every shingle.
    return F.coalesce(F.encode(line, "UTF-16BE"), F.lit(b""))


def _last_shingle_start(utf16_bytes: Column, config: LineMatching) -> Column:
    """Return the 1-based byte position where the last shingle starts."""
    return F.greatest(F.length(utf16_bytes) - (2 * config.shingle - 1), F.lit(1))


def _shingle_hash(utf16_bytes: Column, start: Column, config: LineMatching) -> Column:
    return F.xxhash64(F.substring(utf16_bytes, start, 2 * config.shingle))


def _distinct_shingle_hashes(line: Column, config: LineMatching) -> Column:
    """Return a line's distinct shingle hashes. Lines shorter than one shingle are hashed whole."""

    def hash_shingles(utf16_bytes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(utf16_bytes, config), F.lit(2)
        )
        return F.transform(
            starts, lambda start: _shingle_hash(utf16_bytes, start, config)
        )

    # Wrapping the bytes in a single-element array avoids re-encoding the line for each shingle.
    return F.array_distinct(F.transform(F.array(_encode_utf16(line)), hash_shingles)[0])
