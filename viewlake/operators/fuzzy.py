"""Fuzzy-match strings within an edit distance of one, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import skew_join, get_shuffle_parallelism


def join_within_one_edit(
    texts: DataFrame, text_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Join texts to all targets at most one insertion, deletion or substitution away.

    Two such strings become equal when at most one character is deleted from each. Joining on the
    hashes of these deletion variants therefore misses no match and yields only candidates at most
    two edits apart. Full rows are joined back for those candidates only. Adds a `distance` column.
    """
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might broadcast.
    text_variants = _hash_deletion_variants(texts, text_col, "_text").hint("merge")
    hash_matches = skew_join(
        _hash_deletion_variants(targets, target_col, "_target"),
        text_variants,
        ["_deletion"],
    )
    candidates = (
        hash_matches.select("_text", "_target")
        .distinct()
        .join(texts.withColumn("_text", F.xxhash64(text_col)), "_text")
        .join(targets.withColumn("_target", F.xxhash64(target_col)), "_target")
    )
    distance = F.levenshtein(text_col, target_col, threshold=1)
    scored = candidates.drop("_text", "_target").withColumn("distance", distance)
    return scored.filter(F.col("distance") >= 0)


def _hash_deletion_variants(df: DataFrame, text_col: str, hash_col: str) -> DataFrame:
    """Pair each text's hash (`hash_col`) with hashes of itself and its one-character deletions."""
    text, position = F.col(text_col), F.col("_at")
    # Deleting any character of a run gives the same variant; deleting past the end is a no-op.
    is_run_end = F.substring(text, position, 1) != F.substring(text, position + 1, 1)
    variant = F.overlay(text, F.lit(""), position, F.lit(1))
    return (
        df.repartition(get_shuffle_parallelism(df.sparkSession), text)
        .withColumn(hash_col, F.xxhash64(text))
        .withColumn("_at", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .filter(is_run_end | (position > F.length(text)))
        .select(hash_col, F.xxhash64(variant).alias("_deletion"))
    )
