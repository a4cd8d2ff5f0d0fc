"""Validate primary and foreign key constraints, which Parquet tables cannot enforce."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import reusable_skew_join
from viewlake.scratch import unheld


class ValidationResult(NamedTuple):
    """Rows that satisfy a key constraint (`sound`) and rows that violate it (`offending`)."""

    sound: DataFrame
    offending: DataFrame


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate primary key `value` with its number of `occurrences`."""
    counts = df.groupBy(F.col(key).alias("value")).agg(
        F.count("*").alias("occurrences")
    )
    return counts.filter(F.col("value").isNull() | (F.col("occurrences") > 1))


def validate_primary_key(
    df: DataFrame,
    key: str,
    within: Sequence[str] = (),
    hold: Callable[[DataFrame], DataFrame] = unheld,
) -> ValidationResult:
    """Reject rows whose key is null or duplicated in the group defined by the `within` columns.

    All rows that share a key are rejected, since there is no way to tell which one is correct.
    """
    keyed = df.withColumn("_key", F.col(key)).filter(F.col("_key").isNotNull())
    key_cols = [*within, "_key"]
    counts = keyed.groupBy(*key_cols).count()
    duplicate_keys = counts.filter(F.col("count") > 1).select(
        *key_cols, F.lit(True).alias("_repeated")
    )
    flagged = reusable_skew_join(keyed, duplicate_keys, key_cols, "left", hold)
    valid_df, invalid_df = _split_by_validity(
        flagged, F.col("_repeated").isNull(), df.columns
    )
    return ValidationResult(
        valid_df, invalid_df.unionByName(df.filter(F.col(key).isNull()))
    )


def anti_join_aggregated(
    aggregated: DataFrame, key: Column, reference_keys: DataFrame
) -> DataFrame:
    """Return the aggregated rows whose `key` is not in the single-column `reference_keys`.

    Spark would push an anti join below the aggregation, where a hot key still has many rows.
    An outer join is used instead because it is not pushed down.
    """
    joined = aggregated.join(
        reference_keys.toDF("_partner"), key == F.col("_partner"), "left"
    )
    return joined.filter(F.col("_partner").isNull()).drop("_partner")


def find_orphan_keys(
    values: DataFrame, reference_keys: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Return each non-null `value` missing from `reference_keys`, with its `occurrences`.

    Both DataFrames have one column. `join_key` is an optional expression over `value` to look up
    instead of the value itself. Values are aggregated before the join, so a hot key is one row.
    """
    counts = (
        values.toDF("value")
        .dropna()
        .groupBy("value")
        .agg(F.count("*").alias("occurrences"))
    )
    return anti_join_aggregated(
        counts, F.col("value") if join_key is None else join_key, reference_keys
    )


def validate_foreign_key(
    df: DataFrame,
    key: str,
    parent_keys: DataFrame,
    hold: Callable[[DataFrame], DataFrame] = unheld,
) -> ValidationResult:
    """Reject rows whose non-null key is missing from `parent_keys`, one column of unique keys.

    Only distinct keys are joined to the parent keys, and only once if `hold` is given. The rows are
    then joined to the orphan keys, which are usually few enough to avoid shuffling the rows.
    """
    orphan_keys = find_orphan_keys(df.select(key), parent_keys).select(
        F.col("value").alias(key), F.lit(True).alias("_unknown")
    )
    flagged = reusable_skew_join(df, orphan_keys, [key], "left", hold)
    return _split_by_validity(flagged, F.col("_unknown").isNull(), df.columns)


def _split_by_validity(
    df: DataFrame, is_valid: Column, columns: list[str]
) -> ValidationResult:
    return ValidationResult(
        df.filter(is_valid).select(*columns), df.filter(~is_valid).select(*columns)
    )
