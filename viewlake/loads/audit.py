"""Audit the stored tables for primary and foreign key violations.

The nightly load enforces key constraints, but streaming jobs and backfills do not, and nothing
prevents direct writes to a Parquet table.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.loads.backfill import as_warehouse
from viewlake.operators.keys import find_invalid_keys, find_orphan_keys
from viewlake.schemas import CSV_FEEDS, FOREIGN_KEYS, JSON_FEEDS, PRIMARY_KEYS, Key


def audit_stored_keys(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the values and rows that violate each primary and foreign key of the nine tables."""
    warehouse = as_warehouse(spark, data_dir, CSV_FEEDS + JSON_FEEDS, warehouse_dir)

    def read_key_column(key: Key) -> DataFrame:
        return warehouse.read(key.table).select(key.column)

    pk_summaries = (
        _summarize_violations(
            "primary", key, find_invalid_keys(read_key_column(key), key.column)
        )
        for key in PRIMARY_KEYS
    )
    fk_summaries = (
        _summarize_violations(
            "foreign",
            child,
            find_orphan_keys(read_key_column(child), read_key_column(parent)),
        )
        for child, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, [*pk_summaries, *fk_summaries])


def _summarize_violations(key_type: str, key: Key, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(key.table.name).alias("table_name"),
        F.lit(key.column).alias("column_name"),
        F.lit(key_type).alias("kind"),
        F.count("*").alias("bad_values"),
        F.coalesce(F.sum("occurrences"), F.lit(0)).alias("bad_rows"),
    )
