"""Reports on the raw feed files, from the staging table that holds one row per line of text."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.fields import NUMBER_PATTERNS, csv_fields, unquoted
from viewlake.schemas import CSV_FEEDS, JSON_FEEDS, SESSION_FEED, Table
from viewlake.sources.csv_files import parse_records, split_lines
from viewlake.sources.json_files import arrays_from_lines, parse_arrays
from viewlake.sources.tables import StagedTables

FILE_KEYS = ["delivery", "file_name"]
# Inferred types from the narrowest to the widest. Eighteen digits always fit a bigint.
INFERRED_TYPES = ("bigint", "double", "string")
SHORT_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"


def scan_csv_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the session files and flag the lines that would fail a delivery."""
    lines = _read_feed_lines(spark, data_dir, SESSION_FEED).drop("feed")
    return parse_records(lines, SESSION_FEED, FILE_KEYS)


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each vendor file against its schema, and count its documents and child rows."""
    checks = (
        _check_json(_read_feed_lines(spark, data_dir, feed), feed)
        for feed in JSON_FEEDS
    )
    return reduce(DataFrame.unionByName, checks)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV delivery's column types from all its values, to detect schema drift.

    Malformed lines and lines whose field count differs from the header's are skipped.
    """
    lines = split_lines(
        _read_feed_lines(spark, data_dir, *CSV_FEEDS), ["feed", *FILE_KEYS], csv_fields
    )
    # Keep the header row, with no values, so that header-only files still report their columns.
    values = F.when(F.col("is_header"), F.array()).otherwise(F.col("fields"))
    fields = lines.filter(F.array_size("fields") == F.array_size("header")).select(
        "feed",
        "delivery",
        F.inline(F.arrays_zip("header", values)).alias("column_name", "field"),
    )
    value = unquoted(F.col("field"))
    type_index = (
        F.when(value.rlike(SHORT_INTEGER_PATTERN), 0)
        .when(value.rlike(NUMBER_PATTERNS["double"]), 1)
        .when(value != "", 2)
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), F.max(type_index)), F.lit("string")
    )
    return fields.groupBy("feed", "delivery", "column_name").agg(
        inferred_type.alias("inferred_type"),
        F.count_if(value != "").alias("filled_values"),
        F.count_if(value == "").alias("empty_values"),
    )


def _read_feed_lines(spark: SparkSession, data_dir: str, *feeds: Table) -> DataFrame:
    lines = StagedTables(spark, data_dir).read("landing_lines")
    return lines.filter(F.col("feed").isin([feed.name for feed in feeds]))


def _check_json(lines: DataFrame, feed: Table) -> DataFrame:
    array_columns = [
        name for name, dtype in feed.columns.items() if dtype.startswith("array")
    ]
    child_row_count = F.aggregate(
        "documents",
        F.lit(0).cast("bigint"),
        lambda total, document: sum(
            (
                F.coalesce(F.array_size(document[name]), F.lit(0))
                for name in array_columns
            ),
            total,
        ),
    )
    well_formed = F.bool_and(F.col("documents").isNotNull())
    return (
        parse_arrays(arrays_from_lines(lines, FILE_KEYS), feed)
        .groupBy(F.lit(feed.name).alias("feed"), *FILE_KEYS)
        .agg(
            well_formed.alias("well_formed"),
            F.when(well_formed, F.sum(F.array_size("documents"))).alias("documents"),
            F.when(well_formed, F.sum(child_row_count)).alias("child_rows"),
        )
    )
