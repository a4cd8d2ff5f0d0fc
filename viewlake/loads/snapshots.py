"""Change data capture across the vendor's full snapshots.

All rows whose name is null or duplicated within a delivery are excluded; no copy is kept.
Each job writes its own output table and returns it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators.documents import (
    flatten_authors,
    assign_review_ids,
    explode_nationalities,
)
from viewlake.operators.keys import validate_primary_key
from viewlake.operators.merge import merge_snapshot, build_version_history
from viewlake.schemas import BOOK_FEED, Table
from viewlake.scratch import materialize
from viewlake.sources.tables import StagedTables
from viewlake.sources.warehouse import Warehouse

MERGED_BOOKS = Table("merged_books", BOOK_FEED.columns | {"change": "string"})
MERGED_AUTHORS = Table(
    "merged_authors",
    {
        "name": "string",
        "birth_date": "string",
        "died_at": "string",
        "nationality_rows": "bigint",
        "labels": "string",
        "change": "string",
    },
)
MERGED_NATIONALITIES = Table(
    "merged_nationalities",
    {"id": "string", "label": "string", "slug": "string", "author": "string"},
)
MERGED_REVIEWS = Table(
    "merged_reviews",
    {
        "review_id": "string",
        "copy_no": "bigint",
        "text": "string",
        "rate": "bigint",
        "created": "string",
        "updated": "string",
        "first_seen": "date",
        "last_seen": "date",
        "retained": "boolean",
    },
)
BOOK_HISTORY = Table(
    "book_history",
    {
        "name": "string",
        "valid_from": "date",
        "valid_to": "date",
        "pages": "int",
        "author": "string",
        "publisher": "string",
        "last_seen": "date",
    },
)
AUTHOR_HISTORY = Table(
    "author_history",
    {
        "name": "string",
        "valid_from": "date",
        "valid_to": "date",
        "birth_date": "string",
        "died_at": "string",
        "nationality_rows": "bigint",
        "labels": "string",
        "last_seen": "date",
    },
)


def snapshot_merge_books(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the books, tagging each row with its change type."""
    staged = StagedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = validate_primary_key(
        _get_latest_snapshot(staged.read("book_snapshots")), "name"
    ).sound
    warehouse.replace(
        MERGED_BOOKS, merge_snapshot(staged.read("books"), snapshot, "name")
    )
    return warehouse.read(MERGED_BOOKS)


def snapshot_merge_authors(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into authors and nationalities, tagging each author's change type.

    Changing an author's nationalities counts as an update; reordering them does not.
    """
    staged = StagedTables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    existing_df, snapshot = (
        flatten_authors(validate_primary_key(documents, "metadata.name").sound)
        for documents in (
            staged.read("authors"),
            _get_latest_snapshot(staged.read("author_snapshots")),
        )
    )
    merged_df = materialize(merge_snapshot(existing_df, snapshot, "name"))
    warehouse.replace(MERGED_AUTHORS, _with_labels(merged_df))
    warehouse.replace(MERGED_NATIONALITIES, explode_nationalities(merged_df))
    return warehouse.read(MERGED_AUTHORS)


def snapshot_merge_reviews(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign stable review IDs, track first and last seen dates, and flag vendor deletions."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = StagedTables(spark, data_dir).read("review_snapshots")
    merged_df = (
        assign_review_ids(snapshots)
        .select("*", "content.text", "rating.rate")
        .groupBy("review_id", "copy_no", "text", "rate", "created", "updated")
        .agg(
            F.min("delivery").alias("first_seen"), F.max("delivery").alias("last_seen")
        )
        .withColumn(
            "retained", F.col("last_seen") < _latest_delivery_literal(snapshots)
        )
    )
    warehouse.replace(MERGED_REVIEWS, merged_df)
    return warehouse.read(MERGED_REVIEWS)


def book_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of books, preserving overwritten and deleted values."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = StagedTables(spark, data_dir).read("book_snapshots")
    valid_df = validate_primary_key(snapshots, "name", within=["delivery"]).sound
    warehouse.replace(BOOK_HISTORY, build_version_history(valid_df, "name"))
    return warehouse.read(BOOK_HISTORY)


def author_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of authors, used to explain changes in nationality metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots = StagedTables(spark, data_dir).read("author_snapshots")
    valid_df = validate_primary_key(
        snapshots, "metadata.name", within=["delivery"]
    ).sound
    versions = build_version_history(flatten_authors(valid_df), "name")
    warehouse.replace(AUTHOR_HISTORY, _with_labels(versions))
    return warehouse.read(AUTHOR_HISTORY)


def _with_labels(authors: DataFrame) -> DataFrame:
    """Add the `nationality_rows` count and the sorted, pipe-delimited nationality `labels`."""
    return authors.withColumns(
        {
            "nationality_rows": F.array_size("nationalities"),
            "labels": F.array_join(F.sort_array("nationalities.label"), "|"),
        }
    )


def _latest_delivery_literal(snapshots: DataFrame) -> Column:
    """Return the latest delivery date as a literal, so scans can prune other deliveries."""
    return F.lit(snapshots.agg(F.max("delivery")).first()[0]).cast("date")


def _get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(
        F.col("delivery") == _latest_delivery_literal(snapshots)
    ).drop("delivery")
