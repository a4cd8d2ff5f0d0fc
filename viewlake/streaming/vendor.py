"""Streaming jobs that update the vendor tables from incoming documents and snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import timestamp_ntz_literal, utc_now
from viewlake.loads.feeds import store_reviews
from viewlake.loads.quarantine import quarantine
from viewlake.operators.documents import assign_review_ids
from viewlake.operators.keys import validate_primary_key
from viewlake.operators.merge import get_latest_versions, upsert
from viewlake.schemas import BOOK_FEED, BOOKS
from viewlake.scratch import holding
from viewlake.sources.warehouse import Warehouse
from viewlake.streaming.job import StreamJob


def upsert_books(snapshots: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert full book snapshots, in any arrival order, and quarantine primary key violations."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        valid_df, invalid_df = validate_primary_key(
            batch_df, "name", within=["delivery"]
        )
        quarantine(warehouse, BOOK_FEED, invalid_df, F.col("delivery"))
        books = get_latest_versions(valid_df, "name").withColumn(
            "loaded_at", timestamp_ntz_literal(utc_now())
        )
        warehouse.replace(BOOKS, upsert(warehouse.read(BOOKS), books, "name"))

    return StreamJob("book_upserts", warehouse, snapshots, write_batch)


def split_reviews(documents: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append each incoming review to the three review tables.

    The input contains new documents, not snapshots, so identical reviews are not deduplicated.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name, now = f"stream-{batch_id}", utc_now()
        with holding() as persist:
            reviews = persist(assign_review_ids(batch_df, scope=batch_name))
            store_reviews(warehouse, reviews, batch_name, now.date(), now)

    return StreamJob("review_split", warehouse, documents, write_batch)
