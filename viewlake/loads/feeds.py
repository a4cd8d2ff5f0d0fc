"""Loaders that validate and store each of the six feeds."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.functions.digests import sum_of_digests
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators import documents
from viewlake.operators.columns import conform_to_schema
from viewlake.operators.keys import (
    ValidationResult,
    find_invalid_keys,
    find_orphan_keys,
    validate_foreign_key,
    validate_primary_key,
)
from viewlake.operators.merge import replace_children, upsert
from viewlake.operators.sessions import with_times
from viewlake.operators.skew import skew_join
from viewlake.parallel import run_concurrently
from viewlake.schemas import Table
from viewlake.scratch import materialize, unheld
from viewlake.sources.warehouse import Warehouse

Materializer = Callable[[DataFrame], DataFrame]


class FeedLoader(ABC):
    """Loads one `feed` into its `tables`, the first of which has the same name as the feed.

    Missing tables are created on initialization. Storing a delivery is idempotent, even after a
    partial failure.
    """

    feed: Table
    tables: tuple[Table, ...]
    primary_key: str | None = None

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        for table in self.tables:
            warehouse.create(table)

    def clean(self, records: DataFrame) -> DataFrame:
        """Drop invalid records that should not cause the whole delivery to be rejected."""
        return records

    def broken_key(self, records: DataFrame) -> str | None:
        """Describe primary key violations within the records, or return None if there are none."""
        key = self.primary_key
        return (
            _describe_violations(
                find_invalid_keys(records, key), f"null or repeated {key}"
            )
            if key
            else None
        )

    def objection(self, records: DataFrame, delivery: date) -> str | None:
        """Return a rejection reason if the delivery conflicts with stored data, otherwise None."""
        return None

    def screen(
        self, records: DataFrame, persist: Materializer = unheld
    ) -> ValidationResult:
        """Split records into valid rows and key violations, using `persist` for shared results."""
        if self.primary_key is None:
            return ValidationResult(records, records.limit(0))
        return validate_primary_key(records, self.primary_key, hold=persist)

    def split(self, records: DataFrame, persist: Materializer) -> dict[str, DataFrame]:
        """Split records into one DataFrame per target table, computing shared results once."""
        return {self.feed.name: records}

    @abstractmethod
    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        """Write records that satisfy the key constraints."""


class FullRefreshLoader(FeedLoader):
    """Overwrites the whole table with each delivery."""

    def objection(self, records: DataFrame, delivery: date) -> str | None:
        newer_df = self.warehouse.read(self.tables[0]).filter(
            F.col("delivery") > delivery
        )
        return None if newer_df.isEmpty() else "a later delivery is stored already"

    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        self.warehouse.replace(
            self.tables[0], records.withColumn("delivery", F.lit(delivery))
        )


class UsersLoader(FullRefreshLoader):
    """Overwrites the users table, unless doing so would orphan existing sessions.

    The check uses the warehouse's sessions by default. Pass `sessions` if they are stored elsewhere.
    """

    feed = schemas.USER_FEED
    tables = (schemas.USERS,)
    primary_key = "email"

    def __init__(self, warehouse: Warehouse, sessions: DataFrame | None = None) -> None:
        super().__init__(warehouse)
        self.sessions = sessions

    def objection(self, records: DataFrame, delivery: date) -> str | None:
        return super().objection(records, delivery) or self._abandoned_sessions(records)

    def _abandoned_sessions(self, records: DataFrame) -> str | None:
        existing_emails = self.warehouse.read(schemas.USERS).select("email")
        deleted_emails = existing_emails.join(records, "email", "left_anti")
        if deleted_emails.isEmpty():
            return None
        sessions = (
            self.warehouse.read(schemas.STREAMS)
            if self.sessions is None
            else self.sessions
        )
        session_emails = sessions.select(F.col("user_email").alias("email"))
        orphan_emails = skew_join(
            session_emails, deleted_emails, ["email"], "left_semi"
        ).distinct()
        return _describe_violations(orphan_emails, "missing email that sessions use")


class MoviesLoader(FullRefreshLoader):
    """Overwrites the movie catalogue."""

    feed = schemas.MOVIE_FEED
    tables = (schemas.MOVIES,)
    primary_key = "title"


class SessionsLoader(FeedLoader):
    """Appends sessions without deduplication. The user must exist or be null; movies are unchecked.

    A date can be redelivered: an identical batch adds no rows, and a different one is appended.
    """

    feed = schemas.SESSION_FEED
    tables = (schemas.STREAMS,)

    def objection(self, records: DataFrame, delivery: date) -> str | None:
        orphan_emails = find_orphan_keys(records.select("user_email"), self._emails())
        return _describe_violations(orphan_emails, "user_email that no user has")

    def screen(
        self, records: DataFrame, persist: Materializer = unheld
    ) -> ValidationResult:
        return validate_foreign_key(records, "user_email", self._emails(), persist)

    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        sessions = records.withColumn("delivery", F.lit(delivery))
        store_sessions(self.warehouse, sessions, _compute_batch_name(records, delivery))

    def _emails(self) -> DataFrame:
        return self.warehouse.read(schemas.USERS).select("email")


class BooksLoader(FeedLoader):
    """Upserts books by name, retaining those deleted by the vendor."""

    feed = schemas.BOOK_FEED
    tables = (schemas.BOOKS,)
    primary_key = "name"

    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        books = with_lineage(records, delivery, loaded_at)
        existing_df = self.warehouse.read(schemas.BOOKS)
        self.warehouse.replace(schemas.BOOKS, upsert(existing_df, books, "name"))


class AuthorsLoader(FeedLoader):
    """Upserts authors by name and replaces each delivered author's nationalities."""

    feed = schemas.AUTHOR_FEED
    tables = (schemas.AUTHORS, schemas.NATIONALITIES)
    primary_key = "metadata.name"

    def clean(self, records: DataFrame) -> DataFrame:
        return records.filter(F.col(self.primary_key).isNotNull())

    def split(self, records: DataFrame, persist: Materializer) -> dict[str, DataFrame]:
        authors = persist(documents.flatten_authors(records))
        return {
            "authors": authors,
            "nationalities": documents.explode_nationalities(authors),
        }

    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        existing_df = self.warehouse.read(schemas.AUTHORS)
        authors = with_lineage(documents.flatten_authors(records), delivery, loaded_at)
        parents = upsert(
            existing_df, conform_to_schema(authors, schemas.AUTHORS), "name"
        )

        current_df = authors.join(
            existing_df.filter(F.col("last_seen") > delivery), "name", "left_anti"
        )
        children = replace_children(
            self.warehouse.read(schemas.NATIONALITIES),
            documents.explode_nationalities(current_df).withColumn(
                "loaded_at", timestamp_ntz_literal(loaded_at)
            ),
            current_df.select(F.col("name").alias("author")),
        )
        # Write the parent table first so a failure between the two writes leaves no orphan rows.
        self.warehouse.replace(schemas.AUTHORS, parents)
        self.warehouse.replace(schemas.NATIONALITIES, children)


class ReviewsLoader(FeedLoader):
    """Appends reviews not already loaded by another delivery, along with their books and movies.

    Review IDs are derived from the full content, so existing reviews never need updating.
    """

    feed = schemas.REVIEW_FEED
    tables = (schemas.REVIEWS, schemas.REVIEWS_BOOKS, schemas.REVIEWS_MOVIES)

    def split(self, records: DataFrame, persist: Materializer) -> dict[str, DataFrame]:
        reviews = persist(documents.assign_review_ids(records))
        return {
            "reviews": documents.flatten_reviews(reviews),
            "reviews_books": documents.review_book_rows(reviews),
            "reviews_movies": documents.review_movie_rows(reviews),
        }

    def store(self, records: DataFrame, delivery: date, loaded_at: datetime) -> None:
        batch = _compute_batch_name(records, delivery)
        other_batches = self.warehouse.read(schemas.REVIEWS).filter(
            F.col("batch") != batch
        )
        existing_ids = other_batches.select(F.col("id").alias("review_id"))
        new_reviews = documents.assign_review_ids(records).join(
            existing_ids, "review_id", "left_anti"
        )
        # Materialize, since writing to the source table would invalidate a cache and recompute it.
        store_reviews(
            self.warehouse, materialize(new_reviews), batch, delivery, loaded_at
        )


# Load users before the sessions that reference them, and service feeds before vendor feeds.
LOAD_ORDER = (
    UsersLoader,
    MoviesLoader,
    SessionsLoader,
    AuthorsLoader,
    BooksLoader,
    ReviewsLoader,
)


def store_sessions(warehouse: Warehouse, sessions: DataFrame, batch: str) -> None:
    """Append sessions with parsed timestamps. Rewriting a `batch` replaces only its own rows."""
    if "file_name" not in sessions.columns:
        sessions = sessions.withColumn("file_name", F.lit(None))
    warehouse.append(schemas.STREAMS, with_times(sessions), batch)


def store_reviews(
    warehouse: Warehouse,
    reviews: DataFrame,
    batch: str,
    delivery: date,
    loaded_at: datetime,
) -> None:
    """Write reviews with assigned IDs to the `batch` partition of all three tables, parent first.

    `reviews` is read once per table, so it should be cached or materialized.
    """
    audit_columns = {
        "first_seen": F.lit(delivery),
        "loaded_at": timestamp_ntz_literal(loaded_at),
    }

    def write(table: Table, df: DataFrame) -> None:
        warehouse.append(table, df.withColumns(audit_columns), batch)

    write(schemas.REVIEWS, documents.flatten_reviews(reviews))
    child_writes = (
        partial(write, schemas.REVIEWS_BOOKS, documents.review_book_rows(reviews)),
        partial(write, schemas.REVIEWS_MOVIES, documents.review_movie_rows(reviews)),
    )
    run_concurrently(warehouse.spark, child_writes)


def with_lineage(df: DataFrame, delivery: date, loaded_at: datetime) -> DataFrame:
    """Add the `first_seen`, `last_seen` and `loaded_at` lineage columns to vendor rows."""
    delivery_col = F.lit(delivery)
    return df.withColumns(
        {
            "first_seen": delivery_col,
            "last_seen": delivery_col,
            "loaded_at": timestamp_ntz_literal(loaded_at),
        }
    )


def _compute_batch_name(records: DataFrame, delivery: date) -> str:
    """Name a batch by delivery date and a checksum independent of row order and file layout."""
    checksum = records.agg(sum_of_digests(records.columns)).first()[0]
    return f"{delivery}-{int(checksum or 0) % 2**64:016x}"


def _describe_violations(violations: DataFrame, description: str) -> str | None:
    """Return a message with the violation count and a first-column example, or None if empty."""
    count, example = violations.agg(F.count("*"), F.min(violations.columns[0])).first()
    return f"{description}: {count} value(s), such as {example!r}" if count else None
