"""Schemas for the six source feeds and their nine target tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and partition columns."""

    name: str
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class Key:
    """A key column of a table."""

    table: Table
    column: str


# The service's own feeds, delivered as CSV.
USER_FEED = Table(
    "users", {"email": "string", "first_name": "string", "last_name": "string"}
)
MOVIE_FEED = Table(
    "movies",
    {
        "title": "string",
        "duration_mins": "bigint",
        "original_language": "string",
        "size_mb": "bigint",
    },
)
SESSION_FEED = Table(
    "streams",
    {
        "movie_title": "string",
        "user_email": "string",
        "size_mb": "double",
        "start_at": "string",
        "end_at": "string",
    },
)
CSV_FEEDS = (USER_FEED, MOVIE_FEED, SESSION_FEED)

# The vendor's feeds, delivered as JSON arrays.
AUTHOR_FEED = Table(
    "authors",
    {
        "metadata": "struct<name:string,birth_date:string,died_at:string>",
        "nationalities": "array<struct<id:string,label:string,slug:string>>",
    },
)
BOOK_FEED = Table(
    "books",
    {"name": "string", "pages": "int", "author": "string", "publisher": "string"},
)
REVIEW_FEED = Table(
    "reviews",
    {
        "content": "struct<text:string>",
        "rating": "struct<rate:bigint,label:string>",
        "books": "array<struct<id:string,metadata:struct<title:string,pages:string>>>",
        "movies": "array<struct<id:bigint,title:string>>",
        "updated": "string",
        "created": "string",
    },
)
JSON_FEEDS = (AUTHOR_FEED, BOOK_FEED, REVIEW_FEED)

# Incident tickets: the periods in which a movie's file was faulty.
OUTAGES = Table(
    "outages",
    {
        "outage_id": "bigint",
        "movie_title": "string",
        "began_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
    },
)

# The raw feed files, one row per line of text.
LANDING_LINES = Table(
    "landing_lines",
    {
        "feed": "string",
        "delivery": "date",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
)

# The date of the nightly delivery that contained the row.
DELIVERY_COLUMNS = {"delivery": "date"}
# The first and last delivery that contained a vendor row, and when its values were loaded.
LINEAGE_COLUMNS = {
    "first_seen": "date",
    "last_seen": "date",
    "loaded_at": "timestamp_ntz",
}
# A review's load timestamp and its source delivery or micro-batch.
BATCH_COLUMNS = {"loaded_at": "timestamp_ntz", "batch": "string"}

USERS = Table("users", USER_FEED.columns | DELIVERY_COLUMNS)
MOVIES = Table("movies", MOVIE_FEED.columns | DELIVERY_COLUMNS)
# `batch` identifies a load or micro-batch. `file_name` is set when files are loaded individually.
STREAMS = Table(
    "streams",
    SESSION_FEED.columns
    | DELIVERY_COLUMNS
    | {
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "duration_s": "bigint",
        "start_date": "date",
        "file_name": "string",
        "batch": "string",
    },
    partition_by=("start_date", "delivery", "batch"),
)
BOOKS = Table("books", BOOK_FEED.columns | LINEAGE_COLUMNS)
AUTHORS = Table(
    "authors",
    {"name": "string", "birth_date": "string", "died_at": "string"} | LINEAGE_COLUMNS,
)
NATIONALITIES = Table(
    "nationalities",
    {
        "id": "string",
        "label": "string",
        "slug": "string",
        "author": "string",
        "loaded_at": "timestamp_ntz",
    },
)
REVIEWS = Table(
    "reviews",
    {
        "id": "string",
        "text": "string",
        "rate": "bigint",
        "label": "string",
        "updated": "string",
        "created": "string",
        "first_seen": "date",
    }
    | BATCH_COLUMNS,
    partition_by=("batch",),
)
REVIEWS_BOOKS = Table(
    "reviews_books",
    {"id": "string", "title": "string", "pages": "string", "review_id": "string"}
    | BATCH_COLUMNS,
    partition_by=("batch",),
)
REVIEWS_MOVIES = Table(
    "reviews_movies",
    {"id": "bigint", "title": "string", "review_id": "string"} | BATCH_COLUMNS,
    partition_by=("batch",),
)

SERVICE_TABLES = (USERS, MOVIES, STREAMS)
VENDOR_TABLES = (BOOKS, AUTHORS, NATIONALITIES, REVIEWS, REVIEWS_BOOKS, REVIEWS_MOVIES)

PRIMARY_KEYS = (
    Key(USERS, "email"),
    Key(MOVIES, "title"),
    Key(BOOKS, "name"),
    Key(AUTHORS, "name"),
    Key(REVIEWS, "id"),
)
# Pairs of (child key, referenced parent key).
FOREIGN_KEYS = (
    (Key(STREAMS, "user_email"), Key(USERS, "email")),
    (Key(NATIONALITIES, "author"), Key(AUTHORS, "name")),
    (Key(REVIEWS_BOOKS, "review_id"), Key(REVIEWS, "id")),
    (Key(REVIEWS_MOVIES, "review_id"), Key(REVIEWS, "id")),
)
