"""A common read interface for reports over raw staging tables or loaded warehouse tables."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.functions.measures import nan_to_null
from viewlake.operators.documents import (
    extract_movie_book_pairs,
    explode_distinct_titles,
    flatten_authors,
    explode_nationalities,
)
from viewlake.operators.sessions import may_start_in, parse_sessions
from viewlake.operators.skew import skew_join
from viewlake.periods import Period
from viewlake.schemas import DELIVERY_COLUMNS, Table
from viewlake.sources.warehouse import Warehouse

STAGING_TABLES = {
    table.name: table
    for table in (
        schemas.USER_FEED,
        schemas.MOVIE_FEED,
        Table("streams", schemas.SESSION_FEED.columns | DELIVERY_COLUMNS),
        Table("playback_sessions", schemas.SESSION_FEED.columns | DELIVERY_COLUMNS),
        *schemas.JSON_FEEDS,
        Table("author_snapshots", schemas.AUTHOR_FEED.columns | DELIVERY_COLUMNS),
        Table("book_snapshots", schemas.BOOK_FEED.columns | DELIVERY_COLUMNS),
        Table("review_snapshots", schemas.REVIEW_FEED.columns | DELIVERY_COLUMNS),
        schemas.OUTAGES,
        schemas.LANDING_LINES,
    )
}


class Tables(ABC):
    """Interface to the input tables that reports read."""

    @abstractmethod
    def sessions(self, *columns: str, started: Period | None = None) -> DataFrame:
        """Return the given columns of the stored session schema, with NaN sizes as null.

        If `started` is given, only sessions that start in that period are read.
        """

    @abstractmethod
    def users(self) -> DataFrame:
        """Return the user accounts, one row per `email`."""

    @abstractmethod
    def movies(self) -> DataFrame:
        """Return the movie catalogue, one row per `title`."""

    @abstractmethod
    def books(self) -> DataFrame:
        """Return the vendor's books, one row per `name`."""

    @abstractmethod
    def author_names(self) -> DataFrame:
        """Return the distinct `author` names."""

    @abstractmethod
    def nationalities(self) -> DataFrame:
        """Return `author` and nationality `label` pairs, which may include duplicates or nulls."""

    @abstractmethod
    def reviews(self) -> DataFrame:
        """Return each review's `rate` and its `movies` and `books` title arrays."""

    @abstractmethod
    def review_texts(self) -> DataFrame:
        """Return each review's `created`, `text` and `rate`."""

    @abstractmethod
    def outages(self) -> DataFrame:
        """Return the incident tickets, one row per `outage_id`."""

    @abstractmethod
    def cited_together(self) -> DataFrame:
        """Return the non-null `movie` and `book` title pairs in each review. Pairs may repeat."""

    @abstractmethod
    def cited_with_any_book(self) -> DataFrame:
        """Return the non-null `movie` titles in reviews that cite a book. Titles may repeat."""

    def with_movie(
        self,
        sessions: DataFrame,
        *columns: str,
        how: str = "inner",
        started: Period | None = None,
    ) -> DataFrame:
        """Join catalogue columns to sessions on exact title, with movie size as `movie_size_mb`.

        If the sessions are filtered to a period, pass it as `started` to limit skew detection
        to that period.
        """
        catalogue = self.movies().withColumnsRenamed(
            {"title": "movie_title", "size_mb": "movie_size_mb"}
        )
        lookup = catalogue.select("movie_title", *columns)
        titles = self.sessions("movie_title", started=started)
        return skew_join(sessions, lookup, ["movie_title"], how, keys_like=titles)


class StagedTables(Tables):
    """A folder of `<name>.parquet` staging tables containing the raw, unvalidated feeds."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, table_name: str) -> DataFrame:
        """Read one of the `STAGING_TABLES` without transforming it."""
        reader = self.spark.read.schema(STAGING_TABLES[table_name].ddl)
        return reader.parquet(f"{self.folder}/{table_name}.parquet")

    def deliveries(self, *table_names: str) -> list[date]:
        """Return the distinct delivery dates across the given tables, oldest first."""
        delivery_dates = reduce(
            DataFrame.union,
            (self.read(name).select("delivery") for name in table_names),
        )
        return sorted(row.delivery for row in delivery_dates.distinct().collect())

    def sessions(self, *columns: str, started: Period | None = None) -> DataFrame:
        streams = self.read("streams")
        if started is None:
            return parse_sessions(streams, *columns)
        required_columns = dict.fromkeys([*columns, "start_ts"])
        candidates = parse_sessions(
            streams.filter(may_start_in(started)), *required_columns
        )
        return candidates.filter(started.holds("start_ts")).select(*columns)

    def users(self) -> DataFrame:
        return self.read("users")

    def movies(self) -> DataFrame:
        return self.read("movies")

    def books(self) -> DataFrame:
        return self.read("books")

    def author_names(self) -> DataFrame:
        names = self.read("authors").select(F.col("metadata.name").alias("author"))
        return names.dropna().distinct()

    def nationalities(self) -> DataFrame:
        return explode_nationalities(flatten_authors(self.read("authors")))

    def reviews(self) -> DataFrame:
        return self.read("reviews").select(
            "rating.rate",
            F.col("movies.title").alias("movies"),
            F.col("books.metadata.title").alias("books"),
        )

    def cited_together(self) -> DataFrame:
        return extract_movie_book_pairs(self.reviews()).drop("rate")

    def cited_with_any_book(self) -> DataFrame:
        reviews_with_books = self.reviews().filter(F.array_size("books") > 0)
        return reviews_with_books.select(
            explode_distinct_titles("movies").alias("movie")
        )

    def review_texts(self) -> DataFrame:
        return self.read("reviews").select("created", "content.text", "rating.rate")

    def outages(self) -> DataFrame:
        return self.read("outages")


class LoadedTables(Tables):
    """The flattened warehouse tables maintained by the load jobs."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def register_views(self) -> None:
        """Register temp views over the current service, vendor and outage tables."""
        for table in (*schemas.SERVICE_TABLES, *schemas.VENDOR_TABLES, schemas.OUTAGES):
            self.warehouse.read(table).createOrReplaceTempView(table.name)

    def sessions(self, *columns: str, started: Period | None = None) -> DataFrame:
        sessions = self._streams
        if started is not None:
            sessions = sessions.filter(
                started.holds_day("start_date") & started.holds("start_ts")
            )
        return sessions.withColumn("size_mb", nan_to_null("size_mb")).select(*columns)

    def users(self) -> DataFrame:
        return self.warehouse.read(schemas.USERS).select(*schemas.USER_FEED.columns)

    def movies(self) -> DataFrame:
        return self.warehouse.read(schemas.MOVIES).select(*schemas.MOVIE_FEED.columns)

    def books(self) -> DataFrame:
        return self.warehouse.read(schemas.BOOKS).select(*schemas.BOOK_FEED.columns)

    def author_names(self) -> DataFrame:
        return self.warehouse.read(schemas.AUTHORS).select(
            F.col("name").alias("author")
        )

    def nationalities(self) -> DataFrame:
        return self.warehouse.read(schemas.NATIONALITIES)

    def reviews(self) -> DataFrame:
        ratings = self.warehouse.read(schemas.REVIEWS).select(
            F.col("id").alias("review_id"), "rate"
        )
        return (
            ratings.join(
                self._titles(schemas.REVIEWS_MOVIES, "movies"), "review_id", "left"
            )
            .join(self._titles(schemas.REVIEWS_BOOKS, "books"), "review_id", "left")
            .drop("review_id")
        )

    def cited_together(self) -> DataFrame:
        movies = self._cited(schemas.REVIEWS_MOVIES, "movie")
        books = self._cited(schemas.REVIEWS_BOOKS, "book")
        return movies.join(books, "review_id").dropna().drop("review_id")

    def cited_with_any_book(self) -> DataFrame:
        movies = self._cited(schemas.REVIEWS_MOVIES, "movie").dropna()
        books = self.warehouse.read(schemas.REVIEWS_BOOKS)
        return movies.join(books, "review_id", "left_semi").drop("review_id")

    def review_texts(self) -> DataFrame:
        return self.warehouse.read(schemas.REVIEWS).select("created", "text", "rate")

    def outages(self) -> DataFrame:
        return self.warehouse.read(schemas.OUTAGES)

    @cached_property
    def _streams(self) -> DataFrame:
        """The sessions table, memoized so that its many partitions are listed only once."""
        return self.warehouse.read(schemas.STREAMS)

    def _cited(self, child_table: Table, alias: str) -> DataFrame:
        return self.warehouse.read(child_table).select(
            "review_id", F.col("title").alias(alias)
        )

    def _titles(self, child_table: Table, alias: str) -> DataFrame:
        """Rebuild each review's title array. Titles are wrapped in structs to preserve nulls."""
        titles = F.collect_list(F.struct("title"))["title"]
        return (
            self.warehouse.read(child_table)
            .groupBy("review_id")
            .agg(titles.alias(alias))
        )


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in `data_dir`, which is a warehouse or a folder of staging tables."""
    warehouse = Warehouse(spark, data_dir)
    return (
        LoadedTables(warehouse) if warehouse.exists() else StagedTables(spark, data_dir)
    )
