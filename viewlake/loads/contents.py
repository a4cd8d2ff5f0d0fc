"""Read the normalized vendor tables as denormalized views for inspection and export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.operators.documents import extract_movie_book_pairs
from viewlake.sources.tables import LoadedTables
from viewlake.sources.warehouse import Warehouse


def read_stored_authors(warehouse: Warehouse) -> DataFrame:
    """Return authors joined to their nationalities, keeping one row for each author with none."""
    authors = warehouse.read(schemas.AUTHORS).select("name", "birth_date", "died_at")
    nationalities = warehouse.read(schemas.NATIONALITIES)
    nationality_count = F.count("author").over(Window.partitionBy("name"))
    return authors.join(nationalities, F.col("name") == F.col("author"), "left").select(
        *authors.columns,
        nationality_count.alias("nationality_rows"),
        "id",
        "label",
        "slug"
    )


def read_stored_reviews(warehouse: Warehouse) -> DataFrame:
    """Union the three review tables, tagging each row's `kind` as review, book or movie."""
    reviews = warehouse.read(schemas.REVIEWS).select(
        F.col("id").alias("review_id"), "text", "rate", "label", "updated", "created"
    )
    item_id = F.col("id").cast("string").alias("item_id")
    books = warehouse.read(schemas.REVIEWS_BOOKS).select(
        F.lit("book").alias("kind"), "review_id", item_id, "title", "pages"
    )
    movies = warehouse.read(schemas.REVIEWS_MOVIES).select(
        F.lit("movie").alias("kind"), "review_id", item_id, "title"
    )
    item_rows = books.unionByName(movies, allowMissingColumns=True).join(
        reviews, "review_id"
    )
    review_rows = reviews.withColumn("kind", F.lit("review"))
    all_rows = review_rows.unionByName(item_rows, allowMissingColumns=True)
    return all_rows.select("kind", *reviews.columns, "item_id", "title", "pages")


def count_movie_book_pairs(warehouse: Warehouse) -> DataFrame:
    """Count the stored `reviews` in which each `movie` and `book` pair co-occurs."""
    pairs = extract_movie_book_pairs(LoadedTables(warehouse).reviews())
    return pairs.groupBy("movie", "book").agg(F.count("*").alias("reviews"))
