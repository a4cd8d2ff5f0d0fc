"""Flatten the vendor's nested author and review documents into parent and child rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import repeat_rows
from viewlake.schemas import REVIEW_FEED

# Placeholder labels that the vendor uses for an unknown nationality.
UNKNOWN_LABELS = ("", "None")


def flatten_authors(documents: DataFrame) -> DataFrame:
    """Flatten author documents into `name`, `birth_date`, `died_at` and cleaned `nationalities`.

    Unknown labels are removed; duplicates and null labels are kept. The array is sorted and never
    null, so two arrays are equal exactly when their child rows are. Extra columns pass through.
    """
    known = F.filter("nationalities", _is_known)
    normalised = F.transform(
        known,
        lambda item: F.struct(
            *(item[name].alias(name) for name in ("id", "label", "slug"))
        ),
    )
    nationalities = F.coalesce(F.sort_array(normalised), F.array())
    cleaned = documents.withColumn("nationalities", nationalities)
    return cleaned.select("metadata.*", "*").drop("metadata")


def explode_nationalities(authors: DataFrame) -> DataFrame:
    """Explode flattened authors into one row per nationality: `id`, `label`, `slug`, `author`."""
    return authors.select(F.inline("nationalities"), F.col("name").alias("author"))


def assign_review_ids(documents: DataFrame, scope: str = "") -> DataFrame:
    """Assign each review a `copy_no` among its exact duplicates and a deterministic `review_id`.

    Reviews have no natural key, so the ID is a hash of the whole document followed by the copy
    number. It does not depend on row order, and a redelivered review gets the same ID.
    Duplicates are numbered separately for each value of any extra column, such as `delivery`.
    IDs generated under different scopes never collide.
    """
    review_json = F.to_json(
        F.struct(*REVIEW_FEED.columns), {"ignoreNullFields": "false"}
    )
    digest = F.sha2(F.concat(F.lit(scope), review_json), 256)
    copy_counts = documents.groupBy(*documents.columns).agg(
        F.count("*").alias("copies")
    )
    numbered = repeat_rows(
        copy_counts.withColumn("digest", digest), F.col("copies"), "copy_no"
    )
    review_id = F.concat_ws("-", "digest", "copy_no")
    return numbered.select(review_id.alias("review_id"), "copy_no", *documents.columns)


def flatten_reviews(reviews: DataFrame) -> DataFrame:
    """Select the scalar fields of reviews that have been assigned a `review_id`."""
    return reviews.select(
        F.col("review_id").alias("id"), "content.text", "rating.*", "updated", "created"
    )


def review_book_rows(reviews: DataFrame) -> DataFrame:
    """Explode `books` into child rows with their `review_id`, keeping duplicates and nulls."""
    exploded = reviews.select("review_id", F.explode("books").alias("book"))
    return exploded.select("book.id", "book.metadata.*", "review_id")


def review_movie_rows(reviews: DataFrame) -> DataFrame:
    """Explode `movies` into child rows with their `review_id`, keeping duplicates and nulls."""
    return reviews.select(F.inline("movies"), "review_id")


def explode_distinct_titles(titles_col: str) -> Column:
    """Explode a review's title array into one row per distinct non-null title."""
    return F.explode(F.array_except(titles_col, F.array(F.lit(None))))


def extract_movie_book_pairs(reviews: DataFrame) -> DataFrame:
    """Return each review's distinct (`movie`, `book`) pairs with its `rate`.

    Pairs are generated within a single document, so no join or shuffle is needed.
    """
    movies = reviews.select(
        "rate", explode_distinct_titles("movies").alias("movie"), "books"
    )
    return movies.select(
        "rate", "movie", explode_distinct_titles("books").alias("book")
    )


def _is_known(nationality: Column) -> Column:
    label = nationality["label"]
    return label.isNull() | ~label.isin(*UNKNOWN_LABELS)
