"""Link movies to books. A movie counts as based on a book when a single review lists both.

Reviews store titles in upper case. Only the service's titles and the book names are upper-cased
for the join, so a review title in any other form matches nothing. Throughout, the columns
`movie` and `book` hold these upper-case join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import skew_join
from viewlake.sources.tables import Tables


def linked_pairs(tables: Tables) -> DataFrame:
    """Return the distinct linked (`movie`, `book`) pairs."""
    return tables.cited_together().distinct()


def with_books(pairs: DataFrame, books: DataFrame) -> DataFrame:
    """Inner-join `pairs` to `books`, matching `book` to the upper-cased book name."""
    return skew_join(pairs, books.withColumn("book", F.upper("name")), ["book"])


def with_titles(pairs: DataFrame, titles: DataFrame, title_col: str) -> DataFrame:
    """Inner-join `pairs` to `titles`, matching `movie` to the upper-cased `title_col`."""
    return skew_join(pairs, titles.withColumn("movie", F.upper(title_col)), ["movie"])


def join_catalogues(tables: Tables, pairs: DataFrame) -> DataFrame:
    """Join `pairs` to both catalogues, replacing the join keys with the movie `title` and book `name`."""
    with_book_names = with_books(pairs, tables.books().select("name"))
    return with_titles(with_book_names, tables.movies().select("title"), "title").drop(
        "movie", "book"
    )


def mark_book_based(tables: Tables, titles: DataFrame) -> DataFrame:
    """Add a `book_based` flag to rows aggregated by `movie_title`.

    Any element in a review's list of books counts, whether or not it matches a known book.
    """
    book_based_movies = tables.cited_with_any_book().distinct()
    joined = titles.join(
        book_based_movies, F.upper("movie_title") == F.col("movie"), "left"
    )
    return joined.withColumn("book_based", F.col("movie").isNotNull()).drop("movie")
