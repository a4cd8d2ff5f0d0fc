"""Reports on movies adapted from books and their viewership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import (
    mb_to_gb,
    percentage,
    reaches_watch_share,
    valid_rating_or_null,
)
from viewlake.operators.documents import (
    extract_movie_book_pairs,
    explode_distinct_titles,
)
from viewlake.operators.fuzzy import join_within_one_edit
from viewlake.operators.graph import connected_components, shortest_path_lengths
from viewlake.operators.keys import find_orphan_keys
from viewlake.operators.ranks import top_per_group
from viewlake.operators.skew import skew_join
from viewlake.periods import Period
from viewlake.plans.links import (
    join_catalogues,
    linked_pairs,
    mark_book_based,
    with_books,
)
from viewlake.scratch import materialize
from viewlake.sources.tables import Tables, open_tables

# Node ID prefixes that distinguish movies and books of the same name in one graph. Movies sort first.
_MOVIE_MARK, _BOOK_MARK = "0", "1"
_WORD_BITS = 64


def movie_book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each linked catalogue movie and book with the pair's review count and mean rating."""
    tables = open_tables(spark, data_dir)
    review_stats = (
        extract_movie_book_pairs(tables.reviews())
        .groupBy("movie", "book")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(valid_rating_or_null(F.col("rate"))).alias("mean_rate"),
        )
    )
    links = join_catalogues(tables, review_stats)
    return links.select("title", F.col("name").alias("book"), "reviews", "mean_rate")


def repair_review_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue title for each cited movie that is unmatched due to case, padding or a typo.

    The suggestion is the closest title within edit distance 1, with ties broken lexicographically.
    """
    tables = open_tables(spark, data_dir)
    catalogue = tables.movies().select("title", F.upper("title").alias("movie"))
    cited_titles = tables.reviews().select(F.explode("movies"))
    unmatched = materialize(
        find_orphan_keys(cited_titles, catalogue.select("movie"))
        .toDF("cited_title", "mentions")
        .withColumn("cleaned", F.upper(F.trim("cited_title")))
        .filter(F.col("cleaned") != "")
    )
    best_matches = (
        join_within_one_edit(
            unmatched.select("cleaned").distinct(), "cleaned", catalogue, "movie"
        )
        .groupBy("cleaned")
        .agg(F.min(F.struct("distance", "title")).alias("best"))
    )
    suggestions = unmatched.join(best_matches, "cleaned", "left")
    return suggestions.select("cited_title", "mentions", "best.title", "best.distance")


def adaptation_reach_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed adaptations, sessions and viewers per author nationality and month.

    A popular movie is linked to nearly every nationality. To avoid duplicating its sessions for
    each one, nationalities are encoded as a bitmask, which is unpacked only after the sessions
    have been aggregated per viewer and per title.
    """
    tables = open_tables(spark, data_dir)
    label_positions, movie_bitmasks = _build_nationality_bitmasks(tables)
    sessions = (
        tables.sessions("movie_title", "user_email", "start_date")
        .filter(F.col("start_date").isNotNull())
        .select(
            "movie_title",
            "user_email",
            F.upper("movie_title").alias("movie"),
            F.trunc("start_date", "month").alias("month"),
        )
    )
    title_keys = ["month", "word", "movie_title"]
    viewer_keys = ["month", "word", "user_email"]
    aggregated = (
        skew_join(sessions, movie_bitmasks, ["movie"])
        .groupingSets([title_keys, viewer_keys], *title_keys, "user_email")
        .agg(F.bit_or("bits").alias("bits"), F.count("*").alias("sessions"))
    )
    reach = (
        aggregated.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
        )
        .filter(F.getbit("bits", "bit") == 1)
        .groupBy("month", "word", "bit")
        .agg(
            F.count("movie_title").alias("movies"),
            F.sum(F.when(F.col("movie_title").isNotNull(), F.col("sessions"))).alias(
                "sessions"
            ),
            F.count("user_email").alias("viewers"),
        )
    )
    labelled = reach.join(label_positions, ["word", "bit"])
    return labelled.select("label", "month", "movies", "sessions", "viewers")


def book_share_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book-based percentage of streamed titles and sessions per original language."""
    tables = open_tables(spark, data_dir)
    title_counts = (
        tables.sessions("movie_title")
        .groupBy("movie_title")
        .agg(F.count("*").alias("n"))
    )
    languages = tables.movies().select(
        F.col("title").alias("movie_title"), "original_language"
    )
    book_based_sessions = F.sum(F.when(F.col("book_based"), F.col("n")).otherwise(0))
    return (
        mark_book_based(tables, title_counts.join(languages, "movie_title"))
        .groupBy("original_language")
        .agg(
            F.count("*").alias("titles"),
            F.sum("n").alias("sessions"),
            percentage(F.count_if("book_based"), F.count("*")).alias(
                "title_percentage"
            ),
            percentage(book_based_sessions, F.sum("n")).alias("session_percentage"),
        )
    )


def author_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's book count, books with a streamed adaptation, and viewing totals.

    A movie counts once per author, however many of the author's books it is linked to.
    """
    tables = open_tables(spark, data_dir)
    books = tables.books().select("name", "author").filter(F.col("author").isNotNull())
    viewing_stats = _aggregate_viewing_by_movie(tables)
    streamed = materialize(
        skew_join(with_books(linked_pairs(tables), books), viewing_stats, ["movie"])
    )
    book_counts = books.groupBy("author").agg(F.count("*").alias("books"))
    streamed_book_counts = streamed.groupBy("author").agg(
        F.count_distinct("name").alias("streamed_books")
    )
    audience_stats = (
        streamed.select("author", *viewing_stats.columns)
        .distinct()
        .groupBy("author")
        .agg(
            F.sum("movies").alias("movies"),
            F.sum("sessions").alias("sessions"),
            mb_to_gb(F.sum("size_mb")).alias("size_gb"),
        )
    )
    return (
        tables.author_names()
        .join(book_counts, "author", "left")
        .join(streamed_book_counts, "author", "left")
        .join(audience_stats, "author", "left")
        .fillna(0)
    )


def publisher_top_adaptations(
    spark: SparkSession, data_dir: str, *, month: date = defaults.MONTH, places: int = 3
) -> DataFrame:
    """Return each publisher's top books, ranked by their adaptations' sessions in the month."""
    tables = open_tables(spark, data_dir)
    viewing_stats = _aggregate_viewing_by_movie(tables, Period.month(month)).drop(
        "size_mb"
    )
    book_stats = (
        skew_join(linked_pairs(tables), viewing_stats, ["movie"])
        .groupBy("book")
        .agg(F.sum("movies").alias("movies"), F.sum("sessions").alias("sessions"))
    )
    books_with_publisher = tables.books().filter(F.col("publisher").isNotNull())
    candidates = books_with_publisher.join(book_stats, F.upper("name") == F.col("book"))
    top_books = top_per_group(
        candidates, ["publisher"], [F.desc("sessions"), F.asc("name")], places
    )
    return top_books.select(
        "publisher", "place", F.col("name").alias("book"), "movies", "sessions"
    )


def ratings_versus_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catalogue movie's ratings with its share of sessions watched at least halfway."""
    tables = open_tables(spark, data_dir)
    ratings = (
        tables.reviews()
        .select(
            "rate",
            F.array_size("books").alias("listed"),
            explode_distinct_titles("movies").alias("movie"),
        )
        .groupBy("movie")
        .agg(
            F.count("*").alias("reviews"),
            F.avg(valid_rating_or_null(F.col("rate"))).alias("mean_rate"),
            F.bool_or(F.col("listed") > 0).alias("book_based"),
        )
    )
    sessions_with_duration = tables.sessions("movie_title", "duration_s").filter(
        F.col("duration_s").isNotNull()
    )
    viewing_stats = (
        tables.with_movie(sessions_with_duration, "duration_mins")
        .groupBy(F.col("movie_title").alias("title"))
        .agg(
            F.count("*").alias("sessions"),
            F.avg(reaches_watch_share(0.5).cast("int")).alias("half_watched_share"),
        )
    )
    return (
        tables.movies()
        .join(viewing_stats, "title", "left")
        .join(ratings, F.upper("title") == F.col("movie"), "left")
        .select(
            "title",
            "reviews",
            "mean_rate",
            "book_based",
            "sessions",
            "half_watched_share",
        )
        .fillna({"reviews": 0, "book_based": False, "sessions": 0})
    )


def adaptation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked movies and books into families (connected components), such as series and remakes.

    Each family is named after its lexicographically smallest movie title.
    """
    tables = open_tables(spark, data_dir)
    edges = join_catalogues(tables, linked_pairs(tables)).select(
        F.concat(F.lit(_MOVIE_MARK), "title").alias("movie"),
        F.concat(F.lit(_BOOK_MARK), "name").alias("book"),
    )
    node_components = connected_components(edges)
    is_movie = F.col("node").startswith(_MOVIE_MARK)
    component_sizes = node_components.groupBy("component").agg(
        F.count_if(is_movie).alias("family_movies"),
        F.count_if(~is_movie).alias("family_books"),
    )
    return skew_join(node_components, component_sizes, ["component"]).select(
        F.when(is_movie, "movie").otherwise("book").alias("kind"),
        F.substr("node", F.lit(2)).alias("name"),
        F.substr("component", F.lit(2)).alias("family"),
        "family_movies",
        "family_books",
    )


def adaptation_distance(
    spark: SparkSession, data_dir: str, *, title: str = defaults.OUTAGE_TITLE
) -> DataFrame:
    """Count the shared-book hops from `title` to each related movie. Nearby movies are substitutes."""
    tables = open_tables(spark, data_dir)
    source_node = tables.movies().select("title").filter(F.col("title") == title)
    links = join_catalogues(tables, linked_pairs(tables))
    memberships = links.select(
        F.col("title").alias("node"), F.col("name").alias("group")
    )
    return shortest_path_lengths(source_node, memberships).withColumnRenamed(
        "node", "title"
    )


def _aggregate_viewing_by_movie(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    """Aggregate `sessions` and `size_mb` per `movie`, counting its streamed case variants as `movies`."""
    total_size = F.sum("size_mb").alias("size_mb")
    return (
        tables.sessions("movie_title", "size_mb", started=period)
        .groupBy("movie_title")
        .agg(F.count("*").alias("sessions"), total_size)
        .groupBy(F.upper("movie_title").alias("movie"))
        .agg(
            F.count("*").alias("movies"),
            F.sum("sessions").alias("sessions"),
            total_size,
        )
    )


def _build_nationality_bitmasks(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the position (`word`, `bit`) of each `label`, and each movie's label bitmask per word."""
    author_labels = tables.nationalities().select("author", "label").dropna().distinct()
    # Materialize the IDs because they are non-deterministic and could change if recomputed.
    label_ids = materialize(
        author_labels.select("label")
        .distinct()
        .withColumn("no", F.monotonically_increasing_id())
    )
    bit_index = (F.col("no") % _WORD_BITS).cast("int")
    label_positions = label_ids.select(
        "label", (F.col("no") - bit_index).alias("word"), bit_index.alias("bit")
    )
    author_bitmasks = (
        skew_join(author_labels, label_positions, ["label"])
        .groupBy("author", "word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    adaptations = with_books(
        linked_pairs(tables), tables.books().select("name", "author")
    )
    movie_bitmasks = (
        skew_join(adaptations.select("movie", "author"), author_bitmasks, ["author"])
        .groupBy("movie", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return label_positions, movie_bitmasks
