"""Recommend titles that are popular among users with similar taste.

A title's score is the share of the user's taste cluster that watched it, or the share of all users
if that is higher. Cost scales with the number of watched (user, title) pairs: users are never
scored against the whole catalogue, and no title-to-title pairs are generated.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.models.tastes import with_taste_cluster
from viewlake.operators.ranks import rank_by_count, top_per_group
from viewlake.operators.skew import (
    make_key_partitioner,
    repeat_rows,
    skew_join,
    get_shuffle_parallelism,
)
from viewlake.periods import Period
from viewlake.scratch import materialize
from viewlake.sources.tables import open_tables

# Additive smoothing: added to every group's size to shrink the scores of very small groups.
SMOOTHING_PSEUDOCOUNT = 5
# Sentinel ID for the group of all users. Taste cluster IDs are never negative.
GLOBAL_GROUP_ID = -1
# Maximum titles per user to collect into an array. Users with more take the row-based path.
LISTED_TITLES = 500


def recommend_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END,
    places: int = 10,
) -> DataFrame:
    """Recommend to each known user the top catalogue titles not started before `training_end`."""
    tables = open_tables(spark, data_dir)
    session_counts = (
        tables.sessions(
            "user_email", "movie_title", started=Period.before(training_end)
        )
        .groupBy("user_email", "movie_title")
        .agg(F.count("*").alias("sessions"))
    )
    accounts = tables.users().select(F.col("email").alias("user_email"))
    history = skew_join(
        tables.with_movie(session_counts),
        accounts,
        ["user_email"],
        keys_like=tables.sessions("user_email"),
    )
    return recommend(history.withColumnRenamed("movie_title", "title"), places)


def recommend(history: DataFrame, places: int) -> DataFrame:
    """Return each user's top unseen titles, given `sessions` per `user_email` and `title`.

    For a user who has seen n titles, only the top n + `places` of a ranking are needed. No title
    past that cutoff in the cluster and global rankings scores higher, so pruning to these
    candidates still gives the exact result.
    """
    history = materialize(history)
    users = materialize(history.groupBy("user_email").agg(F.count("*").alias("seen")))
    users = materialize(with_taste_cluster(users, history))
    rankings = materialize(_rank_titles_by_group(history, users))

    fits_array = F.col("seen") <= LISTED_TITLES
    array_recs = _recommend_from_arrays(
        users.filter(fits_array), history, rankings, places
    )
    row_recs = _recommend_from_rows(
        materialize(users.filter(~fits_array)), history, rankings, places
    )
    return array_recs.unionByName(row_recs)


def _recommend_from_arrays(
    users: DataFrame, history: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Select recommendations from arrays in one row per user, to avoid shuffling candidates."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("rank", "offer")))
    top_titles = (
        rankings.filter(F.col("rank") <= LISTED_TITLES + places)
        .withColumn("offer", F.struct((-F.col("score")).alias("negated"), "title"))
        .groupBy("taste")
        .agg(sorted_entries["offer"].alias("leaders"))
    )
    global_top = (
        top_titles.filter(F.col("taste") == GLOBAL_GROUP_ID).select("leaders").scalar()
    )

    def collect_titles(df: DataFrame) -> DataFrame:
        return df.groupBy(*users.columns).agg(F.collect_list("title").alias("titles"))

    watched = (
        make_key_partitioner(history, "user_email")(history)
        .join(users)
        .each(collect_titles)
        .rows()
    )
    candidates = (
        F.slice(ranking, 1, F.col("seen") + places)
        for ranking in ("leaders", global_top)
    )
    # Deduplicate titles found in both rankings, keeping the first (higher-scoring) occurrence.
    top_unseen = F.slice(F.array_except("offers.title", "titles"), 1, places)
    recommendation = F.col("offers")[
        F.array_position("offers.title", F.col("title")) - 1
    ]
    return (
        skew_join(watched, top_titles, ["taste"], keys_like=users)
        .select(
            "user_email", "titles", F.sort_array(F.concat(*candidates)).alias("offers")
        )
        .select(
            "user_email", "offers", F.posexplode(top_unseen).alias("position", "title")
        )
        .withColumns(
            {"place": F.col("position") + 1, "score": -recommendation["negated"]}
        )
        .select("user_email", "place", "title", "score")
    )


def _recommend_from_rows(
    users: DataFrame, history: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Select recommendations from one row per candidate, to support histories of any size."""
    members = _add_global_group(users)
    # Spark partitions a scan by input size, not by the number of rows generated from it.
    repartitioned = members.repartition(
        get_shuffle_parallelism(history.sparkSession), "user_email"
    )
    candidate_ranks = repeat_rows(repartitioned, F.col("seen") + places, "rank")
    group_rankings = skew_join(
        rankings, members.select("taste").distinct(), ["taste"], "left_semi"
    )
    watched = skew_join(
        history, users.select("user_email"), ["user_email"], "left_semi"
    )
    unseen = (
        skew_join(candidate_ranks, group_rankings.hint("merge"), ["taste", "rank"])
        .select("user_email", "title", "score")
        .unionByName(watched, allowMissingColumns=True)
        .groupBy("user_email", "title")
        .agg(F.max("score").alias("score"), F.count("sessions").alias("seen"))
        .filter(F.col("seen") == 0)
    )
    top_unseen = top_per_group(
        unseen, ["user_email"], [F.desc("score"), F.asc("title")], places
    )
    return top_unseen.select("user_email", "place", "title", "score")


def _add_global_group(users: DataFrame) -> DataFrame:
    """Emit each row twice: once for its taste cluster and once for the global group."""
    return users.withColumn(
        "taste", F.explode(F.array("taste", F.lit(GLOBAL_GROUP_ID)))
    )


def _rank_titles_by_group(history: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the `rank` and `score` of each title within each group."""
    group_sizes = materialize(
        _add_global_group(users).groupBy("taste").agg(F.count("*").alias("members"))
    )
    members = skew_join(
        _add_global_group(users.select("user_email", "taste")), group_sizes, ["taste"]
    )
    viewer_counts = (
        skew_join(history, members, ["user_email"])
        .groupBy("taste", "members", "title")
        .agg(F.count("*").alias("viewers"))
    )
    ranked = rank_by_count(materialize(viewer_counts), "taste", "title", "viewers")
    score = F.col("viewers") / (F.col("members") + SMOOTHING_PSEUDOCOUNT)
    return ranked.select("taste", "rank", "title", score.alias("score"))
