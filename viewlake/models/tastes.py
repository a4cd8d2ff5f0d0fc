"""Cluster users by taste using label propagation on the bipartite user-title graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.skew import KeyPartitionedRows, make_key_partitioner, skew_join
from viewlake.scratch import holding, materialize

# Each iteration propagates labels from users to titles and back. Clusters change little after three.
PROPAGATION_ITERATIONS = 3


def with_taste_cluster(users: DataFrame, history: DataFrame) -> DataFrame:
    """Add a non-negative `taste` cluster ID to each user in a viewing history.

    Each user starts in the cluster of their highest-weighted title. Each iteration assigns titles
    to the cluster where they are most over-represented, and users to the cluster with most of their
    viewing weight. The number of clusters is determined by the data.

    Votes are stored partitioned both by user and by title, so each direction takes one shuffle.
    """
    pairs = history.select(
        F.xxhash64("user_email").alias("user"),
        F.xxhash64("title").alias("title"),
        "sessions",
    )
    by_user = make_key_partitioner(pairs, "user")
    by_title = make_key_partitioner(pairs, "title")
    with holding() as hold:
        pairs_by_title = by_title(pairs).each(hold)
        title_weights = _compute_title_weights(pairs_by_title, users.count())
        votes_by_title = pairs_by_title.join(title_weights).each(_build_weighted_votes)
        votes_by_user = by_user(votes_by_title.rows()).each(hold)

        initial_label = F.shiftrightunsigned("title", 1)
        user_labels = _assign_user_clusters(
            votes_by_user.each(
                lambda votes: votes.withColumns(
                    {"taste": initial_label, "say": votes.weight}
                )
            )
        )
        for _ in range(PROPAGATION_ITERATIONS):
            user_votes = by_title(
                votes_by_user.join(_with_cluster_size(user_labels, title_weights))
                .rows()
                .drop("user")
            )
            title_labels = _assign_title_clusters(user_votes.join(title_weights))
            title_votes = by_user(
                votes_by_title.join(title_labels).rows().drop("title")
            )
            previous_labels = user_labels.select("user", F.col("taste").alias("voted"))
            user_labels = _assign_user_clusters(
                title_votes.join(previous_labels).each(_with_leave_one_out_weight)
            )
    joined = users.join(
        user_labels.select("user", "taste"), F.xxhash64("user_email") == F.col("user")
    )
    return joined.drop("user")


def _compute_title_weights(
    pairs_by_title: KeyPartitionedRows, num_users: int
) -> DataFrame:
    """Compute the per-session weight (`telling`) and total `title_weight` of each `title`.

    Titles watched by almost all or very few users carry little signal and are down-weighted.
    """
    num_viewers = F.count("*")
    session_weight = F.log((num_users + 1) / num_viewers) * F.log1p(num_viewers)
    weights = session_weight.alias("telling"), (
        session_weight * F.sum("sessions")
    ).alias("title_weight")
    return materialize(
        pairs_by_title.each(lambda pairs: pairs.groupBy("title").agg(*weights)).rows()
    )


def _build_weighted_votes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "user", "title", (F.col("sessions") * F.col("telling")).alias("weight")
    )


def _with_leave_one_out_weight(votes: DataFrame) -> DataFrame:
    """Add `say`, the weight excluding the user's own contribution, so users can change cluster."""
    own_share = F.when(
        F.col("voted") == F.col("taste"), F.col("weight") / F.col("support")
    )
    return votes.withColumn(
        "say", F.col("weight") * (1 - F.coalesce(own_share, F.lit(0)))
    )


def _with_cluster_size(user_labels: DataFrame, title_weights: DataFrame) -> DataFrame:
    """Return each `user` and `taste`, with the cluster's share of the total weight as `size`."""
    total_weight = title_weights.agg(F.sum("title_weight")).scalar()
    sizes = user_labels.groupBy("taste").agg(
        (F.sum("user_weight") / total_weight).alias("size")
    )
    return skew_join(user_labels.select("user", "taste"), materialize(sizes), ["taste"])


def _assign_user_clusters(votes: KeyPartitionedRows) -> DataFrame:
    """Assign each `user` the `taste` with the highest total `say`; sum weights as `user_weight`."""

    def select_cluster(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("say", "weight"))
        totals = df.groupBy("user", "taste").agg(*sums)
        best_cluster = F.max(F.struct("say", "taste"))["taste"].alias("taste")
        return totals.groupBy("user").agg(
            best_cluster, F.sum("weight").alias("user_weight")
        )

    return materialize(votes.each(select_cluster).rows())


def _assign_title_clusters(votes: KeyPartitionedRows) -> DataFrame:
    """Assign each `title` the `taste` whose `support` most exceeds that expected for its size.

    Using raw support would let the largest cluster absorb the others.
    """
    support = F.col("support")
    excess_support = support * F.log(support / (F.col("title_weight") * F.col("size")))
    best_cluster = F.max(F.struct(excess_support, "taste", support)).alias("chosen")

    def select_cluster(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("title", "title_weight", "taste", "size")
        return (
            grouped.agg(F.sum("weight").alias("support"))
            .groupBy("title")
            .agg(best_cluster)
        )

    return materialize(
        votes.each(select_cluster)
        .rows()
        .select("title", "chosen.taste", "chosen.support")
    )
