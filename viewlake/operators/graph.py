"""Connected components and shortest paths. Each iteration is materialized to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from viewlake.operators.keys import anti_join_aggregated
from viewlake.operators.skew import skew_join
from viewlake.scratch import materialize, scratch_path

# Maximum number of edges, of one node or of a whole graph, to process in a single task.
TASK_LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column undirected edge list with its `component`'s minimum node.

    Edges are rewired towards smaller nodes until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and each
    iteration roughly halves a long chain. Self-loops are ignored.
    """
    src, dst = edges.columns
    current_edges = _checkpoint_edges(
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lesser"))
        .distinct()
    )
    while True:
        neighbourhoods, num_unconverged, max_degree = _summarise_neighbourhoods(
            current_edges
        )
        if not num_unconverged:
            return neighbourhoods.select("node", F.col("least").alias("component"))
        if max_degree > TASK_LINKS:
            current_edges = _checkpoint_edges(
                _rewire_by_joins(current_edges, neighbourhoods)
            )
        else:
            current_edges = _checkpoint_edges(_rewire_by_windows(current_edges))


def shortest_path_lengths(start: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the minimum number of `steps` to each `node` reachable from the `start` nodes.

    `memberships` has the columns `node` and `group`; nodes in the same group are one step apart.
    The breadth-first search alternates between nodes and groups, never enumerating a group's pairs.
    """
    spark = start.sparkSession
    memberships = materialize(memberships)
    output_dir = scratch_path(spark, "steps")
    next_frontier = start.toDF("node")
    previous_frontier = start.toDF("node").limit(0)
    for depth in count():
        metrics = Observation()
        path = f"{output_dir}/steps={depth}"
        next_frontier.observe(metrics, F.count("*").alias("nodes")).write.parquet(path)
        if not metrics.get["nodes"]:
            break
        frontier = spark.read.schema(next_frontier.schema).parquet(path)
        groups = skew_join(memberships, frontier, ["node"], "left_semi").select("group")
        neighbours = skew_join(memberships, groups.distinct(), ["group"], "left_semi")
        # A neighbour is at most one step closer to the start, so check only the last two levels.
        visited = frontier.unionByName(previous_frontier)
        next_frontier = anti_join_aggregated(
            neighbours.select("node").distinct(), F.col("node"), visited
        )
        previous_frontier = frontier
    return spark.read.schema(
        next_frontier.withColumn("steps", F.lit(0)).schema
    ).parquet(output_dir)


def _checkpoint_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges to scratch, coalescing small graphs to one partition to avoid shuffles."""
    metrics = Observation()
    checkpointed = materialize(edges.observe(metrics, F.count("*").alias("links")))
    return (
        checkpointed.coalesce(1) if metrics.get["links"] <= TASK_LINKS else checkpointed
    )


def _summarise_neighbourhoods(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Return neighbourhood minima (`least`), the count of nodes not in a star, and max degree."""
    endpoints = edges.select(
        F.explode(F.array("node", "lesser")).alias("node"), "lesser"
    )
    summary = endpoints.groupBy("node").agg(
        F.min("lesser").alias("least"), F.count("*").alias("links")
    )
    metrics = Observation()
    num_unconverged = F.count_if(
        (F.col("least") < F.col("node")) & (F.col("links") > 1)
    )
    observed = summary.observe(
        metrics, num_unconverged.alias("nodes"), F.max("links").alias("links")
    )
    return (
        materialize(observed.drop("links")),
        metrics.get["nodes"],
        metrics.get["links"],
    )


def _rewire_by_joins(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration using skew-aware joins."""
    neighbour_minima = neighbourhoods.withColumnRenamed("node", "lesser")
    rewired = _large_star(skew_join(edges, neighbour_minima, ["lesser"]))
    rewired_minima = rewired.groupBy("node").agg(F.min("lesser").alias("least"))
    return _small_star(skew_join(rewired, rewired_minima, ["node"]))


def _rewire_by_windows(edges: DataFrame) -> DataFrame:
    """Run one iteration using windows, for fewer shuffles. Each node's edges must fit in a task."""

    def with_min_neighbour(df: DataFrame, partition_col: str) -> DataFrame:
        return df.withColumn(
            "least", F.min("lesser").over(Window.partitionBy(partition_col))
        )

    endpoints = edges.withColumn("end", F.explode(F.array("node", "lesser")))
    rewired = _large_star(
        with_min_neighbour(endpoints, "end").filter(F.col("end") == F.col("lesser"))
    )
    return _small_star(with_min_neighbour(rewired, "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the neighbourhood minimum (`least`) of its smaller neighbour."""
    return edges.select("node", F.col("least").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to their minimum (`least`)."""
    node = F.when(F.col("lesser") == F.col("least"), F.col("node")).otherwise(
        F.col("lesser")
    )
    return edges.select(node.alias("node"), F.col("least").alias("lesser")).distinct()
