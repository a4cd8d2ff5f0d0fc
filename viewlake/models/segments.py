"""Segment viewers by session count, average duration and average session size."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.measures import is_finite
from viewlake.scratch import materialize
from viewlake.sources.tables import open_tables

FEATURE_COLUMNS = ("sessions", "average_duration", "mean_size_mb")
# Standard deviations of log features below this threshold are floating-point noise.
ZERO_VARIANCE_TOLERANCE = 1e-12
SEED = 1


def viewer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Assign each viewer a `segment` using k-means on three standardised log features.

    Segments are numbered from 0, from the least to the most frequent viewers.
    """
    size = F.col("size_mb")
    viewers = materialize(
        open_tables(spark, data_dir)
        .sessions("user_email", "size_mb", "duration_s")
        .filter(F.col("user_email").isNotNull() & (F.col("duration_s") > 0))
        .filter((size > 0) & is_finite(size))
        .groupBy("user_email")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("duration_s").alias("average_duration"),
            F.avg(size).alias("mean_size_mb"),
        )
    )
    if viewers.isEmpty():
        return viewers.withColumn("segment", F.lit(0))
    features = _standardise_features(viewers)
    centroids = _fit_centroids(
        viewers.select(F.array(*features).alias("point")), segments
    )
    distances = F.array(
        *(_squared_distance(features, centroid) for centroid in sorted(centroids))
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return viewers.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Return the k-means centroids, or the distinct points if there are too few to cluster."""
    distinct_points = points.distinct().take(segments + 1)
    if len(distinct_points) <= segments:
        return [row.point for row in distinct_points]
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=segments, seed=SEED, tol=0.01).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))


def _standardise_features(viewers: DataFrame) -> list[Column]:
    """Log-transform the features and scale to mean 0 and variance 1. Constant features become 0."""
    log_features = [F.log(name) for name in FEATURE_COLUMNS]
    stats = viewers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    return [
        (col - mean) / stddev if stddev > ZERO_VARIANCE_TOLERANCE else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
