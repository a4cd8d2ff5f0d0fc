"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's checkpoint directory.

    The directory may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/viewlake-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark the actual result size instead of an estimate.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def unheld(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged: a no-op alternative to `materialize` that recomputes on each use."""
    return rows


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an alternative to `materialize` that caches eagerly, and unpersist on exit.

    Suits recurring work such as micro-batches. Lineage is kept, so lost blocks are recomputed.
    """
    with ExitStack() as stack:

        def cache_eagerly(rows: DataFrame) -> DataFrame:
            stack.callback(rows.persist().unpersist)
            rows.count()
            return rows

        yield cache_eagerly
