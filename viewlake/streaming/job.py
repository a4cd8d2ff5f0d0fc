"""Sources, checkpointing and triggers shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.schemas import Table
from viewlake.sources.tables import STAGING_TABLES
from viewlake.sources.warehouse import Warehouse

# Append-only tables are partitioned by micro-batch, so a retry overwrites its own partition.
BATCH_ID_COLUMNS = {"batch_id": "bigint"}

# State is never evicted, so default to RocksDB to keep it on disk instead of on the heap.
# Row count tracking would cost a lookup on every write. The session config overrides both settings.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of `rows` to a warehouse with `write_batch`.

    The checkpoint is stored in the warehouse under the job's `name`. On restart, Spark replays the
    uncommitted batch with the same id, so `write_batch` must be idempotent. If `rows` is an
    aggregation, each batch contains the updated groups and must be evaluated only once.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def follow(self, every_s: int) -> StreamingQuery:
        """Poll for new data every `every_s` seconds until the returned query is stopped."""
        return self._start(processingTime=f"{every_s} seconds")

    def _start(self, **trigger: object) -> StreamingQuery:
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
        )
        conf = self.rows.sparkSession.conf
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        # A query copies the session config when it starts, so the defaults can be unset afterwards.
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def read_staging_stream(
    spark: SparkSession, folder: str, staging_table: str
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders using a staging table's schema.

    To publish several files atomically, write them to a folder whose name starts with `_`
    and rename it.
    """
    reader = spark.readStream.schema(STAGING_TABLES[staging_table].ddl)
    return reader.parquet(folder, recursiveFileLookup=True)


def read_previous_batches(
    warehouse: Warehouse, table: Table, batch_id: int
) -> DataFrame:
    """Read the rows written before `batch_id`, excluding any from a failed attempt at it."""
    return warehouse.read(table).filter(F.col("batch_id") < batch_id).drop("batch_id")
