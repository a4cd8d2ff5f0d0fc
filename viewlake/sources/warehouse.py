"""A folder of Parquet tables with idempotent writes."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewlake.operators.columns import conform_to_schema
from viewlake.schemas import Table
from viewlake.scratch import scratch_path
from viewlake.sources.files import HadoopFileSystem


class Warehouse:
    """Parquet tables stored under `root`, or under a new scratch folder for a trial run.

    Partitioned tables are updated by overwriting partitions. Unpartitioned tables are versioned:
    each write goes to a new numbered folder, and readers use the latest committed version.
    A table can therefore be overwritten from its own rows, and a failed write leaves it unchanged.
    Concurrent writes to the same table or partition are not supported.

    Each version and appended batch records its row count in a marker file under `receipts`,
    so table sizes are available without a scan.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or scratch_path(spark, "warehouse")
        self.files = HadoopFileSystem(spark, self.root)

    def exists(self) -> bool:
        """Return whether any table has been created in this warehouse."""
        return self.files.exists(f"{self.root}/tables")

    def path(self, table: Table) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/tables/{table.name}"

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.files.make_folder(self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it has never been written."""
        if table.partition_by:
            return self.read_partition(table)
        for version in sorted(self._versions(table), reverse=True):
            folder = self._version_folder(table, version)
            if self.files.exists(f"{folder}/_SUCCESS"):
                return self.spark.read.schema(table.ddl).parquet(folder)
        return self._no_rows(table)

    def read_partition(self, table: Table, *values: str | int | date) -> DataFrame:
        """Read rows whose leading partition columns match `values`, listing no other folders."""
        path_segments = (
            f"{name}={value}" for name, value in zip(table.partition_by, values)
        )
        folder = "/".join([self.path(table), *path_segments])
        if not self.files.exists(folder):
            return self._no_rows(table)
        reader = self.spark.read.schema(table.ddl).option("basePath", self.path(table))
        return reader.parquet(folder).select(*table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table by writing `df` as a new version."""
        if table.partition_by:
            raise ValueError(f"{table.name} is partitioned; replace its partitions")
        version = max(self._versions(table), default=0) + 1
        df, observation = _observe_row_count(conform_to_schema(df, table))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._version_folder(table, version))
        self._leave_receipt(table, str(version), observation.get["rows"])

    def append(self, table: Table, df: DataFrame, batch: str) -> None:
        """Append `df` to a table partitioned by `batch`. A rerun overwrites only that batch."""
        if table.partition_by == ("batch",):
            row_count = self.replace_partition(table, df, batch)
        else:
            row_count = self.replace_partitions(
                table, df.withColumn("batch", F.lit(batch))
            )
        self._leave_receipt(table, batch, row_count)

    def receipts(self, table: Table) -> dict[str, int]:
        """Return the recorded row count of each committed version or appended batch."""
        markers = (
            name.rpartition("=")
            for name in self.files.names(self._receipt_folder(table))
        )
        return {write_id: int(row_count) for write_id, _, row_count in markers}

    def size(self, table: Table) -> int:
        """Return the row count of a table written with `replace` or `append`."""
        row_counts = self.receipts(table)
        if table.partition_by:
            return sum(row_counts.values())
        if not (versions := self._versions(table)):
            return 0
        latest = str(max(versions))
        return row_counts[latest] if latest in row_counts else self.read(table).count()

    def replace_partitions(self, table: Table, df: DataFrame) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Rebalancing limits the files per partition while splitting skewed partitions across tasks.
        """
        if not table.partition_by:
            raise ValueError(f"{table.name} has no partitions; replace it whole")
        return self._overwrite(
            table, conform_to_schema(df, table).hint("rebalance", *table.partition_by)
        )

    def replace_partition(
        self, table: Table, df: DataFrame, *values: str | int | date
    ) -> int:
        """Like `replace_partitions`, but for the single partition identified by `values`."""
        partition = dict(zip(table.partition_by, map(F.lit, values), strict=True))
        return self._overwrite(
            table, conform_to_schema(df.withColumns(partition), table)
        )

    def _overwrite(self, table: Table, df: DataFrame) -> int:
        df, observation = _observe_row_count(df)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*table.partition_by).parquet(self.path(table))
        return observation.get["rows"]

    def _leave_receipt(self, table: Table, write_id: str, row_count: int) -> None:
        folder = self._receipt_folder(table)
        name = f"{write_id}={row_count}"
        if not self.files.exists(f"{folder}/{name}"):
            self.files.write_text(folder, name, "")

    def _receipt_folder(self, table: Table) -> str:
        return f"{self.root}/receipts/{table.name}"

    def _no_rows(self, table: Table) -> DataFrame:
        null_columns = (F.lit(None).alias(name) for name in table.columns)
        return conform_to_schema(
            self.spark.range(0).select(*null_columns), table
        ).limit(0)

    def _versions(self, table: Table) -> list[int]:
        return [
            int(name) for name in self.files.names(self.path(table)) if name.isdigit()
        ]

    def _version_folder(self, table: Table, version: int) -> str:
        return f"{self.path(table)}/{version:08d}"


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `df` with an observation whose `rows` metric holds the row count after the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
