"""Load staged rows into partitioned final tables, by cleaned append or by partition overwrite."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import defaults
from viewlake.functions.measures import nan_to_null
from viewlake.functions.times import timestamp_ntz_literal
from viewlake.operators.columns import computed_once
from viewlake.operators.sessions import may_start_in, with_times
from viewlake.parallel import run_concurrently
from viewlake.periods import Period
from viewlake.schemas import DELIVERY_COLUMNS, SESSION_FEED, Table
from viewlake.scratch import scratch_path
from viewlake.sources.files import HadoopFileSystem
from viewlake.sources.tables import StagedTables
from viewlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeedSettings:
    """A feed's target partition columns, required columns and defaults for missing values."""

    partition_by: Sequence[str]
    required: Sequence[str] = ()
    replacements: Mapping[str, float | str] = field(default_factory=dict)

    def clean(self, df: DataFrame) -> DataFrame:
        """Drop rows missing a required value, then fill nulls and NaNs from `replacements`."""
        valid_df = df.dropna(subset=list(self.required))
        return (
            valid_df.fillna(dict(self.replacements)) if self.replacements else valid_df
        )


SESSION_SETTINGS = FeedSettings(
    partition_by=["start_date"],
    required=["movie_title", "user_email", "start_date"],
    replacements={"size_mb": 0.0},
)

# Load timestamps for the month-end run and the follow-up run for later deliveries.
LOAD_TIMES = (datetime(2021, 12, 31, 2), datetime(2022, 1, 5, 2))

SESSION_SLICES = Table(
    "session_slices",
    SESSION_FEED.columns | DELIVERY_COLUMNS | {"load_no": "int", "start_date": "date"},
    partition_by=("start_date",),
)


def append_to_final(
    spark: SparkSession,
    staging_table: str,
    final_table: str,
    settings: FeedSettings,
    loaded_at: datetime,
    run_id: str,
    location: str | None = None,
) -> None:
    """Clean a catalog staging table, add audit columns and append the rows to a final table.

    The final table is created if missing, at `location` if given. Each `run_id` writes start and
    finish marker files under the table directory, making reruns idempotent: a finished run
    appends nothing, and an interrupted run appends only the missing rows.
    """
    cleaned_df = settings.clean(spark.table(staging_table))
    audit_columns = {
        "loaded_at": timestamp_ntz_literal(loaded_at),
        "run_id": F.lit(run_id),
    }
    if not spark.catalog.tableExists(final_table):
        writer = (
            cleaned_df.withColumns(audit_columns)
            .limit(0)
            .write.partitionBy(*settings.partition_by)
        )
        writer = writer.option("path", location) if location else writer
        writer.saveAsTable(final_table, "parquet")
    final_df = spark.table(final_table)
    metadata = dict(
        row[:2] for row in spark.sql(f"DESCRIBE EXTENDED {final_table}").collect()
    )
    marker_dir = f"{metadata['Location']}/_runs/{quote(run_id, safe='')}"
    fs = HadoopFileSystem(spark, marker_dir)
    if fs.exists(f"{marker_dir}/finished"):
        return
    if fs.exists(f"{marker_dir}/started"):
        # The run may have failed after committing files but before registering their partitions.
        spark.catalog.recoverPartitions(final_table)
        appended_df = spark.table(final_table).filter(F.col("run_id") == run_id)
        cleaned_df = cleaned_df.exceptAll(appended_df.select(*cleaned_df.columns))
    else:
        fs.write_text(marker_dir, "started", "")
    output_df = cleaned_df.withColumns(audit_columns).select(*final_df.columns)
    output_df.hint("rebalance", *settings.partition_by).write.insertInto(final_table)
    fs.write_text(marker_dir, "finished", "")


def stage_to_final_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    final_table: str | None = None,
    cutoff: date = defaults.MONTH_CLOSE,
    load_times: tuple[datetime, datetime] = LOAD_TIMES,
) -> DataFrame:
    """Append sessions to a final table in two runs: deliveries before the cutoff, then the rest.

    If `final_table` is not given, a new table is created in the scratch directory.
    """
    suffix = uuid.uuid4().hex
    staging_table = f"staged_sessions_{suffix}"
    location = None if final_table else scratch_path(spark, "final-sessions")
    final_table = final_table or f"final_sessions_{suffix}"
    sessions = _with_start_date(StagedTables(spark, data_dir).read("streams"))
    is_before_cutoff = F.col("delivery") < cutoff
    run_filters = {
        f"before-{cutoff}": is_before_cutoff,
        f"from-{cutoff}": ~is_before_cutoff,
    }
    for (run_name, delivery_filter), loaded_at in zip(
        run_filters.items(), load_times, strict=True
    ):
        sessions.filter(delivery_filter).createOrReplaceTempView(staging_table)
        run_id = f"{run_name}-at-{loaded_at:%Y%m%d%H%M%S}"
        append_to_final(
            spark,
            staging_table,
            final_table,
            SESSION_SETTINGS,
            loaded_at,
            run_id,
            location,
        )
    spark.catalog.dropTempView(staging_table)
    return spark.table(final_table).select(*sessions.columns, "loaded_at")


def load_slice(warehouse: Warehouse, sessions: DataFrame, load_no: int) -> None:
    """Overwrite only the `start_date` partitions in `sessions`, which must cover them in full."""
    warehouse.replace_partitions(
        SESSION_SLICES, sessions.withColumn("load_no", F.lit(load_no))
    )


def load_partition_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = defaults.MONTH,
    retry: date = defaults.OUTAGE.first_day,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Concurrently load the sessions before, during and after a month, then reload one day.

    Sessions with a null start date go in the last slice. Returns each partition's totals and the
    number of the load that wrote it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sessions = _with_start_date(StagedTables(spark, data_dir).read("streams"))
    period = Period.month(month)
    start_date = F.col("start_date")

    def filter_by_start(date_range: Period) -> DataFrame:
        return sessions.filter(may_start_in(date_range) & start_date.isNotNull())

    slices = (
        filter_by_start(Period.before(period.start)),
        filter_by_start(period),
        sessions.filter(start_date.isNull() | (start_date > period.last_day)),
    )
    loads = [
        partial(load_slice, warehouse, df, load_no)
        for load_no, df in enumerate(slices, start=1)
    ]
    run_concurrently(spark, loads)
    load_slice(warehouse, filter_by_start(Period.days(retry, retry)), len(loads) + 1)
    return (
        warehouse.read(SESSION_SLICES)
        .groupBy("start_date", "load_no")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(nan_to_null("size_mb")).alias("size_mb"),
        )
    )


def _with_start_date(streams: DataFrame) -> DataFrame:
    return computed_once(
        with_times(streams).select(*streams.columns, "start_date"), ["start_date"]
    )
