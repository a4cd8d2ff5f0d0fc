"""Test helpers for building inputs and inspecting job execution."""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.schemas import Table
from viewlake.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def stopping_after(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Simulate a crash immediately after the job writes `table`."""

    def write_then_crash(
        write: Callable[..., object], target: Table, *args: object
    ) -> object:
        result = write(target, *args)
        if target == table:
            raise SimulatedCrash("killed by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed by"
    ):
        for method in ("replace", "replace_partition", "replace_partitions"):
            patch.setattr(
                warehouse, method, partial(write_then_crash, getattr(warehouse, method))
            )
        yield


def list_parquet_files(directory: str | Path) -> set[str]:
    """List Parquet files recursively. Spark names each file uniquely, so rewrites are visible."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute `df` and return the total rows shuffled, to three significant digits per shuffle."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^,)]+).*\n[ :+-]*Exchange", plan
    )
    return sum(map(float, counts))
