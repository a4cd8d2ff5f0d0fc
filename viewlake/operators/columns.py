"""Column and schema helpers for DataFrames."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.schemas import Table


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to the declared types."""
    casts = (
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return rows.selectExpr(*casts)


def computed_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on expensive derived `columns` so they are evaluated only once.

    Spark pushes a filter below a projection by inlining the projected expression wherever the
    filter references it. A generator acts as an optimisation barrier, while filters on the other
    columns are still pushed down to the scan.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *rows.columns
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job report rows that can be read without a Python worker."""
    names = StructType.fromDDL(ddl).names
    rows_json = json.dumps(
        [dict(zip(names, row, strict=True)) for row in rows], default=str
    )
    rows_array = F.from_json(F.lit(rows_json), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))
