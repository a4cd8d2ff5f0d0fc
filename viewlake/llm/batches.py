"""Run a Python generator over each partition, with Arrow batches of bounded size on both sides."""

from collections.abc import Callable, Iterator, Sized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# How many input rows are Python objects at a time.
ROWS_PER_SLICE = 128
# An output batch is sent on when its texts and arrays have this many elements.
BATCH_ELEMENTS = 2**21


def map_rows(
    rows: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], ddl: str
) -> DataFrame:
    """The tuples that `step` yields from each partition's tuples, under the columns of `ddl`."""
    columns = StructType.fromDDL(ddl)
    schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batch_rows(step(_iter_tuples(batches)), BATCH_ELEMENTS):
            yield pa.record_batch(
                [list(values) for values in zip(*results)], schema=schema
            )

    positional = rows.toDF(*(f"value_{no}" for no in range(len(rows.columns))))
    return positional.mapInArrow(run, columns)


def batch_rows(rows: Iterator[tuple], limit: int) -> Iterator[list[tuple]]:
    """Lists of rows, each of which ends when its texts and arrays have `limit` elements."""
    held, elements = [], 0
    for row in rows:
        held.append(row)
        elements += sum(
            len(value) + 1 if isinstance(value, Sized) else 1 for value in row
        )
        if elements >= limit:
            yield held
            held, elements = [], 0
    if held:
        yield held


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from zip(*map(_to_python_list, batch.slice(start, ROWS_PER_SLICE)))


def _to_python_list(column: pa.Array) -> list:
    """Like `to_pylist`, which is very slow for lists of integers."""
    holds_integers = pa.types.is_list(column.type) and pa.types.is_integer(
        column.type.value_type
    )
    if holds_integers and not column.null_count + column.values.null_count:
        return [numbers.tolist() for numbers in column.to_numpy(zero_copy_only=False)]
    return column.to_pylist()
