"""Helpers shared by the text operators: staged tables and Arrow functions over rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside pass this many rows to Python at a time: with whole texts, the default number takes much memory in every task."""
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, str(rows))
    try:
        yield
    finally:
        spark.conf.set(size, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read to the cluster's shared folder, and read it back.

    The work above it then runs once, and a lost executor never repeats it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "text", name)
    with arrow_rows(spark, BATCH_ROWS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


BATCH_ROWS = 1000
"""Rows handled at a time, so that a task's memory does not follow the size of its Arrow batches."""

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
TYPES |= {f"array<{name}>": pa.list_(kind) for name, kind in TYPES.items()}


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """Apply a function from an Arrow batch to columns of the given schema, batch by batch."""
    fields = [(name, TYPES[kind]) for name, kind in (part.split() for part in schema.split(","))]

    def column(values, kind: pa.DataType) -> pa.Array:
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            if columns := function(batch):
                yield pa.RecordBatch.from_arrays([column(columns[name], kind) for name, kind in fields], [name for name, _ in fields])

    return df.mapInArrow(run, schema)


def as_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes, null as empty; Arrow then passes it on without decoding."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))
