"""What streaming queries have found so far, one folder per micro-batch.

Every micro-batch writes its rows to the folder of its own number, so a batch that is run again after a failure
replaces what it wrote before.  Readers merge the batches with an aggregate.  After every FOLD_EVERY batches the
merged rows are written once more, and readers then start from there instead of the first batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.run_stats import outermost

FOLD_EVERY = 200
SNAPSHOT = -1
"""Number of the batch that holds rows from before the stream."""

Merge = Callable[[DataFrame], DataFrame]


def latest(keys: list[str], order: str = "batch") -> Merge:
    """Per key, the row with the largest ``order`` (NULL is the smallest)."""
    def merge(rows: DataFrame) -> DataFrame:
        whole = F.struct(*[c for c in rows.columns if c not in keys])
        return rows.groupBy(*keys).agg(F.max_by(whole, F.coalesce(order, F.lit(-1))).alias("_row")).select(*keys, "_row.*")
    return merge


def newest_rows(group: str, order: str, n: int) -> Merge:
    """Per group, the ``n`` rows with the largest ``order``, copies once."""
    return lambda rows: outermost(rows, group, order, n).dropDuplicates([group, order])


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``; none before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_results(spark: SparkSession, path: str, schema: str, merge: Merge) -> DataFrame:
    """The merged rows of all batches, with the columns of the DDL ``schema``."""
    batches = _stored(spark, f"{path}/batches", f"{schema}, batch long")
    folded = _stored(spark, f"{path}/folded", f"{schema}, upto long")
    newest = batches.agg(F.max("batch")).first()[0]
    # a batch starts after the one before has ended, so earlier folds are whole
    upto = folded.where(F.col("upto") < F.lit(newest)).agg(F.max("upto")).first()[0]
    if upto is not None:
        batches = batches.where(F.col("batch") > upto).unionByName(folded.where(F.col("upto") == upto).withColumnRenamed("upto", "batch"))
    return merge(batches).drop("batch")


def write_batch(batch: DataFrame, number: int, path: str, schema: str, merge: Merge, partition_by: Sequence[str] = ()) -> None:
    """Store the rows of one micro-batch, and fold all batches so far when it is time."""
    batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batches/batch={number}")
    if (number + 1) % FOLD_EVERY == 0 and number > 0:
        read_results(batch.sparkSession, path, schema, merge).write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/folded/upto={number}")


def write_snapshot(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store the rows that the stream starts from, unless it has started already."""
    if _stored(rows.sparkSession, f"{path}/batches", "batch long").where(F.col("batch") > SNAPSHOT).isEmpty():
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batches/batch={SNAPSHOT}")
