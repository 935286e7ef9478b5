"""Where jobs put what they write.

Outputs of one call go to a fresh folder (``run_folder``); nothing is ever
deleted.  Per-run report sections use Spark's dynamic partition overwrite,
so a rerun replaces exactly the partitions it writes and nothing else.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path, store_path


def root_tag(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def run_folder(spark: SparkSession, job: str, root: str = "") -> str:
    """A new folder for this call's outputs, under the shared store."""
    return scratch_path(spark, job, root_tag(root))


def stable_folder(spark: SparkSession, job: str, root: str = "") -> str:
    """A folder that reruns of the same job over the same input write into again."""
    return store_path(spark, job, root_tag(root))


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Gather each output partition's rows into few tasks before a partitioned write.

    The ``rebalance`` hint shuffles by the partition columns, so each folder
    gets few files, and lets adaptive execution split a partition that is
    too large (a run holding a third of all calls) over several tasks.
    """
    return df.hint("rebalance", *partition_by)


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write to a path that must not exist yet (error if it does)."""
    w = (clustered(df, partition_by) if partition_by else df).write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table that several later steps read, and read it back.

    ``checkpoint()`` would compute the rows twice, once to count and once to write them.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, run_folder(df.sparkSession, f"step_{name}")))


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd").partitionBy(*partition_by).parquet(path))
    return path


TASK_ROWS = 500_000


def append_new(rows: DataFrame, path: str, key: list[str], partition_by: list[str]) -> str:
    """Append the rows whose ``key`` is not stored at ``path`` yet; safe to repeat."""
    (missing_rows(rows, path, key, partition_by).write.mode("append").option("compression", "zstd")
     .partitionBy(*partition_by).parquet(path))
    return path


def missing_rows(rows: DataFrame, path: str, key: list[str], partition_by: list[str]) -> DataFrame:
    """The rows whose ``key`` is not stored at ``path`` yet, each once, in the tasks that write them.

    Rows with the same ``key`` are copies, so they belong to the same partition.
    The stored side is read as key columns only, and only in the partitions
    that the new rows fall in.  Rerunning after a failure, even one halfway through a commit,
    appends only what is still missing, so the table never holds a key twice.

    New rows are shuffled once: to the tasks that write their partition, where copies meet too.  All partitions' rows
    stand in one line, in an order given by their keys, and each task writes the next TASK_ROWS of it.  So a large
    partition gets several tasks, small ones share a task, and no task holds more than its part.
    """
    spark = rows.sparkSession
    cols = list(dict.fromkeys([*partition_by, *key]))
    # one row for each folder that the new rows are written to
    sizes = rows.groupBy(*partition_by).agg(F.count("*").alias("_n"))
    folders, placed, before = sizes.collect(), [], 0
    for *folder, n in folders:
        placed.append((*folder, before, n))
        before += n
    try:
        stored = spark.read.parquet(path).select(*cols)
    except AnalysisException as e:  # only a missing table counts as empty
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        stored = None
    fresh = rows
    if stored is not None:
        for i, c in enumerate(partition_by):
            values = {f[i] for f in folders}
            stored = stored.where(F.col(c).isin([v for v in values if v is not None]) | (F.col(c).isNull() & F.lit(None in values)))
        same = F.lit(True)
        for c in cols:
            same = same & fresh[c].eqNullSafe(stored[c])
        fresh = fresh.join(stored, same, "left_anti")
    names = [f"_in_{c}" for c in partition_by]
    schema = T.StructType([*(T.StructField(name, sizes.schema[c].dataType) for name, c in zip(names, partition_by, strict=True)),
                           T.StructField("_before", T.LongType()), T.StructField("_n", T.LongType())])
    here = F.lit(True)
    for name, c in zip(names, partition_by, strict=True):
        here = here & F.col(c).eqNullSafe(F.col(name))
    place = F.col("_before") + F.pmod(F.xxhash64(*key), F.col("_n"))
    task = F.floor(place / TASK_ROWS).cast("int")
    dealt = (fresh.join(F.broadcast(spark.createDataFrame(placed, schema)), here, "left")
             .select(*rows.columns, F.coalesce(task, F.lit(0)).alias("_task"))
             .repartitionById(-(-before // TASK_ROWS) or 1, "_task"))
    # partition columns come first: the sort that finds copies is then also the one that a partitioned write needs
    return dealt.dropDuplicates([*cols, "_task"]).drop("_task")
