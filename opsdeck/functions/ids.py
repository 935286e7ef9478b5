"""Dense, ordered numbering without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def number_rows(df: DataFrame, order: list[str] | None = None, out: str = "idx", start: int = 0) -> DataFrame:
    """Write the rows once, numbered start, start + 1, ... in ``out``, and read them back.

    With ``order`` the rows are sorted into range partitions first; without it they keep the partitions they are in.
    Each row is stored with its partition and its place there; row counts per partition (one number each) then give
    every partition's first number.  However sparse or uneven the keys are, no task orders more than its own range.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "numbered")
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    place = F.monotonically_increasing_id()
    placed = placed.withColumn("_part", F.shiftright(place, 33)).withColumn("_at", place.bitwiseAND((1 << 33) - 1))
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path)
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("_part").agg(F.count("*").alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_first")))
    return (rows.join(firsts, "_part").withColumn(out, F.col("_at") + F.col("_first") + F.lit(start))
            .select(*df.columns, out))


def assign_ids(rows: DataFrame, start: int, order: str = "seq", out: str = "new_id") -> DataFrame:
    """Increasing ids above the high-water mark ``start`` (ids start + 1, start + 2, ...), in ``order``."""
    return number_rows(rows, [order], out, start + 1)


def high_water(df: DataFrame, col: str) -> int:
    """The largest stored id (0 for an empty table): a single scalar on the driver."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
