"""Embeddings as fixed-point integers, shared by the vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 1 << 27
"""Components are held within this range after scaling, so that squares and products of them stay exact in 64 bits."""


def fixed_point(vectors: DataFrame, key: str, column: str, shift: int = 0, dims: int | None = None) -> DataFrame:
    """The key and `x`, floor(1024 * component) + shift, of every usable vector.

    Null vectors, vectors with null or non-finite entries and those of another length than `dims` (by default the
    most common length, the greater of equally common ones) are left out.
    """
    usable = vectors.select(F.col(key).cast("long").alias(key), F.col(column).cast("array<double>").alias("v")).where(
        F.col("v").isNotNull() & F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    if dims is None:
        lengths = usable.groupBy(F.size("v").alias("dims")).count().where("dims > 0").sort(F.desc("count"), F.desc("dims")).first()
        dims = lengths.dims if lengths else 1
    held = lambda c: F.greatest(F.least(F.floor(c * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)) + F.lit(shift)
    return usable.where(F.size("v") == dims).select(key, F.transform("v", held).alias("x"))
