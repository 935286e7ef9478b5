"""Exact-size random samples that repeat for a seed under any partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import uniform


def sample_rows(df: DataFrame, key: str, k: int = 5, predicate: Column | str | None = None,
                seed: int = 0) -> DataFrame:
    """Exactly ``min(k, m)`` distinct rows of the ``m`` that pass ``predicate``.

    Each row draws a number from a hash of (seed, its key); the ``k`` smallest
    draws are taken as a distributed top-k, so every passing row has the same
    chance and a seed always picks the same rows.  Rows whose predicate is
    NULL do not pass.  ``key`` must identify a row.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    rows = df
    if predicate is not None:
        rows = rows.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    draw = uniform(seed, "sample", key)
    return (rows.withColumn("_draw", draw).orderBy("_draw", key).limit(k).drop("_draw"))
