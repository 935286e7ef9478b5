"""Codes that look random and never repeat, without drawing again.

A number 0, 1, 2, ... is turned into digits by a keyed one-to-one shuffle of all numbers of that many digits, so
different numbers always give different codes.  Where some codes of a base are taken already, each request takes the
next free one in the shuffled order, found by counting and not by trying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 3


def _halves(value: Column, width: int) -> tuple[Column, Column, int, int]:
    high, low = 10 ** (width - width // 2), 10 ** (width // 2)
    return F.floor(value / F.lit(low)).cast("long"), F.pmod(value, F.lit(low)), high, low


def _noise(seed: int, step: int, half: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(step), half), F.lit(1_000_003))


def shuffled(number: Column, width: int, seed: int) -> Column:
    """A number of at most ``width`` digits for each such number, no two alike.  A number with more digits fails the job."""
    number = F.when(number < 10 ** width, number).otherwise(F.raise_error(F.lit(f"all codes of {width} digits are taken")).cast("long"))
    left, right, high, low = _halves(number, width)
    for step in range(ROUNDS):  # each half moves by an amount that only the other half decides, so every step can be undone
        left = F.pmod(left + _noise(seed, 2 * step, right), F.lit(high))
        right = F.pmod(right + _noise(seed, 2 * step + 1, left), F.lit(low))
    return left * low + right


def unshuffled(code: Column, width: int, seed: int) -> Column:
    """The number that :func:`shuffled` turned into ``code``."""
    left, right, high, low = _halves(code, width)
    for step in reversed(range(ROUNDS)):
        right = F.pmod(right - _noise(seed, 2 * step + 1, left), F.lit(low))
        left = F.pmod(left - _noise(seed, 2 * step, right), F.lit(high))
    return left * low + right


def as_digits(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def suffixed_codes(wanted: DataFrame, taken: DataFrame, width: int, seed: int) -> DataFrame:
    """``seq, code`` from ``seq, base``: each base followed by '-' and ``width`` digits, distinct from each other and from ``taken``.

    ``taken`` has one column of codes.  A base has 10 ** width codes at most, which also bounds the rows of a window.
    """
    code = F.col(taken.columns[0])
    pattern = f"(?s)^(.*)-([0-9]{{{width}}})$"
    held = (taken.where(code.rlike(pattern)).select(F.regexp_extract(code, pattern, 1).alias("base"), F.regexp_extract(code, pattern, 2).cast("long").alias("code"))
            .distinct().join(wanted.select("base"), "base", "left_semi").select("base", unshuffled(F.col("code"), width, seed).alias("at")))
    place = lambda order: F.row_number().over(Window.partitionBy("base").orderBy(order)) - 1
    # the free number of rank k is k plus the taken numbers that have at most k free ones before them
    rows = held.select("base", (F.col("at") - place("at")).alias("free"), F.lit(None).cast("long").alias("seq")).unionByName(
        wanted.select("base", place("seq").cast("long").alias("free"), "seq"))
    before = Window.partitionBy("base").orderBy("free", F.col("seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("number", F.col("free") + F.count_if(F.col("seq").isNull()).over(before)).where("seq is not null")
    return numbered.select("seq", F.concat("base", F.lit("-"), as_digits(shuffled(F.col("number"), width, seed), width)).alias("code"))
