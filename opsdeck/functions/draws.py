"""Keyed random draws.

A draw is a pure function of (seed, tag, key columns): the same rows get the
same numbers under any partitioning or retry, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """U[0, 1) from a 64-bit hash of the seed, a tag and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_between(seed: int, tag: str, lo: float, hi: float, *keys) -> Column:
    return F.lit(lo) + uniform(seed, tag, *keys) * F.lit(hi - lo)


def int_between(seed: int, tag: str, lo: int, hi: int, *keys) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, tag, *keys) * F.lit(hi - lo + 1))).cast("int")


def money_between(seed: int, tag: str, lo: float, hi: float, *keys, precision: int = 10) -> Column:
    """Uniform amount in whole cents in [lo, hi); ``hi`` itself is never drawn."""
    first, last = round(lo * 100), round(hi * 100)
    cents = F.floor(uniform(seed, tag, *keys) * F.lit(last - first)) + F.lit(first)
    return (cents.cast(f"decimal({precision + 2},0)") / F.lit(100)).cast(f"decimal({precision},2)")


def pick(seed: int, tag: str, values: list, *keys) -> Column:
    """One element of a literal list, uniformly."""
    idx = (F.floor(uniform(seed, tag, *keys) * F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def digits(seed: int, tag: str, width: int, *keys) -> Column:
    """A zero-padded string of ``width`` random digits."""
    n = F.floor(uniform(seed, tag, *keys) * F.lit(10 ** width)).cast("long")
    return F.lpad(n.cast("string"), width, "0")
