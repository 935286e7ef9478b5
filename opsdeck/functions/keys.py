"""Key restriction for reads: all rows, one key, a list of keys, or a key table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict(df: DataFrame, key: str, keys=None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``.

    ``None`` keeps every row; a scalar becomes a pushed-down equality filter; a
    list becomes ``IN``; a DataFrame (its column ``key``, else its first column)
    becomes a left-semi join, so repeated keys never repeat rows.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        kcol = key if key in keys.columns else keys.columns[0]
        return df.join(keys.select(F.col(kcol).alias(key)).where(F.col(key).isNotNull()), key, "left_semi")
    if isinstance(keys, (list, tuple, set, frozenset)):
        vals = [k for k in keys if k is not None]
        return df.where(F.col(key).isin(vals)) if vals else df.limit(0)
    return df.where(F.col(key) == F.lit(keys))
