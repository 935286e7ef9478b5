"""Generic relational building blocks the routines are made of.

* :func:`series`: an integer row source, both ends included.
* :func:`cross_expand`: every row times a literal template, as an ``explode``
  of a literal array (no nested-loop join).
* :func:`exists_flag`: does a business key exist already (left join to the
  distinct keys, so rows never multiply).
* :func:`insert_missing`: rows whose natural key is not stored, the first
  per key by ``seq`` winning.
* :func:`resolve_key`: map a natural key to the smallest id holding it.
* :func:`apply_defaults`: fill omitted columns; an explicit NULL stays.
* :func:`pick_parent` / :func:`pick_child`: random existing parents, and a
  random child of each chosen parent, numbered per (parent, key bucket) with
  per-parent offsets, so a parent with millions of children is never
  numbered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.draws import uniform
from .orders import numbered, pick_existing

CHILD_BUCKET = 1 << 16


def series(spark: SparkSession, lo: int, hi: int, name: str = "n") -> DataFrame:
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)


def cross_expand(parents: DataFrame, template: list[dict]) -> DataFrame:
    """Each parent row once per template row, with the template's columns added."""
    if not template:
        return parents.limit(0)
    cols = list(template[0])
    arr = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in cols]) for row in template])
    return parents.withColumn("_t", F.explode(arr)).select(*parents.columns, *[F.col(f"_t.{c}").alias(c) for c in cols])


def exists_flag(df: DataFrame, other: DataFrame, on: list[str], flag: str = "exists") -> DataFrame:
    keys = other.select(*on).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def insert_missing(target: DataFrame, rows: DataFrame, natural_key: list[str], order: str = "seq") -> DataFrame:
    """Rows to insert: natural key not NULL, not in ``target``, first per key by ``order``."""
    cand = rows
    for k in natural_key:
        cand = cand.where(F.col(k).isNotNull())
    cand = cand.join(target.select(*natural_key).distinct(), natural_key, "left_anti")
    first = cand.groupBy(*natural_key).agg(F.min(order).alias(order))
    return cand.join(first, [*natural_key, order], "left_semi")


def resolve_key(rows: DataFrame, parent: DataFrame, natural_key: str, id_col: str, out: str | None = None) -> DataFrame:
    owners = parent.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(F.min(id_col).alias(out or id_col))
    return rows.join(owners, natural_key, "left")


def apply_defaults(rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each defaulted column that ``rows`` omits; columns present (even NULL) are kept."""
    missing = {c: v for c, v in defaults.items() if c not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def pick_parent(requests: DataFrame, parent: DataFrame, key: str, seed: int, tag: str, out: str,
                exclude: str | None = None) -> DataFrame:
    """A random existing parent per request (NULL if none).

    With ``exclude``, the pick differs from that column's value: the draw
    covers the other m-1 positions and steps over the excluded one.
    """
    if exclude is None:
        return pick_existing(requests, parent, key, seed, tag, out)
    idx, m = numbered(parent, key)
    ex = idx.select(F.col(key).alias(exclude), F.col("_idx").alias("_ex"))
    u = uniform(seed, tag, "seq")
    plain = F.floor(u * F.lit(m)).cast("long")
    other = F.floor(u * F.lit(max(m - 1, 0))).cast("long")
    want = (F.when(F.col("_ex").isNull(), plain)
             .when(F.lit(m) > 1, F.when(other >= F.col("_ex"), other + 1).otherwise(other)))
    draws = requests.join(ex, exclude, "left").withColumn("_want", want).drop("_ex")
    return (draws.join(idx.select(F.col("_idx").alias("_want"), F.col(key).alias(out)), "_want", "left")
                 .drop("_want"))


def numbered_children(child: DataFrame, group_key: str, child_key: str) -> DataFrame:
    """``group_key, child_key, _idx, _n``: children numbered 0.._n-1 within their parent, in key order."""
    c = child.select(group_key, child_key).where(F.col(group_key).isNotNull() & F.col(child_key).isNotNull()).distinct()
    c = c.withColumn("_b", F.floor(F.col(child_key) / F.lit(CHILD_BUCKET)).cast("long"))
    counts = c.groupBy(group_key, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group_key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group_key)
    offsets = counts.select(group_key, "_b", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(whole).alias("_n"))
    inner = Window.partitionBy(group_key, "_b").orderBy(child_key)
    return (c.join(offsets, [group_key, "_b"])
             .select(group_key, child_key, (F.col("_off") + F.row_number().over(inner) - 1).alias("_idx"), "_n"))


def pick_child(requests: DataFrame, child: DataFrame, group_key: str, child_key: str, seed: int, tag: str,
               out: str) -> DataFrame:
    """Add ``out``: a uniformly chosen child of the request's ``group_key`` (NULL when it has none)."""
    nc = numbered_children(child, group_key, child_key)
    sizes = nc.select(group_key, "_n").distinct()
    draws = (requests.join(sizes, group_key, "left")
             .withColumn("_want", F.floor(uniform(seed, tag, "seq") * F.col("_n")).cast("long")).drop("_n"))
    chosen = nc.select(group_key, F.col("_idx").alias("_want"), F.col(child_key).alias(out))
    return draws.join(chosen, [group_key, "_want"], "left").drop("_want")
