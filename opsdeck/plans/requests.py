"""Request tables for load runs, drawn against the stored web-shop keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.catalog import ECOM_TARGETS
from ..operators.requests import generate_requests as _generate
from ..sources.tables import read_table
from .storage import run_folder, write_new


def generate_requests(spark: SparkSession, root: str, n: int | None = None, env: str = "postgres",
                      seed: int = 0, out: str | None = None) -> DataFrame:
    """``n`` random requests (default: as many as the stored request log holds).

    The whole table, with the keys and statuses that the calls name, is written to ``out``; the calls are returned.
    """
    if n is None:
        n = read_table(spark, root, "write_requests", ["seq"]).count()
    tables = {t: read_table(spark, root, t, [k]) for t, k in set(ECOM_TARGETS.values())}
    path = write_new(_generate(spark, n, env, seed, tables), f"{out or run_folder(spark, 'generate_requests', root)}/requests")
    return spark.read.parquet(path).select("seq", "db", "crud_type", "op")


def generate_profile_requests(spark: SparkSession, root: str, n: int | None = None, seed: int = 0) -> DataFrame:
    """``n`` requests of the ten user profiles (default: as many as the stored request log holds)."""
    from ..operators.requests import generate_profile_requests as _profiles
    if n is None:
        n = read_table(spark, root, "write_requests", ["seq"]).count()
    return _profiles(spark, n, seed)
