"""Command-log jobs and the random customer sample, over the tables stored under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators import commands as cmd
from ..operators.sampling import sample_rows as _sample
from ..sources.tables import read_table


def command_status(spark: SparkSession, root: str) -> DataFrame:
    return cmd.command_status(read_table(spark, root, "command_events"))


def recent_commands(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return cmd.recent_commands(read_table(spark, root, "command_events"), n)


def sample_rows(spark: SparkSession, root: str, k: int = 5, predicate: Column | str | None = None,
                seed: int = 0) -> DataFrame:
    """``k`` random customers (after an optional filter), the same for a seed."""
    customers = read_table(spark, root, "shop_customers", ["customer_id", "first_name", "last_name", "email"])
    return _sample(customers, "customer_id", k, predicate, seed)
