"""Typed table scans (one Parquet table per name under a root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a declared table with its schema; ``columns`` prunes the read."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def table_scan(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, name, columns)


class Tables:
    """Lazy accessor: ``Tables(spark, root)["shop_orders"]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
