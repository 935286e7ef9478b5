"""Streaming scans of the stored tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS


def table_glob(root: str, name: str) -> str:
    """Files of table ``name`` under ``root``: one Parquet file or a folder of them."""
    return f"{root.rstrip('/')}/{name}.parquet*"


def file_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` (a folder or a glob) as a stream of table ``name``'s rows."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
