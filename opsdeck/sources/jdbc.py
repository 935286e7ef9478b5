"""Operational database servers as sources and sinks, over Spark's JDBC data source.

``jdbc_scan`` reads a table in parallel key ranges: the key's bounds come
from one ``MIN``/``MAX`` query, and Spark splits the range into
``partitions`` strides, each read by its own task with its own connection
(rows outside the bounds still land in the first or last stride).
``jdbc_append`` writes a DataFrame with batched inserts, one connection per
write task; ``partitions`` caps the concurrent connections so the server is
not flooded.  Filters and column selections on a scan are pushed into the
server's queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bounds_query(table: str, key: str) -> str:
    return f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"


def scan_options(url: str, table: str, key: str, lo: int, hi: int, partitions: int,
                 fetch_size: int = 10_000, properties: dict | None = None) -> dict[str, str]:
    """Reader options for a range-partitioned scan of ``table`` on ``key``."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    opts = {"url": url, "dbtable": table, "partitionColumn": key, "lowerBound": str(lo), "upperBound": str(hi),
            "numPartitions": str(max(1, min(partitions, hi - lo + 1))), "fetchsize": str(fetch_size)}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str, partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """The whole table, read in ``partitions`` parallel key ranges (one query for the bounds first)."""
    props = {k: str(v) for k, v in (properties or {}).items()}
    b = spark.read.format("jdbc").options(url=url, dbtable=bounds_query(table, key), **props).load().first()
    if b is None or b["lo"] is None:
        return spark.read.format("jdbc").options(url=url, dbtable=table, **props).load()
    opts = scan_options(url, table, key, int(b["lo"]), int(b["hi"]), partitions, properties=props)
    return spark.read.format("jdbc").options(**opts).load()


def append_options(url: str, table: str, batch_size: int = 10_000, partitions: int | None = None,
                   properties: dict | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    if partitions:
        opts["numPartitions"] = str(partitions)
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 10_000, partitions: int | None = None,
                properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` with batched inserts; at most ``partitions`` connections at once."""
    (df.write.format("jdbc").mode("append")
       .options(**append_options(url, table, batch_size, partitions, properties)).save())
