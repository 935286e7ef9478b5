"""Event ingest: raw call-event files into the clean event table and its quarantine.

The clean table is partitioned by ``job_id`` and ``day`` and holds each call
(``seq``) once; the quarantine is partitioned by reason.  Both are written
with :func:`append_new`, so rerunning over the same files, or over files that
overlap earlier ones, adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.ingest import EVENT_COLUMNS, split_events
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_table
from .storage import append_new, stable_folder

CLEAN_SCHEMA = T.StructType([*SCHEMAS["op_events"].fields, T.StructField("day", T.DateType(), True)])
QUARANTINE_SCHEMA = T.StructType([*SCHEMAS["op_events"].fields, T.StructField("row_hash", T.LongType(), True),
                                  T.StructField("reason", T.StringType(), True)])


def store_events(valid: DataFrame, bad: DataFrame, target: str) -> None:
    append_new(valid, f"{target}/events", ["seq"], ["job_id", "day"])
    append_new(bad, f"{target}/quarantine", ["row_hash"], ["reason"])


def read_clean(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{target}/events").select(*EVENT_COLUMNS, "day")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{target}/quarantine")


def ingest_op_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate, de-duplicate and store the call events under ``root``; return the clean table."""
    target = target or stable_folder(spark, "ingest_op_events", root)
    valid, bad = split_events(read_table(spark, root, "op_events"))
    store_events(valid, bad, target)
    return read_clean(spark, target)
