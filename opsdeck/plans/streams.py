"""Streaming jobs run over the stored tables until the input is drained.

Each call starts a query with an ``availableNow`` trigger on a fresh state
folder, waits for it to process every file present, and returns the state
it maintains.  A long-running deployment starts the same queries with an
interval trigger from :mod:`opsdeck.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.changes import subscriptions_frame
from ..sources.tables import read_table
from ..streaming import jobs
from ..streaming.sources import table_glob
from .ingest import read_clean
from .storage import run_folder


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_op_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_op_stats", root)
    _drain(jobs.start_op_stats(spark, table_glob(root, "op_events"), target))
    return jobs.read_op_stats(spark, target)


def stream_recent_events(spark: SparkSession, root: str, n: int = 50, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_recent_events", root)
    _drain(jobs.start_recent_events(spark, table_glob(root, "op_events"), target, n=n))
    return jobs.read_recent_events(spark, target, n)


def stream_command_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_command_status", root)
    _drain(jobs.start_command_status(spark, table_glob(root, "command_events"), target))
    return jobs.read_command_status(spark, target)


def stream_node_health(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_node_health", root)
    _drain(jobs.start_node_health(spark, table_glob(root, "op_events"), target))
    return jobs.read_node_health(spark, target)


def stream_failure_alerts(spark: SparkSession, root: str, threshold: int = 5, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_failure_alerts", root)
    _drain(jobs.start_failure_alerts(spark, table_glob(root, "op_events"), target, threshold=threshold))
    return jobs.read_failure_alerts(spark, target, threshold)


def stream_archive_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_archive_changes", root)
    _drain(jobs.start_archive_changes(spark, table_glob(root, "change_log"), target, trigger=jobs.DRAIN))
    return jobs.read_archive(spark, target)


def stream_replicate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_replicate", root)
    jobs.load_snapshot(read_table(spark, root, "shop_orders"), target)
    _drain(jobs.start_replicate(spark, table_glob(root, "change_log"), target))
    return jobs.read_replica(spark, target)


def stream_replicate_published(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every replica's copy of all tables it subscribes to."""
    target = target or run_folder(spark, "stream_replicate_published", root)
    subscriptions = subscriptions_frame(spark)
    stored = {name: read_table(spark, root, name) for name in ("shop_customers", "shop_products", "shop_orders")}
    jobs.load_published_snapshot(stored, "e_commerce", subscriptions, target)
    _drain(jobs.start_replicate_published(spark, table_glob(root, "change_log"), target, subscriptions))
    return jobs.read_published(spark, target)


def stream_ingest_op_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or run_folder(spark, "stream_ingest_op_events", root)
    _drain(jobs.start_ingest_op_events(spark, table_glob(root, "op_events"), target))
    return read_clean(spark, target)
