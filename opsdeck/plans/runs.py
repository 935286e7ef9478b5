"""Run-analytics jobs over the call log stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import run_stats as rs
from ..sources.tables import read_table


def _events(spark, root):
    return read_table(spark, root, "op_events")


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    return rs.classify_errors(_events(spark, root))


def op_stats(spark: SparkSession, root: str) -> DataFrame:
    return rs.op_stats(_events(spark, root))


def op_stats_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rs.op_stats_rollup(_events(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return rs.run_summary(read_table(spark, root, "load_jobs"), _events(spark, root))


def failures_by_db(spark: SparkSession, root: str) -> DataFrame:
    return rs.failures_by_db(_events(spark, root))


def failures_by_op(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return rs.failures_by_op(_events(spark, root), k)


def top_errors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rs.top_errors(_events(spark, root), k)


def recent_failures(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return rs.recent_failures(_events(spark, root), k)


def first_failures(spark: SparkSession, root: str, cap: int = 500) -> DataFrame:
    return rs.first_failures(_events(spark, root), cap)


def log_tail(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return rs.log_tail(_events(spark, root), n)


def worker_stats(spark: SparkSession, root: str) -> DataFrame:
    return rs.worker_stats(_events(spark, root))

def user_stats(spark: SparkSession, root: str) -> DataFrame:
    return rs.user_stats(_events(spark, root))


def activity_by_app(spark: SparkSession, root: str, prefix: str = "loadgen") -> DataFrame:
    return rs.activity_by_app(_events(spark, root), prefix)


def op_rate_timeline(spark: SparkSession, root: str) -> DataFrame:
    return rs.op_rate_timeline(_events(spark, root))


def approx_top_errors(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return rs.approx_top_errors(_events(spark, root), share)


def node_availability(spark: SparkSession, root: str) -> DataFrame:
    return rs.node_availability(_events(spark, root))
