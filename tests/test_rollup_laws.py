"""Run counters roll up exactly: details sum to their database row, databases to their run."""

from __future__ import annotations

from pyspark.sql import functions as F

from opsdeck.plans import runs


def _sums(df, keys):
    return {tuple(r[k] for k in keys): (r.a, r.s, r.f) for r in
            df.groupBy(*keys).agg(F.sum("attempted").alias("a"), F.sum("succeeded").alias("s"),
                                  F.sum("failed").alias("f")).collect()}


def _rows(df, keys):
    return {tuple(r[k] for k in keys): (r.attempted, r.succeeded, r.failed) for r in df.collect()}


def test_rollup_levels_add_up(spark, odd_dir):
    r = runs.op_stats_rollup(spark, odd_dir).cache()
    detail = r.where(F.col("level") == "detail")
    db = r.where(F.col("level") == "db")
    job = r.where(F.col("level") == "job")
    assert _sums(detail, ["job_id", "db"]) == _rows(db, ["job_id", "db"])
    assert _sums(db, ["job_id"]) == _rows(job, ["job_id"])
    assert db.where(F.col("crud_type").isNotNull()).count() == 0
    assert job.where(F.col("db").isNotNull() | F.col("crud_type").isNotNull()).count() == 0


def test_rollup_total_is_distinct_calls(spark, odd_dir):
    from opsdeck.sources.tables import read_table
    events = read_table(spark, odd_dir, "op_events")
    want = {r.job_id: r.n for r in events.groupBy("job_id").agg(F.count_distinct("seq").alias("n")).collect()}
    got = {r.job_id: r.attempted for r in runs.op_stats_rollup(spark, odd_dir).where(F.col("level") == "job").collect()}
    assert got == want

