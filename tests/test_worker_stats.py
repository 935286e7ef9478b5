"""Per-worker counters: repeats count once, shares add up per run, a stalled worker stands out."""

from __future__ import annotations

import datetime as dt

from opsdeck.operators.run_stats import worker_stats


def _ts(s: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 12, 0, 0) + dt.timedelta(seconds=s)


def test_worker_stats_small_run(spark):
    # Made-up calls: run 1 has two workers, worker 2 stops early; seq 3 is stored twice.
    rows = [
        (1, 1, _ts(0), 1, True), (1, 2, _ts(1), 2, True), (1, 3, _ts(2), 1, False),
        (1, 3, _ts(2), 1, False), (1, 4, _ts(9), 1, True), (2, 5, _ts(0), 7, True),
    ]
    events = spark.createDataFrame(rows, "job_id long, seq long, ts timestamp_ntz, thread int, success boolean")
    got = {(r.job_id, r.thread): r for r in worker_stats(events).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 7)}
    assert (got[(1, 1)].calls, got[(1, 1)].failed, got[(1, 1)].share) == (3, 1, 75.0)
    assert (got[(1, 2)].calls, got[(1, 2)].last_ts, got[(1, 2)].share) == (1, _ts(1), 25.0)
    assert got[(1, 1)].first_ts == _ts(0) and got[(1, 1)].last_ts == _ts(9)
    assert got[(2, 7)].share == 100.0


def test_worker_calls_sum_to_run_calls(spark, sf001):
    from opsdeck.sources.tables import read_table
    from pyspark.sql import functions as F
    events = read_table(spark, sf001, "op_events")
    per_run = {r.job_id: r.n for r in events.groupBy("job_id").agg(F.countDistinct("seq").alias("n")).collect()}
    summed = {r.job_id: r.n for r in worker_stats(events).groupBy("job_id").agg(F.sum("calls").alias("n")).collect()}
    assert summed == per_run
