"""Plans that stay small in every task when the call log grows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from opsdeck.operators import run_stats
from opsdeck.plans import storage
from opsdeck.streaming import results


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _calls(spark, n: int):
    """Made-up calls of three runs, every tenth stored twice."""
    calls = spark.range(n).select((F.col("id") % 3).alias("job_id"), F.col("id").alias("seq"), F.lit("x").alias("db"))
    return calls.unionByName(calls.where("seq % 10 = 0"))


def test_only_calls_near_the_end_are_ranked(spark):
    calls = _calls(spark, 30_000)
    for newest in (True, False):
        kept = run_stats.outermost(calls, "job_id", "seq", 5, newest)
        want = range(29_985, 30_000) if newest else range(15)
        assert sorted({r.seq for r in kept.collect()}) == list(want)
        assert "_bound" in _plan(kept), "calls beyond the bound must go before the rest is sorted"
    assert run_stats.outermost(calls, "job_id", "seq", 0).count() == 0
    few = spark.createDataFrame([(None, 1), (None, None), (1, 7), (1, 7)], "job_id long, seq long")
    assert run_stats.outermost(few, "job_id", "seq", 5).count() == 4


def test_streamed_tails_drop_old_calls_before_ranking(spark):
    kept = results.newest_rows("job_id", "seq", 5)(_calls(spark, 3_000))
    assert sorted(r.seq for r in kept.collect()) == list(range(2_985, 3_000))
    assert "_bound" in _plan(kept)


def test_calls_are_dealt_to_more_tasks_as_the_log_grows(spark, monkeypatch):
    monkeypatch.setattr(run_stats, "TASK_CALLS", 500)
    calls = run_stats.distinct_calls(_calls(spark, 10_000), "job_id")
    assert calls.count() == 10_000
    assert calls.rdd.getNumPartitions() == 22


def test_appended_rows_are_shuffled_once_and_spread(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 1000)
    path = str(tmp_path / "log")
    for _ in range(2):
        storage.append_new(_calls(spark, 9_000), path, ["seq"], ["job_id"])
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("seq").distinct().count() == 9_000
    sizes = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert sizes <= 2_000, "a large folder is written by several tasks"


def test_appended_rows_fill_tasks_evenly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 1000)
    path = str(tmp_path / "log")
    storage.append_new(_calls(spark, 9_000), path, ["seq"], ["job_id"])
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    held = [r["count"] for r in spark.read.parquet(path).groupBy(task).count().collect()]
    assert len(held) == 10 and max(held) < 1_100, "no task writes the share of another"


def test_appended_rows_are_sorted_once(spark, tmp_path):
    new = storage.missing_rows(_calls(spark, 100), str(tmp_path / "log"), ["seq"], ["job_id"])
    # a partitioned write asks for this order
    assert _plan(new.sortWithinPartitions("job_id")).count("Sort [") == 1


def test_appended_rows_without_key_or_folder_are_kept_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 2)
    path = str(tmp_path / "log")
    rows = [(None, 1), (None, 1), (None, None), (1, None), (1, None), (1, 2), (1, 3), (2, 4)]
    for _ in range(2):
        storage.append_new(spark.createDataFrame(rows, "job_id long, seq long"), path, ["seq"], ["job_id"])
    stored = spark.read.parquet(path).collect()
    assert len(stored) == 6 and {(r.job_id, r.seq) for r in stored} == set(rows)
    storage.append_new(spark.createDataFrame([], "job_id long, seq long"), path, ["seq"], ["job_id"])
    assert spark.read.parquet(path).count() == 6


NODE_CALLS = "seq long, ts timestamp_ntz, node string, db string, success boolean, error string"


def _node_calls() -> list[tuple]:
    """Made-up calls, some seconds apart, on two nodes and without one; a few are stored twice."""
    start, outcomes = datetime(2026, 1, 1), [(True, None), (False, "timeout"), (False, "duplicate key"), (False, None), (True, "")]
    calls = [(k, start + timedelta(seconds=4 * k), ["a", "b", None][k * k % 7 % 3], ["shop", None][k % 5 % 2], *outcomes[k * 7 % 11 % 5])
             for k in range(400)]
    return calls + calls[::9]


@pytest.mark.parametrize("bucket_size", [1, 16, 1 << 20])
def test_node_marks_are_found_across_buckets(spark, bucket_size):
    marks, want = {}, []
    for seq, ts, node, db, success, error in sorted(set(_node_calls()), key=lambda call: call[0]):
        if node is None:
            continue
        at, was, failed = marks.get((node, db), (None, None, False))
        want.append((seq, node, db, failed and ts - was < timedelta(seconds=15), at))
        if success or error == "timeout":
            marks[node, db] = seq, ts, not success
    got = run_stats.node_availability(spark.createDataFrame(_node_calls(), NODE_CALLS), bucket_size=bucket_size)
    assert sorted(map(tuple, got.collect())) == want
    assert any(blocked for *_, blocked, _ in want)


def test_node_calls_are_shuffled_once(spark):
    plan = _plan(run_stats.node_availability(spark.createDataFrame(_node_calls(), NODE_CALLS)))
    assert plan.count("REPARTITION") == 1 and "Join" not in plan


def test_node_calls_without_seq_come_first(spark):
    start = datetime(2026, 1, 1)
    rows = [(None, start, "a", "shop", False, "timeout"), (7, start + timedelta(seconds=5), "a", "shop", True, None),
            (8, start + timedelta(seconds=6), "a", "shop", True, None), (8, start + timedelta(seconds=6), "a", "shop", True, None)]
    got = run_stats.node_availability(spark.createDataFrame(rows, NODE_CALLS)).collect()
    assert {(r.seq, r.blocked, r.mark_seq) for r in got} == {(None, False, None), (7, True, None), (8, False, 7)} and len(got) == 3
    assert run_stats.node_availability(spark.createDataFrame([], NODE_CALLS)).count() == 0


def test_node_calls_that_differ_in_error_text_are_no_copies(spark):
    at = datetime(2026, 1, 1)
    rows = [(1, at, "a", None, False, text) for text in ("timeout", "restore", None, "", "timeout")]
    assert run_stats.node_availability(spark.createDataFrame(rows, NODE_CALLS)).count() == 4


def test_node_calls_are_sorted_without_error_text(spark):
    plan = _plan(run_stats.node_availability(spark.createDataFrame(_node_calls(), NODE_CALLS)))
    shuffled = plan[:plan.index("REPARTITION")]
    assert "HashAggregate" not in shuffled and "struct(seq" not in shuffled[shuffled.index("Sort ["):]
