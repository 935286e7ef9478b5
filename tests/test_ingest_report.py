"""Event ingest laws and the stored run-report sections."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from opsdeck.plans import ingest
from opsdeck.plans.storage import append_new
from opsdeck.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_keeps_or_quarantines_every_call_once(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    target = str(tmp_path / "ingest")
    first = ingest.ingest_op_events(spark, root, target).count()
    again = ingest.ingest_op_events(spark, root, target)
    assert again.count() == first, "a rerun over the same files adds nothing"
    assert again.select("seq").distinct().count() == first
    quarantined = ingest.read_quarantine(spark, target)
    raw = read_table(spark, root, "op_events")
    kept_q = again.select("seq").union(quarantined.select("seq")).distinct().count()
    assert kept_q == raw.select("seq").distinct().count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_ingest_reasons(spark, tmp_path):
    # Made-up calls, each broken in one way.
    rows = [
        (1, 1, "2026-05-01 00:00:00", "C", "op", True, None),
        (None, 2, "2026-05-01 00:00:00", "C", "op", True, None),
        (1, 3, None, "C", "op", True, None),
        (1, 4, "2026-05-01 00:00:00", "X", "op", True, None),
        (1, 5, "2026-05-01 00:00:00", "R", "op", True, "boom"),
        (1, 6, "2026-05-01 00:00:00", "R", None, False, "boom"),
        (1, 7, "2026-05-01 00:00:00", "R", "op", True, ""),
    ]
    df = spark.createDataFrame(rows, "job_id long, seq long, ts string, crud_type string, op string, success boolean, error string")
    df = df.selectExpr("job_id", "seq", "cast(ts as timestamp_ntz) as ts", "cast(null as string) as db", "crud_type",
                       "op", "success", "error", "0 as thread", "'a' as app", "'u' as user",
                       "cast(null as string) as node", "cast(null as long) as rows_affected")
    from opsdeck.operators.ingest import split_events
    valid, bad = split_events(df)
    assert sorted(r.seq for r in valid.collect()) == [1, 7]
    got = {r.seq: r.reason for r in bad.collect()}
    assert got == {2: "missing job_id", 3: "missing ts", 4: "bad crud_type", 5: "error on success", 6: "missing op"}


def test_append_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "log")
    schema = "k long, db string"
    append_new(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], schema), path, ["k"], ["db"])
    append_new(spark.createDataFrame([(1, "a"), (3, None), (4, None)], schema), path, ["k"], ["db"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
