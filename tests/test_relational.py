"""Generic building blocks and scalar semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsdeck.functions import scalars as s
from opsdeck.operators import relational as rel


def test_series_and_cross_expand(spark):
    assert [r.n for r in rel.series(spark, 3, 6).collect()] == [3, 4, 5, 6]
    parents = spark.createDataFrame([(1,), (2,)], "project_id long")
    out = rel.cross_expand(parents, [{"name": "Task 1", "status": "pending"}, {"name": "Task 2", "status": "pending"}])
    assert sorted((r.project_id, r.name) for r in out.collect()) == [(1, "Task 1"), (1, "Task 2"), (2, "Task 1"), (2, "Task 2")]


def test_exists_insert_resolve_defaults(spark):
    stored = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "id long, sku string")
    rows = spark.createDataFrame([(10, "B"), (11, "C"), (12, "C"), (13, None)], "seq long, sku string")
    flags = {r.seq: r.exists for r in rel.exists_flag(rows, stored, ["sku"]).collect()}
    assert flags == {10: True, 11: False, 12: False, 13: False}
    assert [(r.seq, r.sku) for r in rel.insert_missing(stored, rows, ["sku"]).collect()] == [(11, "C")]
    owners = {r.seq: r.id for r in rel.resolve_key(rows, stored, "sku", "id").collect()}
    assert owners == {10: 2, 11: None, 12: None, 13: None}
    d = rel.apply_defaults(rows.withColumn("status", F.lit(None).cast("string")),
                           {"status": F.lit("pending"), "is_active": F.lit(True)})
    assert {(r.status, r.is_active) for r in d.collect()} == {(None, True)}


def test_pick_child_is_a_child_of_the_parent(spark):
    # Made-up tree: parent 1 has 200,000 children spread over many key buckets, parent 2 has two, parent 3 none.
    kids = (spark.range(0, 200_000).select(F.lit(1).cast("long").alias("parent"), (F.col("id") * 7).alias("child"))
            .unionByName(spark.createDataFrame([(2, 5), (2, 9)], "parent long, child long")))
    reqs = spark.createDataFrame([(i, [1, 2, 3][i % 3]) for i in range(300)], "seq long, parent long")
    got = rel.pick_child(reqs, kids, "parent", "child", seed=1, tag="t", out="picked").collect()
    assert len(got) == 300
    for r in got:
        if r.parent == 3:
            assert r.picked is None
        elif r.parent == 2:
            assert r.picked in (5, 9)
        else:
            assert r.picked is not None and r.picked % 7 == 0 and r.picked < 1_400_000
    assert len({r.picked for r in got if r.parent == 1}) > 90


def test_pick_parent_excludes(spark):
    parents = spark.createDataFrame([(1,), (2,), (5,)], "product_id long")
    reqs = spark.createDataFrame([(i, [1, 2, 5, None][i % 4]) for i in range(400)], "seq long, first long")
    got = rel.pick_parent(reqs, parents, "product_id", 3, "p2", "second", exclude="first").collect()
    assert len(got) == 400 and all(r.second in (1, 2, 5) and r.second != r.first for r in got)
    assert {r.second for r in got if r.first == 1} == {2, 5}
    lone = spark.createDataFrame([(7,)], "product_id long")
    none_left = rel.pick_parent(reqs.where("first = 1"), lone.union(spark.createDataFrame([(1,)], "product_id long")),
                                "product_id", 3, "p3", "second", exclude="first").collect()
    assert all(r.second == 7 for r in none_left)


def test_scalar_semantics(spark):
    row = spark.createDataFrame([("a", None, dt.datetime(2026, 5, 1, 0, 0, 0, 600000), 7, 20)],
                                "x string, y string, ts timestamp_ntz, h int, h2 int").select(
        s.concat_strict("x", "y").alias("strict"), s.concat_skip_nulls("x", "y").alias("skip"),
        s.padded_code("EMP-", F.lit(123456789), 4).alias("code"), s.name_code(F.lit("Hotel"), F.lit(42)).alias("nc"),
        s.epoch_seconds("ts").alias("r"), s.epoch_seconds("ts", "floor").alias("f"),
        s.time_plus_hours("08:00:00", "h").alias("t1"), s.time_plus_hours("08:00:00", "h2").alias("t2"),
        s.date_plus(F.lit(dt.date(2026, 1, 31)), months=1).alias("m")).first()
    assert row.strict is None and row.skip == "a"
    assert row.code == "EMP-123456789" and row.nc == "Hot42"
    assert row.r == row.f + 1
    assert (row.t1, row.t2) == ("15:00:00", "04:00:00")
    assert row.m == dt.date(2026, 2, 28)
