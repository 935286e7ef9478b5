"""Replica comparison: the stored counts per verdict agree with the returned keys."""

from __future__ import annotations


def test_replica_counts_agree_with_keys(spark, odd_dir, tmp_path):
    from opsdeck.plans import changes
    out = str(tmp_path / "cmp")
    diff = changes.replica_compare(spark, odd_dir, out=out)
    counts = {r.verdict: r.n for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {r.verdict: r["count"] for r in diff.groupBy("verdict").count().collect()}
    assert diff.count() == diff.select("order_id").distinct().count()
