"""Log shipping on small logs made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from opsdeck.operators import replication as rep
from opsdeck.plans import changes

CHANGES = "replica string, seq long, ts timestamp_ntz, db string, table_name string, op string, key long, row string"
STEPS = "id long, ts timestamp_ntz, replica string, db string, table_name string, step string, upto_seq long"


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour)


def log(spark, rows):
    return spark.createDataFrame([("r", s, at(h), "d", "t", op, key, None if op == "D" else f"{{{s}}}") for s, h, op, key in rows], CHANGES)


def steps(spark, rows):
    return spark.createDataFrame([(k, at(h), "r", "d", "t", step, upto) for k, (h, step, upto) in enumerate(rows)], STEPS)


def test_alerts_follow_the_oldest_waiting_change(spark):
    made = log(spark, [(1, 0, "I", 1), (2, 1, "U", 1), (3, 9.5, "U", 1), (4, 9.9, "U", 1)])
    row, = rep.replication_lag(made, steps(spark, [(2, "ship", 3), (3, "apply", 1), (1, "ship", 2)]), at(10)).collect()
    assert (row.shipped_seq, row.applied_seq, row.to_ship, row.to_apply) == (3, 1, 1, 2)
    assert (row.ship_lag_min, row.apply_lag_min, row.backup_alert, row.restore_alert) == (6.0, 540.0, False, True)
    row, = rep.replication_lag(made, steps(spark, []), at(10)).collect()
    assert (row.shipped_seq, row.to_ship, row.to_apply, row.backup_alert) == (None, 4, 0, True)


def test_only_the_last_pending_change_of_a_row_is_kept(spark):
    made = log(spark, [(1, 0, "I", 1), (2, 1, "I", 2), (3, 2, "D", 2), (4, 3, "U", 1), (5, 4, "U", 1)])
    got = rep.pending_changes(made, steps(spark, [(9, "ship", 4), (9, "apply", 1)])).collect()
    assert {(r.key, r.seq, r.op, r.row) for r in got} == {(1, 4, "U", "{4}"), (2, 3, "D", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_replica_that_caught_up_has_nothing_pending(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    assert changes.replica_catch_up(spark, root, out=str(tmp_path / "a")).count() > 0
    added = spark.read.parquet(f"{tmp_path}/a/replica_log_added")
    stored = spark.read.parquet(f"{root}/replica_log.parquet")
    stored.unionByName(added).write.parquet(f"{tmp_path}/b/replica_log.parquet")
    spark.read.parquet(f"{root}/change_log.parquet").write.parquet(f"{tmp_path}/b/change_log.parquet")
    assert changes.replica_catch_up(spark, f"{tmp_path}/b").count() == 0
    assert added.select("id").distinct().count() == added.count() and added.join(stored, "id").count() == 0


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_loss_counts_what_no_step_had_reached(spark, monkeypatch, chunk):
    monkeypatch.setattr(rep, "SEQ_CHUNK", chunk)
    made = [(1, 0, "I", 1), (2, 0.5, "U", 1), (3, 1.2, "U", 1), (7, 1.1, "U", 2), (8, 4, "U", 2), (9, 9, "U", 2)]
    done = [(1.5, "apply", 2), (3, "apply", 7), (2.5, "ship", 9), (5, "apply", 5), (6.5, "apply", 8)]
    want = {}
    for h in range(8):
        reached = max((upto for t, step, upto in done if step == "apply" and t <= h), default=0)
        if lost := [t for s, t, *_ in made if t <= h and s > reached]:
            want[at(h)] = (len(lost), at(min(lost)))
    got = rep.failover_loss(log(spark, made), steps(spark, done), at(7.5)).collect()
    assert {r.moment: (r.lost_changes, r.oldest_lost) for r in got} == want


def test_expired_days_leave_storage(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/change_log.parquet")
    before = stored.count()
    kept = changes.expire_changes(spark, sf001, as_of=dt.datetime(2026, 6, 10, 12), keep=3)
    assert {r.seq for r in kept.collect()} == {r.seq for r in stored.where(stored.ts > dt.datetime(2026, 6, 6, 12)).collect()}
    days = {f.split("day=")[1][:10] for f in kept.inputFiles()}
    assert min(days) >= "2026-06-06" and stored.count() == before
