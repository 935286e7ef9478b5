"""Streaming jobs reach the batch answer, across batches, repeats, late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from opsdeck.operators import changes as change_ops
from opsdeck.operators import run_stats as run_ops
from opsdeck.plans import changes, commands, ingest, runs, streams
from opsdeck.sources.schemas import SCHEMAS
from opsdeck.streaming import jobs, results
from opsdeck.streaming.sources import table_glob

from .duck import compare, same_rows

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _arrow_schema(name):
    import pyspark.sql.types as T
    conv = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
            T.BooleanType: pa.bool_(), T.DoubleType: pa.float64(), T.TimestampNTZType: pa.timestamp("us"),
            T.DateType: pa.date32()}
    fields = []
    for f in SCHEMAS[name].fields:
        t = conv.get(type(f.dataType))
        if t is None:
            t = pa.decimal128(f.dataType.precision, f.dataType.scale)
        fields.append(pa.field(f.name, t))
    return pa.schema(fields)


def land(folder, name, rows, part):
    """Drop one file of ``rows`` (dicts) into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=_arrow_schema(name))
    pq.write_table(table, os.path.join(folder, f"part-{part:04d}.parquet"))


def node_events():
    """Made-up calls on two server nodes: successes, node faults, logic failures, repeats, late rows."""
    rows, seq = [], 0
    kinds = ["ok", "node", "ok", "logic", "node", "node", "ok", "node", "node", "node", "node", "node"]
    for job in (1, 2):
        for i in range(60):
            seq += 1
            kind = kinds[i % len(kinds)]
            rows.append({
                "job_id": job, "seq": seq, "ts": T0 + dt.timedelta(seconds=3 * seq),
                "db": [None, "hotel_booking", "erp_system"][i % 3], "crud_type": "CRUD"[i % 4],
                "op": f"op_{i % 5}", "success": kind == "ok",
                "error": {"ok": None, "node": "  Login timeout expired (258)\n", "logic": "duplicate key value"}[kind],
                "thread": i % 4, "app": "loadgen-a" if i % 2 else "other", "user": f"u{i % 3}",
                "node": ["sql1", "sql2"][i % 2], "rows_affected": -1 if kind == "ok" else None})
    return rows


@pytest.fixture()
def landing(tmp_path):
    rows = node_events()
    folder = str(tmp_path / "in")
    # First delivery: most calls, some out of order.
    first = rows[:70] + rows[90:100]
    land(folder, "op_events", first[:40], 0)
    land(folder, "op_events", first[40:], 1)
    later = rows[70:90] + rows[100:] + rows[5:15]  # late rows, and repeats of rows already delivered
    return folder, rows, later


def node_fault(err):
    """The client's loose marker rule: codes anywhere in the text, words in any case."""
    err = err or ""
    return (any(c in err for c in ["28000", "08001", "08004", "08007", "4060", "927", "08S01", "10054", "258"])
            or any(w in err.lower() for w in ["restore", "broken", "timeout", "readonly"]))


def _spark_rows(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows), SCHEMAS["op_events"]) if rows else None


def _restart_twice(spark, start, read, folder, later, target, **kw):
    """Drain, land more files, restart on the same state folder and drain again."""
    q = start(spark, folder, target, max_files=1, **kw)
    q.awaitTermination()
    assert q.exception() is None
    land(folder, "op_events", later[:15], 2)
    land(folder, "op_events", later[15:], 3)
    q = start(spark, folder, target, max_files=1, **kw)
    q.awaitTermination()
    assert q.exception() is None
    return read(spark, target)


def test_op_stats_restart_and_repeats(spark, landing, tmp_path):
    folder, rows, later = landing
    got = _restart_twice(spark, jobs.start_op_stats, jobs.read_op_stats, folder, later, str(tmp_path / "st"))
    want = run_ops.op_stats(_spark_rows(spark, rows + later))
    ok, msg = same_rows(got.collect(), [tuple(r) for r in want.collect()], got.columns)
    assert ok, msg


def test_recent_events_restart(spark, landing, tmp_path):
    folder, rows, later = landing
    got = _restart_twice(spark, lambda s, f, t, **k: jobs.start_recent_events(s, f, t, n=7, **k),
                         lambda s, t: jobs.read_recent_events(s, t, 7), folder, later, str(tmp_path / "st"))
    want = run_ops.log_tail(_spark_rows(spark, rows), 7)
    ok, msg = same_rows(got.collect(), [tuple(r) for r in want.select(*got.columns).collect()], got.columns)
    assert ok, msg


def test_node_health_matches_brute_force(spark, landing, tmp_path):
    folder, rows, later = landing
    got = _restart_twice(spark, jobs.start_node_health, jobs.read_node_health, folder, later, str(tmp_path / "st"))
    # Brute force: walk every call in seq order and keep the last mark per pair.
    last = {}
    for r in sorted({r["seq"]: r for r in rows}.values(), key=lambda r: r["seq"]):
        mark = "ok" if r["success"] else ("fail" if node_fault(r["error"]) else None)
        if mark:
            last[(r["node"], r["db"])] = (mark, r["seq"], r["ts"])
    want = [(n, d, m, s, t, t + dt.timedelta(seconds=15) if m == "fail" else None) for (n, d), (m, s, t) in last.items()]
    ok, msg = same_rows(got.collect(), want, got.columns)
    assert ok, msg


def test_failure_alerts_count_late_faults(spark, landing, tmp_path):
    folder, rows, later = landing
    got = _restart_twice(spark, lambda s, f, t, **k: jobs.start_failure_alerts(s, f, t, threshold=3, **k),
                         lambda s, t: jobs.read_failure_alerts(s, t, 3), folder, later, str(tmp_path / "st"))
    counts = {}
    for r in {r["seq"]: r for r in rows}.values():
        if not r["success"] and node_fault(r["error"]):
            k = (r["db"], r["ts"].replace(second=0))
            counts[k] = counts.get(k, 0) + 1
    want = [(d, m, n) for (d, m), n in counts.items() if n >= 3]
    assert want, "the made-up calls should raise some alerts"
    ok, msg = same_rows(got.collect(), want, got.columns)
    assert ok, msg
    alerts = spark.read.parquet(str(tmp_path / "st" / "alerts"))
    assert alerts.count() == alerts.dropDuplicates(["db", "minute"]).count()


def test_stream_ingest_restart_no_duplicates(spark, landing, tmp_path):
    folder, rows, later = landing
    target = str(tmp_path / "st")
    got = _restart_twice(spark, jobs.start_ingest_op_events, ingest.read_clean, folder, later, target)
    assert got.count() == len({r["seq"] for r in rows})
    assert got.select("seq").distinct().count() == got.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streams_equal_batch_jobs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    pairs = [
        (streams.stream_op_stats, runs.op_stats),
        (streams.stream_recent_events, runs.log_tail),
        (streams.stream_command_status, commands.command_status),
        (streams.stream_replicate, changes.apply_changes),
        (streams.stream_ingest_op_events, ingest.ingest_op_events),
    ]
    for stream_fn, batch_fn in pairs:
        got, want = stream_fn(spark, root), batch_fn(spark, root)
        assert got.columns == want.columns
        ok, msg = same_rows(got.collect(), [tuple(r) for r in want.collect()], got.columns)
        assert ok, f"{stream_fn.__name__}: {msg}"


def test_archive_keeps_each_change_once(spark, odd_dir):
    got = streams.stream_archive_changes(spark, odd_dir)
    ok, msg = compare(got, odd_dir, jobs.ARCHIVE_SQL)
    assert ok, msg


def test_replicate_ignores_late_older_changes(spark, tmp_path):
    orders = spark.createDataFrame(
        [(1, "pending", "10.00"), (2, "pending", "20.00"), (3, "pending", "30.00")],
        "order_id long, status string, total_amount string").selectExpr(
        "order_id", "status", "cast(total_amount as decimal(12,2)) as total_amount")
    target, folder = str(tmp_path / "st"), str(tmp_path / "in")

    def change(seq, op, key, status=None, total=None):
        row = None if op == "D" else f'{{"status": "{status}", "total_amount": {total}}}'
        return {"seq": seq, "ts": T0 + dt.timedelta(seconds=seq), "db": "e_commerce", "table_name": "shop_orders",
                "op": op, "key": key, "row": row}
    jobs.load_snapshot(orders, target)
    land(folder, "change_log", [change(5, "U", 1, "shipped", 11), change(6, "D", 2), change(7, "I", 4, "new", 4)], 0)
    q = jobs.start_replicate(spark, folder, target)
    q.awaitTermination()
    # Late and repeated: an older update of the deleted key 2 and of key 1, a repeat of seq 6.
    land(folder, "change_log", [change(3, "U", 2, "paid", 21), change(4, "U", 1, "paid", 12), change(6, "D", 2)], 1)
    q = jobs.start_replicate(spark, folder, target)
    q.awaitTermination()
    got = {r.order_id: (r.status, float(r.total_amount)) for r in jobs.read_replica(spark, target).collect()}
    assert got == {1: ("shipped", 11.0), 3: ("pending", 30.0), 4: ("new", 4.0)}


def test_glob_reads_single_file_tables(spark, sf001):
    df = spark.read.parquet(table_glob(sf001, "op_events"))
    assert df.count() == spark.read.parquet(os.path.join(sf001, "op_events.parquet")).count()


def test_op_stats_with_dedup_watermark(spark, landing, tmp_path):
    folder, rows, later = landing
    # A watermark far wider than the made-up data's time span must give the exact answer.
    got = _restart_twice(spark, lambda s, f, t, **k: jobs.start_op_stats(s, f, t, dedup_within="30 days", **k),
                         jobs.read_op_stats, folder, later, str(tmp_path / "st"))
    want = run_ops.op_stats(_spark_rows(spark, rows + later))
    ok, msg = same_rows(got.collect(), [tuple(r) for r in want.collect()], got.columns)
    assert ok, msg


def test_replayed_and_folded_batches_count_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "FOLD_EVERY", 3)
    path, schema, merge = str(tmp_path / "r"), "k long, v string, seq long", results.latest(["k"], "seq")
    results.write_snapshot(spark.createDataFrame([(1, "stored", None), (9, "stored", None)], schema), path)
    want = {1: "stored", 9: "stored"}
    for number in range(8):
        rows = [(k, f"v{number}", number * 10 + k) for k in range(number % 3, 6)] + [(0, "late", -5)]
        want.update({k: v for k, v, seq in rows if seq >= 0} | ({0: "late"} if number == 1 and 0 not in want else {}))
        for _ in range(2 if number in (2, 4) else 1):  # run again after a failure
            results.write_batch(spark.createDataFrame(rows, schema), number, path, schema, merge)
        got = {r.k: r.v for r in results.read_results(spark, path, schema, merge).collect()}
        assert got == want, number
    results.write_snapshot(spark.createDataFrame([(7, "too late", None)], schema), path)
    assert {r.k: r.v for r in results.read_results(spark, path, schema, merge).collect()} == want
    assert sorted(p.name for p in (tmp_path / "r" / "folded").iterdir()) == ["upto=2", "upto=5"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_tables_at_every_replica(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    ok, msg = compare(streams.stream_replicate_published(spark, root), root, jobs.PUBLISHED_ROWS_SQL)
    assert ok, msg


def test_a_restart_continues_every_replica(spark, tmp_path):
    subscriptions = spark.createDataFrame([("a", "shop", None), ("a", None, "t"), ("b", "shop", "t")], "replica string, db string, table_name string")
    target, folder = str(tmp_path / "st"), str(tmp_path / "in")
    change = lambda seq, op, key, db="shop": {"seq": seq, "ts": T0, "db": db, "table_name": "t", "op": op, "key": key, "row": None if op == "D" else str(seq)}
    jobs.load_published_snapshot({"t": spark.createDataFrame([(1,), (2,)], "id long")}, "shop", subscriptions, target)
    for part, rows in enumerate([[change(5, "U", 1), change(6, "D", 2), change(7, "I", 3, "else")], [change(4, "U", 2), change(3, "U", 1), change(6, "D", 2)]]):
        land(folder, "change_log", rows, part)
        jobs.start_replicate_published(spark, folder, target, subscriptions).awaitTermination()
    got = {(r.replica, r.db, r.key, r.seq, r.row) for r in jobs.read_published(spark, target).collect()}
    assert got == {("a", "shop", 1, 5, "5"), ("b", "shop", 1, 5, "5"), ("a", "else", 3, 7, "7")}
