"""Run analytics over the call log (``op_events``).

A call is identified by ``seq``; stored repeats are exact copies, so every
job first collapses them with a hash de-duplication on ``seq`` (one shuffle on
a nearly unique key, so no skew, with a bounded number of calls in each task).
Counters then aggregate with partial and final hash aggregates; the small
grouped results are ranked with windows that Spark limits per group before
the shuffle (``WindowGroupLimit``), so a run holding a third of all calls
never sends its whole history to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import error_class, rate_pct


TASK_CALLS = 1_000_000


def _dealt(calls: DataFrame, n: int, *keys: str) -> DataFrame:
    """``n`` calls dealt to tasks by key, about TASK_CALLS to a task at most, however long the log is."""
    if n <= TASK_CALLS:
        return calls.repartition(*keys)
    return calls.repartition(max(-(-n // TASK_CALLS), calls.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_calls(events: DataFrame, *cols: str, together: tuple[str, ...] = (), n: int | None = None) -> DataFrame:
    """One row per call: ``seq`` and ``cols`` (all columns when none are named).

    Rows equal in ``seq`` are exact copies, so a hash ``distinct`` over just
    the needed columns removes them, and the scan reads only those columns.
    Repeats are rare, so calls are dealt by ``seq`` first: a table of all calls
    of a scan task would take much memory and remove next to nothing.

    A job that next needs the calls of a group in order of ``seq`` names the group's columns in ``together``.  Calls
    are then dealt by these and sorted for the job, and copies stand side by side, so neither a second shuffle nor a
    table of calls is needed.  ``n`` is the number of events, where it is known.
    """
    calls = events.select("seq", *cols) if cols else events
    n = calls.count() if n is None else n
    if not together:
        return _dealt(calls, n, "seq").distinct()
    rest = ["seq", *(c for c in calls.columns if c not in ("seq", *together))]
    in_order = Window.partitionBy(*together).orderBy(*rest)
    copy = F.row_number().over(in_order) > 1
    for c in rest:
        copy = copy & F.col(c).eqNullSafe(F.lag(c).over(in_order))
    return _dealt(calls, n, *together).withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def failed_calls(events: DataFrame, *cols: str) -> DataFrame:
    return distinct_calls(events.where(~F.col("success")), *cols)


def classify_errors(events: DataFrame) -> DataFrame:
    """Each call with ``error_class``: 'node', 'logic', or NULL for a success."""
    return (distinct_calls(events, "job_id", "db", "op", "success", "error")
            .select("seq", "job_id", "db", "op", "success", "error",
                    error_class("success", "error").alias("error_class")))


ERROR_CLASS_SQL = """
SELECT DISTINCT seq, job_id, db, op, success, error,
  CASE WHEN success THEN NULL
       WHEN regexp_matches(COALESCE(error, ''), '28000|08001|08004|08007|4060|927|08S01|10054|258')
         OR regexp_matches(lower(COALESCE(error, '')), 'restore|broken|timeout|readonly')
       THEN 'node' ELSE 'logic' END AS error_class
FROM op_events
"""


def _counters(df: DataFrame, *keys: str) -> DataFrame:
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("success")).alias("succeeded"))
              .withColumn("failed", F.col("attempted") - F.col("succeeded")))


def op_stats(events: DataFrame) -> DataFrame:
    """attempted / succeeded / failed / rate per (job_id, db, crud_type)."""
    c = _counters(distinct_calls(events, "job_id", "db", "crud_type", "success"), "job_id", "db", "crud_type")
    return c.select("job_id", "db", "crud_type", "attempted", "succeeded", "failed",
                    rate_pct("succeeded", "attempted").alias("rate"))


OP_STATS_SQL = """
WITH calls AS (SELECT DISTINCT * FROM op_events)
SELECT job_id, db, crud_type, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE success) AS succeeded,
       COUNT(*) FILTER (WHERE NOT success) AS failed,
       FLOOR((2000 * COUNT(*) FILTER (WHERE success) + COUNT(*)) / (2 * COUNT(*))) / 10.0 AS rate
FROM calls GROUP BY job_id, db, crud_type
"""


def op_stats_rollup(events: DataFrame) -> DataFrame:
    """op_stats plus per-database subtotals and a per-run total (``ROLLUP`` with ``grouping_id``)."""
    calls = distinct_calls(events, "job_id", "db", "crud_type", "success")
    r = (calls.rollup("job_id", "db", "crud_type")
              .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("attempted"),
                   F.count_if(F.col("success")).alias("succeeded"))
              .where(F.col("_g") < 7))
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "db").otherwise("job")
    return r.select("job_id", level.alias("level"), "db", "crud_type", "attempted", "succeeded",
                    (F.col("attempted") - F.col("succeeded")).alias("failed"),
                    rate_pct("succeeded", "attempted").alias("rate"))


OP_STATS_ROLLUP_SQL = """
WITH calls AS (SELECT DISTINCT * FROM op_events)
SELECT job_id, CASE GROUPING(db, crud_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'db' ELSE 'job' END AS level,
       db, crud_type, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE success) AS succeeded,
       COUNT(*) FILTER (WHERE NOT success) AS failed,
       FLOOR((2000 * COUNT(*) FILTER (WHERE success) + COUNT(*)) / (2 * COUNT(*))) / 10.0 AS rate
FROM calls GROUP BY GROUPING SETS ((job_id, db, crud_type), (job_id, db), (job_id))
"""

def run_summary(jobs: DataFrame, events: DataFrame) -> DataFrame:
    """One line per run: totals, rate, elapsed and throughput (attempted / elapsed, 0 if elapsed is 0 or NULL)."""
    c = _counters(distinct_calls(events.join(jobs.select("job_id"), "job_id", "left_semi"), "job_id", "success"),
                  "job_id")
    return _summary(jobs, c)


def summary_from_counters(jobs: DataFrame, counters: DataFrame) -> DataFrame:
    """``run_summary`` from already computed ``op_stats`` rows: per-run sums, no second pass over the log."""
    c = counters.groupBy("job_id").agg(F.sum("attempted").alias("attempted"), F.sum("succeeded").alias("succeeded"))
    return _summary(jobs, c)


def _summary(jobs: DataFrame, c: DataFrame) -> DataFrame:
    j = jobs.select("job_id", "env", "elapsed")
    att = F.coalesce("attempted", F.lit(0)).cast("long")
    ok = F.coalesce("succeeded", F.lit(0)).cast("long")
    thr = F.when(F.coalesce(F.col("elapsed"), F.lit(0.0)) == 0.0, F.lit(0.0)) \
           .otherwise(F.round(att / F.col("elapsed"), 1))
    return (j.join(c, "job_id", "left")
             .select("job_id", "env", att.alias("attempted"), ok.alias("succeeded"),
                     (att - ok).alias("failed"), rate_pct(ok, att).alias("rate"), "elapsed",
                     thr.alias("throughput")))


RUN_SUMMARY_SQL = """
WITH calls AS (SELECT DISTINCT job_id, seq, success FROM op_events),
agg AS (SELECT job_id, COUNT(*) AS a, COUNT(*) FILTER (WHERE success) AS s FROM calls GROUP BY job_id)
SELECT j.job_id, j.env, COALESCE(a, 0) AS attempted, COALESCE(s, 0) AS succeeded,
       COALESCE(a, 0) - COALESCE(s, 0) AS failed,
       CASE WHEN COALESCE(a, 0) > 0 THEN FLOOR((2000 * s + a) / (2 * a)) / 10.0 END AS rate,
       j.elapsed,
       CASE WHEN COALESCE(j.elapsed, 0) = 0 THEN 0.0 ELSE ROUND(COALESCE(a, 0) / j.elapsed, 1) END AS throughput
FROM load_jobs j LEFT JOIN agg USING (job_id)
"""


def failures_by_db(events: DataFrame) -> DataFrame:
    return (failed_calls(events, "job_id", "db").select("job_id", F.coalesce("db", F.lit("?")).alias("db"))
            .groupBy("job_id", "db").agg(F.count(F.lit(1)).alias("n")))


FAILURES_BY_DB_SQL = """
SELECT job_id, COALESCE(db, '?') AS db, COUNT(*) AS n
FROM (SELECT DISTINCT job_id, seq, db FROM op_events WHERE NOT success) GROUP BY 1, 2
"""


def _ranked(df: DataFrame, label: str, k: int, out: str) -> DataFrame:
    """Top ``k`` labels per job by count, ties to the label seen first."""
    agg = df.groupBy("job_id", label).agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("_first"))
    w = Window.partitionBy("job_id").orderBy(F.desc("n"), F.asc("_first"), F.asc(label))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("job_id", F.col("rank").cast("int").alias("rank"), F.col(label).alias(out), "n"))


def failures_by_op(events: DataFrame, k: int = 15) -> DataFrame:
    return _ranked(failed_calls(events, "job_id", "op"), "op", k, "op")


FAILURES_BY_OP_SQL = """
WITH f AS (SELECT DISTINCT job_id, seq, op FROM op_events WHERE NOT success),
g AS (SELECT job_id, op, COUNT(*) AS n, MIN(seq) AS first_seq FROM f GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY n DESC, first_seq, op) AS rank FROM g)
SELECT job_id, CAST(rank AS INT) AS rank, op, n FROM r WHERE rank <= 15
"""


def top_errors(events: DataFrame, k: int = 10) -> DataFrame:
    f = failed_calls(events, "job_id", "error").select("job_id", "seq", F.coalesce("error", F.lit("Unknown")).alias("error"))
    return _ranked(f, "error", k, "error")


TOP_ERRORS_SQL = """
WITH f AS (SELECT DISTINCT job_id, seq, COALESCE(error, 'Unknown') AS error FROM op_events WHERE NOT success),
g AS (SELECT job_id, error, COUNT(*) AS n, MIN(seq) AS first_seq FROM f GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY n DESC, first_seq, error) AS rank FROM g)
SELECT job_id, CAST(rank AS INT) AS rank, error, n FROM r WHERE rank <= 10
"""


def outermost(rows: DataFrame, group: str, order: str, n: int, newest: bool = True) -> DataFrame:
    """Per group, the rows with the ``n`` largest (or smallest) values of ``order``, copies included.

    Sorting every task's rows would take memory for all of them.  So the values are first dealt to 2n bins by hash:
    the n-th largest of the bins' own largest values is a bound that the n largest values of all reach, and few others.
    Only rows within the bound, one for each group, are ranked.
    """
    places = max(n, 1)
    bins = rows.groupBy(group, F.pmod(F.xxhash64(order), F.lit(2 * places)).alias("_bin")).agg((F.max if newest else F.min)(order).alias("_best"))
    bounds = bins.groupBy(F.col(group).alias("_group")).agg(
        F.try_element_at(F.sort_array(F.collect_list("_best"), asc=not newest), F.lit(places)).alias("_bound"))
    beyond = F.col(order) < F.col("_bound") if newest else F.col(order) > F.col("_bound")
    near = rows.join(F.broadcast(bounds), F.col(group).eqNullSafe(F.col("_group"))).where(~F.coalesce(beyond, F.lit(False)))
    place = F.dense_rank().over(Window.partitionBy(group).orderBy(F.desc(order) if newest else F.asc(order)))
    return near.withColumn("_place", place).where(F.col("_place") <= n).select(*rows.columns)


def _tail(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` calls with the largest seq per run, numbered 1.. from the oldest kept."""
    pos = F.row_number().over(Window.partitionBy("job_id").orderBy("seq"))
    return outermost(df, "job_id", "seq", n).distinct().withColumn("pos", pos.cast("int"))


def recent_failures(events: DataFrame, k: int = 20) -> DataFrame:
    f = events.where("not success").select("job_id", "seq", "ts", "db", "op", "error")
    return (_tail(f, k)
            .select("job_id", "pos", "seq", F.date_format("ts", "HH:mm:ss").alias("time"), "db",
                    F.substring("op", 1, 29).alias("op"),
                    F.substring(F.coalesce("error", F.lit("")), 1, 44).alias("error")))


RECENT_FAILURES_SQL = """
WITH f AS (SELECT DISTINCT job_id, seq, ts, db, op, error FROM op_events WHERE NOT success),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq DESC) AS r FROM f)
SELECT job_id, CAST(ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq) AS INT) AS pos, seq,
       strftime(ts, '%H:%M:%S') AS time, db, substr(op, 1, 29) AS op, substr(COALESCE(error, ''), 1, 44) AS error
FROM r WHERE r <= 20
"""


def first_failures(events: DataFrame, cap: int = 500) -> DataFrame:
    failures = events.where("not success").select("job_id", "seq", "ts", "db", "op", "error")
    return outermost(failures, "job_id", "seq", cap, newest=False).distinct()


FIRST_FAILURES_SQL = """
SELECT job_id, seq, ts, db, op, error FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq) AS r
  FROM (SELECT DISTINCT job_id, seq, ts, db, op, error FROM op_events WHERE NOT success)) WHERE r <= 500
"""


def log_tail(events: DataFrame, n: int = 50) -> DataFrame:
    columns = ["seq", "ts", "db", "op", "success", "thread", "app", "user"]
    return _tail(events.select("job_id", *columns), n).select("job_id", "pos", *columns)


LOG_TAIL_SQL = """
WITH c AS (SELECT DISTINCT job_id, seq, ts, db, op, success, thread, app, "user" FROM op_events),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq DESC) AS r FROM c)
SELECT job_id, CAST(ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY seq) AS INT) AS pos, seq, ts, db, op,
       success, thread, app, "user" FROM r WHERE r <= 50
"""


def worker_stats(events: DataFrame) -> DataFrame:
    """Per run and worker thread: calls, failures, first and last call, and the share of the run's calls.

    A stalled worker shows as an early ``last_ts`` and a small share; an
    unbalanced pool as shares far from 100 / threads.  Calls aggregate per
    (run, thread) with partial aggregation; the run total is a window over
    those few rows per run.
    """
    c = distinct_calls(events, "job_id", "thread", "ts", "success")
    g = (c.groupBy("job_id", "thread")
          .agg(F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("success")).alias("failed"),
               F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    run_calls = F.sum("calls").over(Window.partitionBy("job_id"))
    return g.select("job_id", "thread", "calls", "failed", "first_ts", "last_ts",
                    rate_pct(F.col("calls"), run_calls).alias("share"))


WORKER_STATS_SQL = """
WITH c AS (SELECT DISTINCT job_id, seq, thread, ts, success FROM op_events),
g AS (SELECT job_id, thread, COUNT(*) AS calls, COUNT(*) FILTER (WHERE NOT success) AS failed,
             MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM c GROUP BY job_id, thread)
SELECT job_id, thread, calls, failed, first_ts, last_ts,
       FLOOR((2000 * calls + SUM(calls) OVER (PARTITION BY job_id))
             / (2 * SUM(calls) OVER (PARTITION BY job_id))) / 10.0 AS share
FROM g
"""

def user_stats(events: DataFrame) -> DataFrame:
    """Per run and login: successes, rows touched by successes (NULL or -1 add 0), failures; plus a run total."""
    c = distinct_calls(events, "job_id", "user", "success", "rows_affected")
    touched = F.when(F.col("success") & (F.col("rows_affected") > 0), F.col("rows_affected")).otherwise(F.lit(0))
    r = (c.rollup("job_id", "user")
          .agg(F.grouping_id().alias("_g"), F.count_if(F.col("success")).alias("ops"),
               F.sum(touched).cast("long").alias("rows"), F.count_if(~F.col("success")).alias("errors"))
          .where(F.col("_g") < 3))
    return r.select("job_id", "user", (F.col("_g") == 1).alias("is_total"), "ops", "rows", "errors")


USER_STATS_SQL = """
WITH c AS (SELECT DISTINCT job_id, seq, "user", success, rows_affected FROM op_events)
SELECT job_id, "user", false AS is_total, COUNT(*) FILTER (WHERE success) AS ops,
       SUM(CASE WHEN success AND rows_affected > 0 THEN rows_affected ELSE 0 END) AS rows,
       COUNT(*) FILTER (WHERE NOT success) AS errors FROM c GROUP BY job_id, "user"
UNION ALL
SELECT job_id, NULL, true, COUNT(*) FILTER (WHERE success),
       SUM(CASE WHEN success AND rows_affected > 0 THEN rows_affected ELSE 0 END),
       COUNT(*) FILTER (WHERE NOT success) FROM c GROUP BY job_id
"""


def activity_by_app(events: DataFrame, prefix: str = "loadgen") -> DataFrame:
    c = distinct_calls(events.where(F.startswith(F.col("app"), F.lit(prefix))), "job_id", "app", "success", "thread")
    return (c.select("job_id", "app", F.when(F.col("success"), "ok").otherwise("failed").alias("state"), "thread")
             .groupBy("job_id", "app", "state")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("thread").alias("workers")))


ACTIVITY_BY_APP_SQL = """
SELECT job_id, app, CASE WHEN success THEN 'ok' ELSE 'failed' END AS state, COUNT(*) AS n,
       COUNT(DISTINCT thread) AS workers
FROM (SELECT DISTINCT job_id, seq, app, success, thread FROM op_events WHERE starts_with(app, 'loadgen'))
GROUP BY 1, 2, 3
"""


def op_rate_timeline(events: DataFrame) -> DataFrame:
    """Calls and failures per run and event-time minute."""
    c = distinct_calls(events, "job_id", "ts", "success").select("job_id", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute"), "success")
    return (c.groupBy("job_id", "minute")
             .agg(F.count(F.lit(1)).alias("attempted"), F.count_if(~F.col("success")).alias("failed"))
             .select("job_id", "minute", "attempted", (F.col("attempted") - F.col("failed")).alias("succeeded"), "failed"))


OP_RATE_TIMELINE_SQL = """
SELECT job_id, date_trunc('minute', ts) AS minute, COUNT(*) AS attempted,
       COUNT(*) FILTER (WHERE success) AS succeeded, COUNT(*) FILTER (WHERE NOT success) AS failed
FROM (SELECT DISTINCT job_id, seq, ts, success FROM op_events) GROUP BY 1, 2
"""


def approx_top_errors(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Error texts holding at least ``share`` of all failures, fleet-wide.

    Counts per text come from one partial/final hash aggregate; the number
    of failures is a single scalar, so the threshold is a plain filter.
    """
    f = failed_calls(events, "error").select(F.coalesce("error", F.lit("Unknown")).alias("error"))
    counts = f.groupBy("error").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total))


def node_availability(events: DataFrame, cooldown_s: int = 15, bucket_size: int = 1 << 20) -> DataFrame:
    """Per call on a node: was its (node, db) pair cooling down after a node fault?

    The latest mark before each call is a running ``last`` within (pair, seq bucket), so a whole pair is never in one
    task.  Each bucket starts with the last mark of the buckets before it, as a row that goes through the same shuffle
    as the calls.  The last marks are one row per bucket, combined in every scan task.
    """
    on_node = events.where(F.col("node").isNotNull())
    healthy = F.when(F.col("success"), True).when(error_class("success", "error") == "node", False)
    own_bucket = F.floor(F.col("seq") / F.lit(bucket_size)).cast("long")
    # the error's text only tells copies apart from now on, so its hash takes less room in the shuffle and the sort
    calls = on_node.select("seq", "ts", "node", "db", F.xxhash64("error").alias("_error"), healthy.alias("_ok"), own_bucket.alias("_bkt"))
    bucket = ("node", "db", "_bkt")
    mark = F.when(F.col("_ok").isNotNull(), F.struct("seq", "ts", "_ok"))
    # calls without seq have a bucket of their own, before all others and in order of time
    place = F.when(F.col("_ok").isNotNull(), F.coalesce("seq", F.unix_micros(F.col("ts").cast("timestamp"))))
    last_marks = calls.groupBy(*bucket).agg(*[F.max_by(c, place).alias(c) for c in ("seq", "ts", "_ok")])
    earlier = Window.partitionBy("node", "db").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last_marks.select(*bucket, F.last(mark, ignorenulls=True).over(earlier).alias("_m")).where(F.col("_m").isNotNull())
               .select("_m.*", *bucket, F.lit(None).cast("long").alias("_error")))
    c = distinct_calls(calls.unionByName(carried), "ts", "_error", "_ok", *bucket, together=bucket, n=on_node.count())
    before = Window.partitionBy(*bucket).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_latest", F.last(mark, ignorenulls=True).over(before)).where(F.col("_bkt").eqNullSafe(own_bucket))
    latest = F.col("_latest")
    ts_us = F.unix_micros(F.col("ts").cast("timestamp"))
    mark_us = F.unix_micros(latest["ts"].cast("timestamp"))
    blocked = F.coalesce(~latest["_ok"] & (ts_us < mark_us + F.lit(cooldown_s * 1_000_000)), F.lit(False))
    return c.select("seq", "node", "db", blocked.alias("blocked"), latest["seq"].alias("mark_seq"))


NODE_AVAILABILITY_SQL = """
WITH c AS (SELECT DISTINCT seq, ts, node, db, success, error FROM op_events WHERE node IS NOT NULL),
m AS (
  SELECT *, CASE WHEN success THEN 'ok'
                 WHEN regexp_matches(COALESCE(error, ''), '28000|08001|08004|08007|4060|927|08S01|10054|258')
                   OR regexp_matches(lower(COALESCE(error, '')), 'restore|broken|timeout|readonly') THEN 'fail'
            END AS mark FROM c),
p AS (
  SELECT seq, node, db, ts,
         last_value(CASE WHEN mark IS NOT NULL THEN seq END IGNORE NULLS) OVER w AS mark_seq,
         last_value(mark IGNORE NULLS) OVER w AS last_mark,
         last_value(CASE WHEN mark IS NOT NULL THEN ts END IGNORE NULLS) OVER w AS mark_ts
  FROM m WINDOW w AS (PARTITION BY node, db ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT seq, node, db, COALESCE(last_mark = 'fail' AND ts - mark_ts < INTERVAL 15 SECOND, false) AS blocked, mark_seq
FROM p
"""
