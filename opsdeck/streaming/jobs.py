"""The streaming jobs.  Each ``start_*`` returns a running ``StreamingQuery``.

Progress and operator state live in the query's checkpoint folder, so a
stopped query restarts where it left off.  Outputs are written by
``foreachBatch`` functions that are safe to replay: a batch that is run again
after a failure merges or appends to the same result.

``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` to drain what is there and stop, or
``{"processingTime": "300 seconds"}`` to run on an interval).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import error_class, rate_pct
from ..operators.changes import ORDER_FIELDS, PUBLISHED_CHANGES_SQL, route, row_fields
from ..operators.commands import OUTPUT_WIDTH
from ..operators.ingest import split_events
from ..plans.ingest import store_events
from ..plans.storage import append_new
from ..sources.schemas import SCHEMAS
from . import results as st
from .sources import file_stream

DRAIN = {"availableNow": True}
TAIL_COLUMNS = ["job_id", "seq", "ts", "db", "op", "success", "thread", "app", "user"]
TAIL_SCHEMA = ("job_id bigint, seq bigint, ts timestamp_ntz, db string, op string, success boolean, thread int, "
               "app string, user string")


def _start(df: DataFrame, name: str, target: str, mode: str, batch_fn, trigger: dict | None) -> StreamingQuery:
    w = (df.writeStream.queryName(name + "_" + uuid.uuid4().hex[:8]).outputMode(mode)
           .option("checkpointLocation", f"{target}/_checkpoint").foreachBatch(batch_fn))
    return w.trigger(**(trigger or DRAIN)).start()


def _keep(target: str, schema: str, merge: st.Merge, partition_by: tuple[str, ...] = ()):
    """A batch function that stores each batch's rows under ``target``."""
    return lambda batch, number: st.write_batch(batch, number, f"{target}/results", schema, merge, partition_by)


# -- running run counters ----------------------------------------------------------------

OP_STATS_SCHEMA, OP_STATS = "job_id long, db string, crud_type string, attempted long, succeeded long", st.latest(["job_id", "db", "crud_type"])


def distinct_stream(events: DataFrame, dedup_within: str | None) -> DataFrame:
    """Each ``seq`` once.

    Without ``dedup_within`` every seen ``seq`` stays in the state store, so
    repeats of any lateness are caught.  With it (for example ``"2 hours"``)
    a repeat is caught when it arrives within that delay of the newest event
    time, and state older than the watermark is dropped, which bounds state
    on an endless stream.
    """
    if dedup_within is None:
        return events.dropDuplicates(["seq"])
    return (events.withColumn("_event_time", F.col("ts").cast("timestamp"))
                  .withWatermark("_event_time", dedup_within)
                  .dropDuplicatesWithinWatermark(["seq"]))


def start_op_stats(spark: SparkSession, source: str, target: str, trigger: dict | None = None, max_files: int | None = None,
                   dedup_within: str | None = None) -> StreamingQuery:
    """Counters per (job_id, db, crud_type); each call (``seq``) counted once across all batches.

    De-duplication keeps seen ``seq`` values in the state store (see
    :func:`distinct_stream`); the aggregate then emits only the groups a
    batch changed.
    """
    calls = distinct_stream(file_stream(spark, source, "op_events", max_files), dedup_within)
    counts = (calls.groupBy("job_id", "db", "crud_type")
                   .agg(F.count(F.lit(1)).alias("attempted"), F.count_if(F.col("success")).alias("succeeded")))
    return _start(counts, "op_stats", target, "update", _keep(target, OP_STATS_SCHEMA, OP_STATS), trigger)


def read_op_stats(spark: SparkSession, target: str) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", OP_STATS_SCHEMA, OP_STATS)
    return s.select("job_id", "db", "crud_type", "attempted", "succeeded",
                    (F.col("attempted") - F.col("succeeded")).alias("failed"),
                    rate_pct("succeeded", "attempted").alias("rate"))


# -- command status ------------------------------------------------------------------------

COMMAND_SCHEMA = "command_id long, ts timestamp_ntz, source string, command string, status string, output string"
COMMANDS = st.latest(["command_id"])


def start_command_status(spark: SparkSession, source: str, target: str, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Current state per command: first ``ts`` and the change with the largest ``seq``.

    ``min`` and ``max`` are idempotent, so repeats need no de-duplication and
    a late, older change never replaces a newer one.
    """
    ev = file_stream(spark, source, "command_events", max_files).withColumnRenamed("id", "command_id")
    state = ev.groupBy("command_id").agg(F.min("ts").alias("ts"),
                                         F.max(F.struct("seq", "source", "command", "status", "output")).alias("last"))
    flat = state.select("command_id", "ts", "last.source", "last.command", "last.status", "last.output")
    return _start(flat, "command_status", target, "update", _keep(target, COMMAND_SCHEMA, COMMANDS), trigger)


def read_command_status(spark: SparkSession, target: str) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", COMMAND_SCHEMA, COMMANDS)
    return s.withColumnRenamed("command_id", "id").withColumn("output", F.coalesce(F.substring("output", 1, OUTPUT_WIDTH), F.lit("")))


# -- node health ---------------------------------------------------------------------------

NODE_SCHEMA, NODES = "node string, db string, status string, mark_seq long, mark_ts timestamp_ntz", st.latest(["node", "db"])


def start_node_health(spark: SparkSession, source: str, target: str, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Latest health mark per (node, db): success marks 'ok', a node fault marks 'fail'."""
    ev = file_stream(spark, source, "op_events", max_files).where(F.col("node").isNotNull())
    mark = F.when(F.col("success"), "ok").when(error_class("success", "error") == "node", "fail")
    marks = ev.select("node", "db", "seq", "ts", mark.alias("status")).where(F.col("status").isNotNull())
    latest = marks.groupBy("node", "db").agg(F.max(F.struct("seq", "ts", "status")).alias("m"))
    flat = latest.select("node", "db", F.col("m.status").alias("status"), F.col("m.seq").alias("mark_seq"),
                         F.col("m.ts").alias("mark_ts"))
    return _start(flat, "node_health", target, "update", _keep(target, NODE_SCHEMA, NODES), trigger)


def read_node_health(spark: SparkSession, target: str, cooldown_s: int = 15) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", NODE_SCHEMA, NODES)
    until = F.when(F.col("status") == "fail", F.col("mark_ts") + F.make_dt_interval(secs=F.lit(cooldown_s)))
    return s.withColumn("blocked_until", until.cast("timestamp_ntz"))


# -- failure alerts ------------------------------------------------------------------------

FAULT_SCHEMA, FAULTS = "db string, minute timestamp_ntz, node_faults long", st.latest(["db", "minute"])


def start_failure_alerts(spark: SparkSession, source: str, target: str, threshold: int = 5,
                         trigger: dict | None = None, max_files: int | None = None,
                         dedup_within: str | None = None) -> StreamingQuery:
    """Node faults per (db, minute); a group is alerted once, when it first reaches ``threshold``.

    No watermark: a fault of any lateness still counts in its own minute, so
    the per-minute counters stay in state.  Only node faults are kept, a small
    share of all calls.
    """
    ev = file_stream(spark, source, "op_events", max_files)
    faults = distinct_stream(ev.where(error_class("success", "error") == "node").select("seq", "db", "ts"),
                             dedup_within)
    per_min = (faults.groupBy("db", F.window("ts", "1 minute").alias("w"))
                     .agg(F.count(F.lit(1)).alias("node_faults"))
                     .select("db", F.col("w.start").cast("timestamp_ntz").alias("minute"), "node_faults"))

    def step(batch: DataFrame, number: int):
        _keep(target, FAULT_SCHEMA, FAULTS)(batch, number)
        counted = batch.sparkSession.read.schema(FAULT_SCHEMA).parquet(f"{target}/results/batches/batch={number}")
        new_alerts = counted.where(F.col("node_faults") >= threshold).withColumn("alerted_at", F.current_timestamp())
        append_new(new_alerts.withColumn("day", F.to_date("minute")), f"{target}/alerts", ["db", "minute"], ["day"])
    return _start(per_min, "failure_alerts", target, "update", step, trigger)


def read_failure_alerts(spark: SparkSession, target: str, threshold: int = 5) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", FAULT_SCHEMA, FAULTS)
    return s.where(F.col("node_faults") >= threshold)


# -- recent events -------------------------------------------------------------------------

def start_recent_events(spark: SparkSession, source: str, target: str, n: int = 50,
                        trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """The ``n`` calls with the largest ``seq`` per run.

    Each batch keeps its own ``n`` newest calls per run; readers take the newest of these.
    """
    ev = file_stream(spark, source, "op_events", max_files).select(*TAIL_COLUMNS)
    merge = st.newest_rows("job_id", "seq", n)
    keep = _keep(target, TAIL_SCHEMA, merge)
    return _start(ev, "recent_events", target, "append", lambda batch, number: keep(merge(batch), number), trigger)


def read_recent_events(spark: SparkSession, target: str, n: int = 50) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", TAIL_SCHEMA, st.newest_rows("job_id", "seq", n))
    pos = F.row_number().over(Window.partitionBy("job_id").orderBy("seq")).cast("int")
    return s.select("job_id", pos.alias("pos"), *TAIL_COLUMNS[1:])


# -- change-log archive --------------------------------------------------------------------

def start_archive_changes(spark: SparkSession, source: str, target: str, interval_s: int = 300,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Copy new change-log rows into zstd Parquet partitioned by db and day, each ``seq`` once."""
    ev = file_stream(spark, source, "change_log", max_files).withColumn("day", F.to_date("ts"))

    def step(batch: DataFrame, _):
        append_new(batch, f"{target}/archive", ["seq"], ["db", "day"])
    return _start(ev, "archive_changes", target, "append", step,
                  trigger or {"processingTime": f"{interval_s} seconds"})


ARCHIVE_COLUMNS = ["seq", "ts", "db", "table_name", "op", "key", "row", "day"]


ARCHIVE_SCHEMA = T.StructType([*SCHEMAS["change_log"].fields, T.StructField("day", T.DateType(), True)])


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{target}/archive").select(*ARCHIVE_COLUMNS)


# -- replicas ------------------------------------------------------------------------------

REPLICA_SCHEMA, REPLICA = "order_id long, status string, total_amount decimal(12,2), seq long, deleted boolean", st.latest(["order_id"], "seq")


def load_snapshot(orders: DataFrame, target: str) -> None:
    """Seed the order replica before its stream starts: snapshot rows carry no change ``seq``."""
    st.write_snapshot(orders.select("order_id", "status", "total_amount", F.lit(None).cast("long").alias("seq"), F.lit(False).alias("deleted")),
                      f"{target}/results")


def start_replicate(spark: SparkSession, source: str, target: str, table: str = "shop_orders",
                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Apply streamed changes of ``table`` to the replica: per key the change with the largest seq wins.

    A delete stays as a row of its own, so a late or repeated older change cannot bring the key back or undo a newer one.
    """
    ev = file_stream(spark, source, "change_log", max_files).where(F.col("table_name") == table)
    rows = ev.select(F.col("key").alias("order_id"), *row_fields("row", ORDER_FIELDS), "seq", (F.col("op") == "D").alias("deleted"))
    keep = _keep(target, REPLICA_SCHEMA, REPLICA)
    return _start(rows, "replicate", target, "append", lambda batch, number: keep(REPLICA(batch), number), trigger)


def read_replica(spark: SparkSession, target: str) -> DataFrame:
    s = st.read_results(spark, f"{target}/results", REPLICA_SCHEMA, REPLICA)
    return s.where(~F.col("deleted")).select("order_id", "status", "total_amount")


PUBLISHED_TABLE = ("replica", "db", "table_name")
PUBLISHED_SCHEMA = "replica string, db string, table_name string, key long, seq long, op string, row string"
PUBLISHED = st.latest([*PUBLISHED_TABLE, "key"], "seq")


def load_published_snapshot(tables: dict[str, DataFrame], db: str, subscriptions: DataFrame, target: str) -> None:
    """Seed every replica with the keys (first column) of the stored tables it subscribes to."""
    rows = None
    for name, table in tables.items():
        keys = table.select(F.lit(db).alias("db"), F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("long").alias("key"))
        rows = keys if rows is None else rows.unionByName(keys)
    empty = {c: F.lit(None).cast(kind) for c, kind in (("seq", "long"), ("op", "string"), ("row", "string"))}
    st.write_snapshot(route(rows, subscriptions).select(*PUBLISHED_TABLE, "key", *[v.alias(c) for c, v in empty.items()]), f"{target}/results", PUBLISHED_TABLE)


def start_replicate_published(spark: SparkSession, source: str, target: str, subscriptions: DataFrame,
                              trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Apply streamed changes to every replica that subscribes to their table, one folder per replica and table in each batch."""
    ev = file_stream(spark, source, "change_log", max_files).select("db", "table_name", "key", "seq", "op", "row")
    keep = _keep(target, PUBLISHED_SCHEMA, PUBLISHED, PUBLISHED_TABLE)
    return _start(ev, "replicate_published", target, "append", lambda batch, number: keep(PUBLISHED(route(batch, subscriptions)), number), trigger)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Rows present at each replica, with the change that made them (NULL for snapshot rows without one)."""
    s = st.read_results(spark, f"{target}/results", PUBLISHED_SCHEMA, PUBLISHED)
    return s.where("op is null or op != 'D'").select(*PUBLISHED_TABLE, "key", "seq", "row")


# -- event ingest --------------------------------------------------------------------------

def start_ingest_op_events(spark: SparkSession, source: str, target: str,
                           trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Validate each batch, quarantine invalid rows and append calls not stored yet."""
    ev = file_stream(spark, source, "op_events", max_files)

    def step(batch: DataFrame, _):
        valid, bad = split_events(batch)
        store_events(valid, bad, target)
    return _start(ev, "ingest_op_events", target, "append", step, trigger)


NODE_FAULT_SQL = """(NOT success AND (regexp_matches(COALESCE(error, ''), '28000|08001|08004|08007|4060|927|08S01|10054|258')
         OR regexp_matches(lower(COALESCE(error, '')), 'restore|broken|timeout|readonly')))"""

NODE_HEALTH_SQL = f"""
WITH c AS (SELECT DISTINCT seq, ts, node, db, success, error FROM op_events WHERE node IS NOT NULL),
m AS (SELECT *, CASE WHEN success THEN 'ok' WHEN {NODE_FAULT_SQL} THEN 'fail' END AS status FROM c),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY node, db ORDER BY seq DESC) AS r FROM m WHERE status IS NOT NULL)
SELECT node, db, status, seq AS mark_seq, ts AS mark_ts,
       CASE WHEN status = 'fail' THEN ts + INTERVAL 15 SECOND END AS blocked_until
FROM r WHERE r = 1
"""

FAILURE_ALERTS_SQL = f"""
SELECT db, date_trunc('minute', ts) AS minute, COUNT(*) AS node_faults
FROM (SELECT DISTINCT seq, db, ts FROM op_events WHERE {NODE_FAULT_SQL})
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

ARCHIVE_SQL = "SELECT DISTINCT *, CAST(ts AS DATE) AS day FROM change_log"

# Replica 2 starts with the keys of three stored tables; all other published rows come from the log.
PUBLISHED_ROWS_SQL = f"""
WITH p AS ({PUBLISHED_CHANGES_SQL}),
l AS (SELECT replica, db, table_name, key, max(seq) AS seq FROM p GROUP BY ALL),
c AS (SELECT DISTINCT seq, op, row FROM change_log),
s AS (SELECT 'shop_customers' AS table_name, customer_id AS key FROM shop_customers UNION ALL SELECT 'shop_products', product_id FROM shop_products
      UNION ALL SELECT 'shop_orders', order_id FROM shop_orders)
SELECT replica, db, table_name, key, seq, row FROM l JOIN c USING (seq) WHERE op <> 'D'
UNION ALL
SELECT 'replica2', 'e_commerce', table_name, key, NULL, NULL FROM s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.replica = 'replica2' AND l.db = 'e_commerce' AND l.table_name = s.table_name AND l.key = s.key)
"""
