"""Log shipping: how far each replica's tables are, what they miss, and what a failover would have lost.

A step of log shipping says that all changes of one table up to a position (``upto_seq``) have been shipped to a
replica or applied there.  Steps are cumulative, so late and repeated rows do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .changes import PUBLISHED_CHANGES_SQL

TABLE = ["replica", "db", "table_name"]
BACKUP_ALERT_MIN, RESTORE_ALERT_MIN = 60, 45
SEQ_CHUNK = 1 << 16
"""Changes are matched with steps within ranges of this many positions."""
HOUR_US = 3_600_000_000


def positions(replica_log: DataFrame) -> DataFrame:
    """Per replica and table: the last position shipped and applied, and when its last step ended (NULL without steps)."""
    last = lambda step, column, name: F.max(F.when(F.col("step") == step, F.col(column))).alias(name)
    return replica_log.groupBy(*TABLE).agg(last("ship", "upto_seq", "shipped_seq"), last("ship", "ts", "shipped_at"),
                                           last("apply", "upto_seq", "applied_seq"), last("apply", "ts", "applied_at"))


def _unshipped() -> Column:
    return F.col("shipped_seq").isNull() | (F.col("seq") > F.col("shipped_seq"))


def _unapplied() -> Column:
    """Shipped and not applied yet."""
    return ~_unshipped() & (F.col("applied_seq").isNull() | (F.col("seq") > F.col("applied_seq")))


def replication_lag(published: DataFrame, replica_log: DataFrame, as_of) -> DataFrame:
    """Positions per replica and table, changes that wait to be shipped and applied, and the age of the oldest of each in minutes.

    A table raises an alert when its oldest waiting change is older than BACKUP_ALERT_MIN or RESTORE_ALERT_MIN.
    """
    at = positions(replica_log)
    waiting = published.join(at, TABLE, "left").groupBy(*TABLE).agg(
        F.count_if(_unshipped()).alias("to_ship"), F.min(F.when(_unshipped(), F.col("ts"))).alias("_ship"),
        F.count_if(_unapplied()).alias("to_apply"), F.min(F.when(_unapplied(), F.col("ts"))).alias("_apply"))
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    age = lambda c: F.coalesce((micros(F.lit(as_of).cast("timestamp_ntz")) - micros(F.col(c))) / 60e6, F.lit(0.0))
    return at.join(waiting, TABLE, "full_outer").select(
        *TABLE, "shipped_seq", "shipped_at", "applied_seq", "applied_at", F.coalesce("to_ship", F.lit(0)).alias("to_ship"),
        F.coalesce("to_apply", F.lit(0)).alias("to_apply"), F.round(age("_ship"), 1).alias("ship_lag_min"), F.round(age("_apply"), 1).alias("apply_lag_min"),
        (age("_ship") > BACKUP_ALERT_MIN).alias("backup_alert"), (age("_apply") > RESTORE_ALERT_MIN).alias("restore_alert"))


def pending_changes(published: DataFrame, replica_log: DataFrame) -> DataFrame:
    """Per replica and row, the last change that is shipped and not applied yet."""
    pending = published.join(positions(replica_log), TABLE).where(_unapplied())
    last = F.max_by(F.struct("seq", "op", "row"), "seq").alias("last")
    return pending.groupBy(*TABLE, "key").agg(last).select(*TABLE, "key", "last.seq", "last.op", "last.row")


def apply_steps(pending: DataFrame, replica_log: DataFrame) -> DataFrame:
    """The steps to record once the pending changes are applied: one row for each table that had any."""
    newest = replica_log.agg(F.max("id").alias("_id"), F.max("ts").alias("ts"))
    tables = pending.select(*TABLE).distinct().join(positions(replica_log), TABLE)
    return tables.crossJoin(newest).select(  # with one row
        (F.col("_id") + F.row_number().over(Window.orderBy(*TABLE))).alias("id"), "ts", *TABLE, F.lit("apply").alias("step"), F.col("shipped_seq").alias("upto_seq"))


def applied_times(published: DataFrame, replica_log: DataFrame) -> DataFrame:
    """Published changes with the time from which the replica holds each (NULL: never)."""
    chunk = lambda c: F.floor(F.col(c) / SEQ_CHUNK).alias("chunk")
    steps = replica_log.where("step = 'apply'").select(*TABLE, chunk("upto_seq"), F.col("upto_seq").alias("seq"), F.col("ts").alias("step_at"))
    changes = published.select(*TABLE, chunk("seq"), "seq", "ts")
    rows = changes.withColumn("step_at", F.lit(None).cast("timestamp_ntz")).unionByName(steps, allowMissingColumns=True)
    later_chunks = Window.partitionBy(*TABLE).orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*TABLE, "chunk").agg(F.min("step_at").alias("first")).select(*TABLE, "chunk", F.min("first").over(later_chunks).alias("carried"))
    from_here = Window.partitionBy(*TABLE, "chunk").orderBy(F.desc("seq"))  # equal positions count as reached
    held = rows.withColumn("held", F.min("step_at").over(from_here)).where("ts is not null")
    return held.join(carried, [*TABLE, "chunk"]).select(*TABLE, "seq", "ts", F.least("held", "carried").alias("applied_at"))


def failover_loss(published: DataFrame, replica_log: DataFrame, until) -> DataFrame:
    """For every whole hour up to ``until``: changes made by then that the replica did not hold, and the oldest of them.

    Changes are first counted by the hours in which their loss starts and ends, so the hours between are spread over
    a few counts and not over every change.
    """
    hour = lambda c: F.ceil(F.unix_micros(c.cast("timestamp")) / F.lit(HOUR_US)).cast("long")
    end = F.floor(F.unix_micros(F.lit(until).cast("timestamp_ntz").cast("timestamp")) / F.lit(HOUR_US)) + 1
    spans = applied_times(published, replica_log).select(*TABLE, "ts", hour(F.col("ts")).alias("hour"), F.least(hour(F.col("applied_at")), end).alias("stop"))
    counts = spans.where("hour < stop").groupBy(*TABLE, "stop", "hour").agg(F.count("*").alias("n"), F.min("ts").alias("oldest"))
    hours = counts.groupBy(*TABLE, "stop").agg(F.explode(F.sequence(F.min("hour"), F.col("stop") - 1)).alias("hour"))
    so_far = Window.partitionBy(*TABLE, "stop").orderBy("hour")
    lost = hours.join(counts, [*TABLE, "stop", "hour"], "left").select(*TABLE, "hour", F.sum("n").over(so_far).alias("n"), F.min("oldest").over(so_far).alias("oldest"))
    moment = F.timestamp_micros(F.col("hour") * HOUR_US).cast("timestamp_ntz").alias("moment")
    return lost.groupBy(*TABLE, "hour").agg(F.sum("n").alias("lost_changes"), F.min("oldest").alias("oldest_lost")).select(*TABLE, moment, "lost_changes", "oldest_lost")


_POSITIONS_SQL = f"""
p AS ({PUBLISHED_CHANGES_SQL}),
l AS (SELECT replica, db, table_name, max(upto_seq) FILTER (step = 'ship') AS shipped_seq, max(ts) FILTER (step = 'ship') AS shipped_at,
             max(upto_seq) FILTER (step = 'apply') AS applied_seq, max(ts) FILTER (step = 'apply') AS applied_at
      FROM replica_log GROUP BY ALL)"""

REPLICATION_LAG_SQL = f"""
WITH {_POSITIONS_SQL},
t AS (SELECT greatest((SELECT max(ts) FROM change_log), (SELECT max(ts) FROM replica_log)) AS as_of),
w AS (SELECT replica, db, table_name, p.ts, COALESCE(seq > shipped_seq, true) AS out, COALESCE(seq <= shipped_seq, false) AND COALESCE(seq > applied_seq, true) AS here
      FROM p LEFT JOIN l USING (replica, db, table_name)),
c AS (SELECT replica, db, table_name, count(*) FILTER (out) AS to_ship, count(*) FILTER (here) AS to_apply,
             date_diff('microsecond', min(ts) FILTER (out), any_value(as_of)) / 6e7 AS s, date_diff('microsecond', min(ts) FILTER (here), any_value(as_of)) / 6e7 AS a
      FROM w, t GROUP BY ALL)
SELECT replica, db, table_name, shipped_seq, shipped_at, applied_seq, applied_at, COALESCE(to_ship, 0) AS to_ship, COALESCE(to_apply, 0) AS to_apply,
       round(COALESCE(s, 0), 1) AS ship_lag_min, round(COALESCE(a, 0), 1) AS apply_lag_min, COALESCE(s, 0) > 60 AS backup_alert, COALESCE(a, 0) > 45 AS restore_alert
FROM l FULL JOIN c USING (replica, db, table_name)
"""

CATCH_UP_SQL = f"""
WITH {_POSITIONS_SQL}
SELECT replica, db, table_name, key, max(seq) AS seq, arg_max(op, seq) AS op, max(row) FILTER (seq = last) AS row
FROM (SELECT p.*, c.row, max(p.seq) OVER (PARTITION BY p.replica, p.db, p.table_name, p.key) AS last
      FROM p JOIN l USING (replica, db, table_name) JOIN (SELECT DISTINCT seq, row FROM change_log) c ON c.seq = p.seq
      WHERE p.seq <= shipped_seq AND COALESCE(p.seq > applied_seq, true))
GROUP BY replica, db, table_name, key
"""

FAILOVER_LOSS_SQL = f"""
WITH p AS ({PUBLISHED_CHANGES_SQL}),
a AS (SELECT p.replica, p.db, p.table_name, p.seq, p.ts, min(s.ts) AS applied_at
      FROM p LEFT JOIN replica_log s ON s.step = 'apply' AND s.replica = p.replica AND s.db = p.db AND s.table_name = p.table_name AND s.upto_seq >= p.seq
      GROUP BY ALL),
m AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(ts)) FROM change_log), TIMESTAMP '2026-07-01', INTERVAL 1 HOUR)) AS moment)
SELECT replica, db, table_name, moment, count(*) AS lost_changes, min(ts) AS oldest_lost
FROM a JOIN m ON a.ts <= moment AND (applied_at IS NULL OR applied_at > moment) GROUP BY ALL
"""
