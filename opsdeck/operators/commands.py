"""Command-log state: the current status of each command, and the console's recent list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTPUT_WIDTH = 200


def command_status(events: DataFrame) -> DataFrame:
    """One row per command: start time, and source/command/status/output of its last change.

    Changes are identified by ``seq`` (repeats count once) and arrive in any
    order; the change with the largest ``seq`` wins.  A single aggregation
    (partial per task, then merged by id) replaces a sort per command.
    """
    last = F.max(F.struct("seq", "source", "command", "status", "output")).alias("_last")
    per_id = events.groupBy("id").agg(F.min("ts").alias("ts"), last)
    return per_id.select(
        "id", "ts",
        F.col("_last.source").alias("source"), F.col("_last.command").alias("command"),
        F.col("_last.status").alias("status"),
        F.coalesce(F.substring(F.col("_last.output"), 1, OUTPUT_WIDTH), F.lit("")).alias("output"))


def recent_commands(events: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent commands (larger start first, then larger id), numbered from 1.

    ``orderBy().limit(n)`` is planned as a distributed top-n: each task keeps
    its own best ``n`` and only those meet in the final step.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    state = command_status(events)
    top = state.orderBy(F.col("ts").desc(), F.col("id").desc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("ts").desc(), F.col("id").desc())).cast("int")
    return top.select(pos.alias("pos"), "id", "ts", "source", "command", "status", "output")


COMMAND_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM command_events),
s AS (SELECT id, MIN(ts) AS ts FROM e GROUP BY id),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM e) WHERE rn = 1)
SELECT s.id, s.ts, l.source, l.command, l.status, COALESCE(SUBSTRING(l.output, 1, 200), '') AS output
FROM s JOIN l ON l.id = s.id
"""

RECENT_COMMANDS_SQL = f"""
WITH c AS ({COMMAND_STATUS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS pos, id, ts, source, command, status, output
FROM c ORDER BY ts DESC, id DESC LIMIT 50
"""
