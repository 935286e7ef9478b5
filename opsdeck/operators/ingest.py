"""Validation of raw call events before they enter the clean event table.

Every rule is a plain column expression, so validation runs inside the scan's
generated code; the first rule a row breaks names its quarantine reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRUD_TYPES = ["C", "R", "U", "D"]

EVENT_COLUMNS = ["job_id", "seq", "ts", "db", "crud_type", "op", "success", "error", "thread", "app",
                 "user", "node", "rows_affected"]


def invalid_reason(events: DataFrame | None = None) -> Column:
    """Why a call event is unusable, or NULL when it is valid."""
    rules = [
        (F.col("job_id").isNull(), "missing job_id"),
        (F.col("seq").isNull(), "missing seq"),
        (F.col("ts").isNull(), "missing ts"),
        (F.col("op").isNull(), "missing op"),
        (F.col("success").isNull(), "missing success"),
        (~F.coalesce(F.col("crud_type").isin(*CRUD_TYPES), F.lit(False)), "bad crud_type"),
        (F.col("success") & (F.length(F.coalesce(F.col("error"), F.lit(""))) > 0), "error on success"),
    ]
    reason = F.lit(None).cast("string")
    for cond, why in reversed(rules):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    return reason


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``: valid rows with ``day``; invalid rows with ``reason`` and ``row_hash``.

    Repeats stay: storing the rows drops them in the same shuffle that deals them to their folders.
    """
    tagged = events.select(*EVENT_COLUMNS).withColumn("reason", invalid_reason())
    valid = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withColumn("day", F.to_date("ts")))
    bad = (tagged.where(F.col("reason").isNotNull())
           .withColumn("row_hash", F.sha2(F.to_json(F.struct(*EVENT_COLUMNS)), 256)))
    return valid, bad


CLEAN_EVENTS_SQL = """
SELECT DISTINCT job_id, seq, ts, db, crud_type, op, success, error, thread, app, "user", node, rows_affected,
       CAST(ts AS DATE) AS day
FROM op_events
WHERE job_id IS NOT NULL AND seq IS NOT NULL AND ts IS NOT NULL AND op IS NOT NULL AND success IS NOT NULL
  AND crud_type IN ('C', 'R', 'U', 'D') AND NOT (success AND length(COALESCE(error, '')) > 0)
"""
