"""Change-log replay, snapshots, retention and replica checks.

The change log is a stream of logical row images ordered by ``seq`` (commit
order).  Delivery order and repeats mean nothing: every job reduces the log
to the latest change per row key with ``max_by(..., seq)``, which is
associative, so hot keys are pre-aggregated map-side and replays are
idempotent.  Deleted keys stay as tombstones so a late, older change cannot
revive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KEY = ["db", "table_name", "key"]


def distinct_changes(change_log: DataFrame, *cols: str) -> DataFrame:
    """One row per change (``seq``); repeats are exact copies, so a pruned hash ``distinct`` removes them."""
    return (change_log.select("seq", *cols) if cols else change_log).distinct()


def compact_changes(change_log: DataFrame) -> DataFrame:
    """Latest change per (db, table_name, key) with its number of distinct changes."""
    last = F.max_by(F.struct("seq", "ts", "op", "row"), "seq")
    return (distinct_changes(change_log)
            .groupBy(*ROW_KEY).agg(last.alias("_l"), F.count(F.lit(1)).alias("n_changes"))
            .select(*ROW_KEY, "_l.seq", "_l.ts", "_l.op",
                    F.when(F.col("_l.op") == "D", F.lit(None).cast("string")).otherwise(F.col("_l.row")).alias("row"),
                    "n_changes"))


COMPACT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM change_log),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY db, table_name, key ORDER BY seq DESC) AS r,
             COUNT(*) OVER (PARTITION BY db, table_name, key) AS n_changes FROM c)
SELECT db, table_name, key, seq, ts, op, CASE WHEN op = 'D' THEN NULL ELSE row END AS row, n_changes
FROM r WHERE r = 1
"""


def row_fields(row: str, fields: dict[str, str]) -> list:
    """Typed columns read from the JSON row image; a missing or malformed field gives NULL."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in fields])
    parsed = F.from_json(F.col(row), schema)
    return [parsed[n].try_cast(t).alias(n) for n, t in fields.items()]


def latest_per_key(change_log: DataFrame, table: str, key_name: str, fields: dict[str, str],
                   db: str | None = None) -> DataFrame:
    """Latest change per key of one table: ``key_name``, ``op``, ``seq`` and the typed fields (NULL for D)."""
    log = change_log.where(F.col("table_name") == table)
    if db is not None:
        log = log.where(F.col("db") == db)
    # max_by over seq ignores repeats (copies share their seq), so no de-duplication pass is needed.
    last = (log.groupBy("key")
            .agg(F.max_by(F.struct("seq", "op", "row"), "seq").alias("_l"))
            .select(F.col("key").alias(key_name), "_l.seq", "_l.op", "_l.row"))
    return last.select(key_name, "seq", "op", *row_fields("row", fields))


def apply_changes(table: DataFrame, change_log: DataFrame, key: str, fields: dict[str, str],
                  table_name: str, db: str | None = None, until=None) -> tuple[DataFrame, DataFrame]:
    """Merge the table's logged changes into a copy of it (upsert and delete by key).

    Returns ``(merged, tombstones)``.  ``until`` keeps only changes at or
    before that time.  Keys without changes keep their stored values.
    """
    log = change_log if until is None else change_log.where(F.col("ts") <= F.lit(until).cast("timestamp_ntz"))
    last = latest_per_key(log, table_name, key, fields, db)
    cols = [key, *fields]
    unchanged = table.select(*cols).join(last.select(key), key, "left_anti")
    upserts = last.where(F.col("op") != "D").select(*cols)
    tombstones = last.where(F.col("op") == "D").select(key, "seq")
    return unchanged.unionByName(upserts), tombstones


ORDER_FIELDS = {"status": "string", "total_amount": "decimal(12,2)"}

APPLY_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM change_log WHERE table_name = 'shop_orders'),
l AS (SELECT key, op, row FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY seq DESC) AS r FROM c) WHERE r = 1)
SELECT order_id, status, total_amount FROM shop_orders WHERE order_id NOT IN (SELECT key FROM l)
UNION ALL
SELECT key, json_extract_string(row, '$.status'),
       TRY_CAST(json_extract_string(row, '$.total_amount') AS DECIMAL(12,2)) FROM l WHERE op <> 'D'
"""


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-independent digest (sum of 64-bit row hashes, exact in decimal)."""
    # the hash skips NULLs, so each column also says whether it is one
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).cast("string").alias("checksum"))


def expire_changes(change_log: DataFrame, as_of, keep: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split the log into ``(kept, expired)``; a change expires at ``keep + 1`` whole days of age."""
    c = distinct_changes(change_log, "ts", "db", "table_name", "op", "key", "row")
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp_ntz").cast("timestamp")) - F.unix_micros(F.col("ts").cast("timestamp"))
    age_days = F.floor(age_us / F.lit(86_400_000_000))
    expired = age_days > keep
    return c.where(~expired), c.where(expired)


def replica_compare(primary: DataFrame, replica: DataFrame, key: str) -> DataFrame:
    """Keys that are missing from, extra in, or changed in the replica (NULL equals NULL)."""
    cols = [c for c in primary.columns if c != key]
    p = primary.select(key, *[F.col(c).alias(f"_p_{c}") for c in cols]).withColumn("_p", F.lit(True))
    r = replica.select(key, *[F.col(c).alias(f"_r_{c}") for c in cols]).withColumn("_r", F.lit(True))
    j = p.join(r, key, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_p_{c}").eqNullSafe(F.col(f"_r_{c}"))
    verdict = (F.when(F.col("_r").isNull(), "missing").when(F.col("_p").isNull(), "extra")
                .when(~same, "changed"))
    return j.select(key, verdict.alias("verdict")).where(F.col("verdict").isNotNull())


# The stored orders stand for a replica that received nothing; the merged log is the primary.
REPLICA_DIFF_SQL = f"""
WITH p AS ({APPLY_ORDER_CHANGES_SQL}),
r AS (SELECT order_id, status, total_amount FROM shop_orders)
SELECT coalesce(p.order_id, r.order_id) AS order_id,
       CASE WHEN r.order_id IS NULL THEN 'missing' WHEN p.order_id IS NULL THEN 'extra' ELSE 'changed' END AS verdict
FROM p FULL OUTER JOIN r ON p.order_id = r.order_id
WHERE p.order_id IS NULL OR r.order_id IS NULL
   OR p.status IS DISTINCT FROM r.status OR p.total_amount IS DISTINCT FROM r.total_amount
"""

# Retention with the newest change as the reference time and three days kept.
KEPT_CHANGES_SQL = """
WITH a AS (SELECT max(ts) AS as_of FROM change_log)
SELECT DISTINCT seq, ts, db, table_name, op, key FROM change_log, a
WHERE floor((epoch_us(as_of) - epoch_us(ts)) / 86400000000.0) <= 3
"""

def verdict_counts(diff: DataFrame) -> DataFrame:
    return diff.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))


# Replica subscriptions: replica 2 gets three web-shop tables (by name) and the
# whole HR database; replica 3 gets the ERP projects table.
SUBSCRIPTIONS = [
    ("replica2", None, "shop_customers"),
    ("replica2", None, "shop_orders"),
    ("replica2", None, "shop_products"),
    ("replica2", "hrm_tool", None),
    ("replica3", "erp_system", "projects"),
]


def subscriptions_frame(spark, rows=SUBSCRIPTIONS) -> DataFrame:
    schema = "replica string, db string, table_name string"
    return spark.createDataFrame(rows, schema)


def route(rows: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rows (``db``, ``table_name`` and others) once for every replica that subscribes to their table or whole database.

    Each form of subscription is an equi-join against the (small, configuration-sized) subscription table.
    """
    named = subscriptions.where("db is not null and table_name is not null")
    any_db = subscriptions.where("db is null and table_name is not null").select("replica", "table_name")
    whole_db = subscriptions.where("db is not null and table_name is null").select("replica", "db")
    # a replica gets a row once, though several of its subscriptions may cover it
    any_db_only = rows.join(any_db.distinct(), "table_name").join(whole_db, ["replica", "db"], "left_anti")
    named_only = rows.join(named.distinct(), ["db", "table_name"]).join(whole_db, ["replica", "db"], "left_anti").join(any_db, ["replica", "table_name"], "left_anti")
    return rows.join(whole_db.distinct(), "db").unionByName(any_db_only).unionByName(named_only)


def published_changes(change_log: DataFrame, subscriptions: DataFrame, *more: str) -> DataFrame:
    """Each change routed to every subscribing replica; ``more`` names further columns to keep."""
    changes = distinct_changes(change_log, "ts", "db", "table_name", "op", "key", *more)
    return route(changes, subscriptions).select("replica", "seq", "ts", "db", "table_name", "op", "key", *more)


PUBLISHED_CHANGES_SQL = """
SELECT DISTINCT replica, seq, ts, db, table_name, op, key FROM (
  SELECT 'replica2' AS replica, * FROM change_log
   WHERE table_name IN ('shop_customers', 'shop_orders', 'shop_products') OR db = 'hrm_tool'
  UNION ALL
  SELECT 'replica3', * FROM change_log WHERE db = 'erp_system' AND table_name = 'projects')
"""


def change_volume(change_log: DataFrame) -> DataFrame:
    c = distinct_changes(change_log, "ts", "db", "table_name", "op", "key").withColumn("day", F.to_date("ts"))
    return (c.groupBy("day", "db", "table_name", "op")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("keys")))


CHANGE_VOLUME_SQL = """
SELECT CAST(ts AS DATE) AS day, db, table_name, op, COUNT(*) AS n, COUNT(DISTINCT key) AS keys
FROM (SELECT DISTINCT * FROM change_log) GROUP BY 1, 2, 3, 4
"""


def approx_keys_changed(change_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys changed per (day, db, table_name); HyperLogLog++ ignores repeats."""
    return (change_log.withColumn("day", F.to_date("ts"))
            .groupBy("day", "db", "table_name")
            .agg(F.approx_count_distinct("key", rsd).alias("keys")))
