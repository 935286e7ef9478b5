"""Change-log jobs: compaction, merge, snapshot, restore, retention, routing, lag."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as ch
from ..operators import replication as rep
from ..operators.changes import ORDER_FIELDS
from ..sources.schemas import SHOP_TABLES
from ..sources.tables import read_table
from .storage import root_tag, run_folder, stable_folder, write_new

ORDER_COLS = ["order_id", *ORDER_FIELDS]


def compact_changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.compact_changes(read_table(spark, root, "change_log"))


def merged_orders(spark: SparkSession, root: str, until=None) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, root, "shop_orders", ORDER_COLS)
    return ch.apply_changes(orders, read_table(spark, root, "change_log"), "order_id", ORDER_FIELDS,
                            "shop_orders", until=until)


def apply_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the logged order changes; write the merged table and its tombstones."""
    merged, tombstones = merged_orders(spark, root)
    out = out or run_folder(spark, "apply_changes", root)
    write_new(merged, f"{out}/shop_orders")
    write_new(tombstones, f"{out}/shop_orders_tombstones")
    return spark.read.parquet(f"{out}/shop_orders")


def snapshot_export(spark: SparkSession, root: str, tables=SHOP_TABLES, out: str | None = None) -> DataFrame:
    """Compressed copy of each table plus a manifest of row counts and checksums read back from the copy."""
    out = out or run_folder(spark, "snapshot", root)
    manifests = []
    for name in tables:
        write_new(read_table(spark, root, name), f"{out}/{name}")
        copy = spark.read.parquet(f"{out}/{name}")
        manifests.append(ch.table_checksum(copy).select(F.lit(name).alias("table_name"), "n", "checksum"))
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    write_new(manifest.coalesce(1), f"{out}/_manifest")
    return spark.read.parquet(f"{out}/_manifest")


class SnapshotMismatch(RuntimeError):
    pass


def verify_snapshot(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    """Check a snapshot table against its manifest; raise on any difference."""
    want = spark.read.parquet(f"{snapshot}/_manifest").where(F.col("table_name") == table).first()
    df = spark.read.parquet(f"{snapshot}/{table}")
    got = ch.table_checksum(df).first()
    if want is None or got["n"] != want["n"] or got["checksum"] != want["checksum"]:
        raise SnapshotMismatch(f"snapshot of {table} does not match its manifest")
    return df


def restore_snapshot(spark: SparkSession, root: str, until=None, snapshot: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Verify the order snapshot, then roll the logged changes forward up to ``until``."""
    if snapshot is None:
        snapshot = run_folder(spark, "snapshot", root)
        snapshot_export(spark, root, ["shop_orders"], out=snapshot)
    orders = verify_snapshot(spark, snapshot, "shop_orders").select(*ORDER_COLS)
    merged, _ = ch.apply_changes(orders, read_table(spark, root, "change_log"), "order_id", ORDER_FIELDS,
                                 "shop_orders", until=until)
    out = out or run_folder(spark, "restore", root)
    write_new(merged, f"{out}/shop_orders")
    return spark.read.parquet(f"{out}/shop_orders")


def expire_changes(spark: SparkSession, root: str, as_of=None, keep: int = 3) -> DataFrame:
    """Load the log into a managed table of day partitions, then remove what has expired from it.

    Whole expired days are dropped as partitions, which deletes their files; only the day that is partly expired is
    written again.  The stored log itself stays as it is.
    """
    log = read_table(spark, root, "change_log")
    if as_of is None:
        as_of = log.agg(F.max("ts")).first()[0]
    database, table = f"retention_{root_tag(root)}", f"change_log_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{stable_folder(spark, 'retention', root)}'")
    name = f"{database}.{table}"
    ch.distinct_changes(log).withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.partitionBy("day").saveAsTable(name)
    stored = spark.table(name)
    kept, expired = ch.expire_changes(stored, as_of, keep)
    days = expired.groupBy(F.to_date("ts").alias("day")).count().select("day")
    partly = kept.select(F.to_date("ts").alias("day")).distinct().join(days, "day")
    rest = {r.day for r in partly.collect()}
    again = write_new(kept.where(F.to_date("ts").isin(list(rest))), f"{run_folder(spark, 'retention_rest', root)}/changes") if rest else None
    for r in days.collect():
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (day = DATE'{r.day}')")
    if again:
        spark.read.parquet(again).withColumn("day", F.to_date("ts")).select(*stored.columns).write.insertInto(name)
    return spark.table(name).select("seq", "ts", "db", "table_name", "op", "key")


def replica_compare(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Up-to-date orders (merged log) against the stored orders standing for a replica that got nothing.

    Writes the differing keys and, from that stored copy, the number of keys per
    verdict, so the two outputs always agree; returns the differing keys.
    """
    merged, _ = merged_orders(spark, root)
    replica = read_table(spark, root, "shop_orders", ORDER_COLS)
    out = out or run_folder(spark, "replica_compare", root)
    write_new(ch.replica_compare(merged, replica, "order_id"), f"{out}/diff")
    diff = spark.read.parquet(f"{out}/diff")
    write_new(ch.verdict_counts(diff), f"{out}/counts")
    return diff


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    return ch.published_changes(read_table(spark, root, "change_log"), ch.subscriptions_frame(spark))


def change_volume(spark: SparkSession, root: str) -> DataFrame:
    return ch.change_volume(read_table(spark, root, "change_log"))


def approx_keys_changed(spark: SparkSession, root: str) -> DataFrame:
    return ch.approx_keys_changed(read_table(spark, root, "change_log"))


def _shipping(spark: SparkSession, root: str, *more: str) -> tuple[DataFrame, DataFrame]:
    """Changes as published to each replica, and the steps of log shipping."""
    return (ch.published_changes(read_table(spark, root, "change_log"), ch.subscriptions_frame(spark), *more),
            read_table(spark, root, "replica_log"))


def replication_lag(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per replica and table: positions shipped and applied, waiting changes and alerts.  ``as_of`` defaults to the newest change or step."""
    published, steps = _shipping(spark, root)
    if as_of is None:
        as_of = max(filter(None, (t.agg(F.max("ts")).first()[0] for t in (read_table(spark, root, "change_log"), steps))), default=None)
    return rep.replication_lag(published, steps, as_of)


def replica_catch_up(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write what each replica still has to apply, reduced to the last change per row, and the steps that record it as applied."""
    published, steps = _shipping(spark, root, "row")
    out = out or run_folder(spark, "replica_catch_up", root)
    pending = rep.pending_changes(published, steps)
    write_new(pending, f"{out}/pending", ["replica"])
    written = spark.read.schema(pending.schema).parquet(f"{out}/pending").select(*pending.columns)
    write_new(rep.apply_steps(written, steps), f"{out}/replica_log_added")
    return written


def failover_data_loss(spark: SparkSession, root: str, until="2026-07-01 00:00:00") -> DataFrame:
    """For every hour, the changes each replica would have lost, had it taken over then."""
    return rep.failover_loss(*_shipping(spark, root), until)
