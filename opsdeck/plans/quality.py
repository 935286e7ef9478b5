"""Data-quality jobs over the web-shop tables, and load audits."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import categories as cats
from ..operators import quality as q
from ..sources.schemas import AUDITED_TABLES, SCHEMAS, SHOP_TABLES, primary_key
from ..sources.tables import read_table, table_path
from .storage import run_folder, write_new


def shop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in SHOP_TABLES}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique(shop_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return q.check_foreign_keys(shop_tables(spark, root))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    return q.check_types(shop_tables(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return q.check_row_rules(read_table(spark, root, "product_reviews"))


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    t = shop_tables(spark, root)
    candidates = t["shop_products"].where(F.col("is_active") == F.lit(False))
    children = {n: t[n].select("product_id") for n in ["order_lines", "product_reviews", "product_categories"]}
    return q.check_delete_restrict(candidates, "product_id", children)


def email_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return q.email_case_conflicts(read_table(spark, root, "shop_customers"))


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write violations, clean tables and quarantined rows; return counts per (table, rule)."""
    tables = shop_tables(spark, root)
    out = out or run_folder(spark, "quality_audit", root)
    write_new(q.violations(tables), f"{out}/violations", ["table_name"])
    found = spark.read.parquet(f"{out}/violations")
    for name, df in tables.items():
        pk = primary_key(name)
        bad = found.where(F.col("table_name") == name).select(F.col("row_key").alias(pk))
        reasons = (found.where(F.col("table_name") == name)
                   .groupBy(F.col("row_key").alias(pk))
                   .agg(F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("reasons")))
        write_new(df.join(bad, pk, "left_anti"), f"{out}/clean/{name}")
        write_new(df.join(reasons, pk, "inner"), f"{out}/quarantine/{name}")
    return q.audit_counts(tables, found)


def table_row_counts(spark: SparkSession, root: str, tables=AUDITED_TABLES) -> DataFrame:
    """Row count per table; a missing or unreadable table gives n NULL and its error text."""
    rows = []
    for name in tables:
        try:
            rows.append((name, read_table(spark, root, name).count(), None))
        except Exception as e:  # the audit reports the failure and goes on
            rows.append((name, None, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(rows, "table_name string, n long, error string")


# Row counts of every audited table asked of a SQL engine, one branch per table.
ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n, CAST(NULL AS VARCHAR) AS error FROM {t}" for t in AUDITED_TABLES)

def _is_empty(spark: SparkSession, path: str, name: str) -> bool:
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path).isEmpty()
    except AnalysisException as e:  # a missing target counts as empty; one that cannot be read is left alone
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return True


def guarded_table_load(spark: SparkSession, root: str, target: str | None = None, tables=SHOP_TABLES) -> DataFrame:
    """Load each table into ``target`` only when the target table is missing or empty."""
    target = target or run_folder(spark, "guarded_load", root)
    rows = []
    for name in tables:
        dest = table_path(target, name)
        if _is_empty(spark, dest, name):
            src = read_table(spark, root, name)
            typed = src.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
            typed.write.mode("append").option("compression", "zstd").parquet(dest)
            rows.append((name, True, spark.read.parquet(dest).count()))
        else:
            rows.append((name, False, 0))
    return spark.createDataFrame(rows, "table_name string, loaded boolean, n long")


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    return cats.category_paths(read_table(spark, root, "shop_categories"))


def category_tree_rollup(spark: SparkSession, root: str) -> DataFrame:
    return cats.category_tree_rollup(read_table(spark, root, "shop_categories"),
                                     read_table(spark, root, "product_categories"),
                                     read_table(spark, root, "shop_products"))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return cats.approx_order_total_quantiles(read_table(spark, root, "shop_orders"))
