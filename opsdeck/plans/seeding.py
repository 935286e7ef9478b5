"""Seed jobs: write a generated database and report the rows written per table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.seeding import BASE_ROWS, ecom_tables
from ..sources.tables import read_table
from .storage import run_folder, write_new


SHOP_NAMES = {"shop_categories": "categories", "shop_products": "products", "shop_customers": "customers",
              "shop_orders": "orders", "order_lines": "order_items"}
"""Names of the stored tables in the web-shop database itself."""


def seed_ecom(spark: SparkSession, root: str, scale: float | None = None, seed: int = 0,
              as_of: dt.datetime = dt.datetime(2026, 5, 1), out: str | None = None) -> DataFrame:
    """Generate the web-shop database (categories taken from ``root``) into ``out``.

    Without ``scale``, the scale is the stored customer count over the
    customers of scale 1, so the generated database matches the stored one
    in size.  Returns ``table_name, n`` read back from what was written, under
    the tables' names in the database.
    """
    categories = read_table(spark, root, "shop_categories")
    if scale is None:
        scale = _stored_scale(spark, root)
    out = out or run_folder(spark, "seed_ecom", root)
    return write_seed(spark, ecom_tables(spark, categories, scale, seed, as_of), out).replace(SHOP_NAMES, subset="table_name")


def write_seed(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each generated table to ``out/<name>.parquet``; ``table_name, n`` counted from the written files."""
    counts = None
    for name, df in tables.items():
        write_new(df, f"{out}/{name}.parquet")
        c = (spark.read.parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(name).alias("table_name"), "n"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _stored_scale(spark: SparkSession, root: str) -> float:
    """The stored web-shop size as a scale: customers stored over customers at scale 1."""
    return read_table(spark, root, "shop_customers", ["customer_id"]).count() / BASE_ROWS["shop_customers"]


def seed_hotel(spark: SparkSession, root: str, scale: float | None = None, seed: int = 0,
               as_of: dt.datetime = dt.datetime(2026, 5, 1), out: str | None = None) -> DataFrame:
    """Generate the hotel database (guest nationalities from the stored nations); rows written per table."""
    from ..operators.seeding import hotel_tables
    nations = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    scale = _stored_scale(spark, root) if scale is None else scale
    out = out or run_folder(spark, "seed_hotel", root)
    return write_seed(spark, hotel_tables(spark, nations, scale, seed, as_of), out)


def seed_hrm(spark: SparkSession, root: str, scale: float | None = None, seed: int = 0,
             as_of: dt.datetime = dt.datetime(2026, 5, 1), out: str | None = None) -> DataFrame:
    """Generate the HR database (organizations named after the stored regions); rows written per table."""
    from ..operators.seeding import hrm_tables
    regions = read_table(spark, root, "region", ["r_regionkey", "r_name"])
    scale = _stored_scale(spark, root) if scale is None else scale
    out = out or run_folder(spark, "seed_hrm", root)
    return write_seed(spark, hrm_tables(spark, regions, scale, seed, as_of), out)


def seed_erp(spark: SparkSession, root: str, scale: float | None = None, seed: int = 0,
             as_of: dt.datetime = dt.datetime(2026, 5, 1), out: str | None = None) -> DataFrame:
    """Generate the ERP database (company countries from the stored nations); rows written per table."""
    from ..operators.seeding import erp_tables
    nations = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    scale = _stored_scale(spark, root) if scale is None else scale
    out = out or run_folder(spark, "seed_erp", root)
    return write_seed(spark, erp_tables(spark, nations, scale, seed, as_of), out)


def seed_store(spark: SparkSession, root: str, scale: float | None = None, seed: int = 0,
               as_of: dt.datetime = dt.datetime(2026, 5, 1), out: str | None = None) -> DataFrame:
    """Generate the department-store database (store countries from the stored nations); rows per table."""
    from ..operators.seeding import store_tables
    nations = read_table(spark, root, "nation", ["n_nationkey", "n_name"])
    scale = _stored_scale(spark, root) if scale is None else scale
    out = out or run_folder(spark, "seed_store", root)
    return write_seed(spark, store_tables(spark, nations, scale, seed, as_of), out)
