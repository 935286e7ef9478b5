"""The databases' lookups as SQL table functions.

``register_read_functions`` makes every read job a view and a table function of its key, so analysts can write
``SELECT * FROM ecom_read_order(42)`` or call it per row of a key table with ``LATERAL``.  Catalyst turns such calls
into joins, so a whole key table is one plan.  An unknown or NULL key returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import shop, standins

SHOP_TABLES = ["shop_orders", "shop_customers", "order_lines", "shop_products", "product_categories", "shop_categories"]

READS = [shop.ecom_read_order, shop.ecom_read_customer, shop.ecom_read_product, shop.ecom_read_product_price,
         standins.hotel_read_guest, standins.hotel_read_invoice, standins.hotel_read_room,
         standins.erp_read_employee, standins.erp_read_employee_detail, standins.erp_read_project,
         standins.hrm_read_employee, standins.hrm_read_enrollment, standins.hrm_read_organization,
         standins.dept_read_product, standins.dept_read_inventory, standins.dept_read_promotion]
"""Each returns its key as the first column."""


def register_read_functions(spark: SparkSession, root: str) -> list[str]:
    """Name the web-shop tables under ``root`` as temporary views and define a table function for every read."""
    for name in SHOP_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    for read in READS:
        rows, name = read(spark, root), read.__name__
        rows.createOrReplaceTempView(f"{name}_rows")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted BIGINT) RETURNS TABLE ({columns}) "
                  f"RETURN SELECT * FROM {name}_rows WHERE {name}_rows.{rows.columns[0]} = wanted")
    return [read.__name__ for read in READS]


def sql_read_functions(spark: SparkSession, root: str) -> DataFrame:
    """``ecom_read_order`` called from SQL for every stored order id, one call per row of the key table."""
    register_read_functions(spark, root)
    return spark.sql("SELECT r.* FROM (SELECT order_id AS k FROM shop_orders) keys, LATERAL ecom_read_order(keys.k) r")
