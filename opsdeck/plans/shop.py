"""Web-shop read jobs over the tables stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reads
from ..sources.tables import Tables


def ecom_read_order(spark: SparkSession, root: str, keys=None) -> DataFrame:
    t = Tables(spark, root)
    return reads.ecom_read_order(t["shop_orders"], t["shop_customers"], t["order_lines"], keys)


def ecom_read_customer(spark: SparkSession, root: str, keys=None) -> DataFrame:
    t = Tables(spark, root)
    return reads.ecom_read_customer(t["shop_customers"], t["shop_orders"], keys)


def ecom_read_product(spark: SparkSession, root: str, keys=None) -> DataFrame:
    t = Tables(spark, root)
    return reads.ecom_read_product(t["shop_products"], t["product_categories"], t["shop_categories"], keys)


def ecom_read_product_price(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return reads.ecom_read_product_price(Tables(spark, root)["shop_products"], keys)


def customer_order_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reads.customer_order_lines(t["order_lines"], t["shop_orders"], t["shop_customers"], t["shop_products"])
