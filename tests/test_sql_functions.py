"""The SQL table functions return what the DataFrame reads return."""

from __future__ import annotations

import os

import pytest

from opsdeck.plans import shop
from opsdeck.plans.sql_functions import READS, register_read_functions, sql_read_functions

from .duck import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_function_over_all_keys(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = sql_read_functions(spark, root)
    want = shop.ecom_read_order(spark, root)
    assert got.columns == want.columns
    ok, msg = same_rows(got.collect(), [tuple(r) for r in want.collect()], got.columns)
    assert ok, msg


@pytest.mark.parametrize("fn,key,job", [
    ("ecom_read_customer", "customer_id", shop.ecom_read_customer),
    ("ecom_read_product", "product_id", shop.ecom_read_product),
    ("ecom_read_product_price", "product_id", shop.ecom_read_product_price),
])
def test_functions_per_key_table(spark, odd_dir, fn, key, job):
    register_read_functions(spark, odd_dir)
    table = {"customer_id": "shop_customers", "product_id": "shop_products"}[key]
    got = spark.sql(f"SELECT r.* FROM (SELECT {key} AS k FROM {table}) t, LATERAL {fn}(t.k) r")
    want = job(spark, odd_dir)
    ok, msg = same_rows(got.collect(), [tuple(r) for r in want.collect()], want.columns)
    assert ok, msg


def test_unknown_and_null_keys_return_nothing(spark, sf001):
    register_read_functions(spark, sf001)
    assert spark.sql("SELECT * FROM ecom_read_order(-1)").count() == 0
    assert spark.sql("SELECT * FROM ecom_read_order(CAST(NULL AS BIGINT))").count() == 0
    one = spark.sql("SELECT order_id FROM shop_orders LIMIT 1").first()[0]
    assert spark.sql(f"SELECT * FROM ecom_read_order({one})").count() <= 1


def test_every_read_is_a_function_of_its_key(spark, sf001):
    assert len(register_read_functions(spark, sf001)) == len(READS)
    for read in READS:
        want = read(spark, sf001)
        key = want.where(f"{want.columns[0]} is not null").first()[0]
        got = spark.sql(f"SELECT * FROM {read.__name__}({key})")
        ok, msg = same_rows(got.collect(), [tuple(r) for r in want.where(want[want.columns[0]] == key).collect()], want.columns)
        assert ok, f"{read.__name__}: {msg}"
