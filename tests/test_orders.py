"""Laws of the random order routines (their picks are random, their rules are not)."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from opsdeck.operators.writes import requests_of
from opsdeck.plans import writes
from opsdeck.sources.tables import read_table


def _n_requests(spark, root, op):
    return requests_of(read_table(spark, root, "write_requests"), op).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_headers(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    rows = writes.ecom_create_order_header(spark, root, out=str(tmp_path / "h")).collect()
    assert len(rows) == _n_requests(spark, root, "ecom_create_order_header")
    hw = read_table(spark, root, "shop_orders").agg(F.max("order_id")).first()[0]
    customers = {r.customer_id for r in read_table(spark, root, "shop_customers").collect()}
    assert len({r.order_id for r in rows}) == len(rows)
    for r in rows:
        assert r.order_id > hw and r.customer_id in customers and r.status == "pending"
        assert 20 <= r.total_amount <= 500 and 5 <= r.shipping_amount <= 30 and 2 <= r.tax_amount <= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_line_orders(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "o")
    headers = writes.ecom_create_order(spark, root, out=out).collect()
    lines = spark.read.parquet(f"{out}/order_lines_added").collect()
    assert len(headers) == _n_requests(spark, root, "ecom_create_order")
    assert len({h.order_id for h in headers}) == len(headers)
    assert len({ln.order_item_id for ln in lines}) == len(lines) == 2 * len(headers)
    by_order = {}
    for ln in lines:
        by_order.setdefault(ln.order_id, []).append(ln)
    for h in headers:
        pair = by_order[h.order_id]
        assert len(pair) == 2 and pair[0].product_id != pair[1].product_id
        assert sum(ln.total_price for ln in pair) == h.total_amount
        assert sorted(ln.quantity for ln in pair)[0] >= 1 and max(ln.quantity for ln in pair) <= 4
        assert re.fullmatch(r"ORD-LOAD-\d+-\d{4}", h.order_number)
        assert 0 <= h.shipping_amount < 30 and 0 <= h.tax_amount < 20 and h.status == "pending"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_advance_takes_each_pending_order_once(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    rows = writes.ecom_advance_orders(spark, root, out=str(tmp_path / "a")).collect()
    pending = {r.order_id for r in read_table(spark, root, "shop_orders").where(F.col("status") == "pending").collect()}
    taken = [r.order_id for r in rows if r.order_id is not None]
    assert len(rows) == _n_requests(spark, root, "ecom_advance_orders")
    assert len(taken) == len(set(taken)) == min(len(rows), len(pending))
    assert set(taken) <= pending
    assert {r.new_status for r in rows if r.order_id is not None} <= {"processing", "shipped", "delivered"}


def test_same_seed_same_picks(spark, sf001, tmp_path):
    a = writes.ecom_advance_orders(spark, sf001, seed=3, out=str(tmp_path / "a")).orderBy("seq").collect()
    b = writes.ecom_advance_orders(spark, sf001, seed=3, out=str(tmp_path / "b")).orderBy("seq").collect()
    assert a == b
