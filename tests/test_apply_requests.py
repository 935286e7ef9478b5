"""A mixed request batch: one event per request, and tables that add up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from opsdeck.plans.apply_requests import apply_write_requests
from opsdeck.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_laws(spark, data_dir, tmp_path, folder):
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "batch")
    events = apply_write_requests(spark, root, out=out).cache()
    requests = read_table(spark, root, "write_requests")
    assert events.count() == requests.select("seq").distinct().count()
    assert events.select("seq").distinct().count() == events.count()

    def n(op, cond=F.lit(True)):
        return events.where((F.col("op") == op) & cond).count()

    orders = read_table(spark, root, "shop_orders").count()
    made = n("ecom_create_order", F.col("success")) + n("ecom_create_order_header", F.col("success"))
    after = spark.read.parquet(f"{out}/shop_orders")
    assert after.count() == orders + made
    assert after.select("order_id").distinct().count() == after.count()

    reviews = read_table(spark, root, "product_reviews").count()
    accepted = n("ecom_create_review", F.col("success"))
    deleted = events.where((F.col("op") == "ecom_delete_review")).agg(F.sum("rows_affected")).first()[0] or 0
    assert spark.read.parquet(f"{out}/product_reviews").count() == reviews + accepted - deleted

    lines = spark.read.parquet(f"{out}/order_lines_added")
    assert lines.count() == 2 * n("ecom_create_order", F.col("success"))
    bad = events.where(~F.col("success") & F.col("error").isNull())
    assert bad.count() == 0
    events.unpersist()
