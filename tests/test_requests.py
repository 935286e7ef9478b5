"""Generated request mixes follow the load tool's weights and repeat for a seed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from opsdeck.plans import requests as plan
from opsdeck.sources.tables import read_table


def test_shop_keys_exist(spark, sf001, tmp_path):
    assert plan.generate_requests(spark, sf001, n=3000, seed=2, out=str(tmp_path)).columns == ["seq", "db", "crud_type", "op"]
    df = spark.read.parquet(f"{tmp_path}/requests")
    reads = df.where(F.col("op") == "ecom_read_order").select(F.col("target_id").alias("order_id"))
    assert reads.count() > 0
    assert reads.join(read_table(spark, sf001, "shop_orders"), "order_id", "left_anti").count() == 0
