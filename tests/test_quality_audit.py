"""The audit's counts agree with the separate checks run on the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from opsdeck.operators import quality as q
from opsdeck.plans.quality import shop_tables


def test_audit_counts_match_each_check(spark, odd_dir):
    tables = shop_tables(spark, odd_dir)
    # Two customers stored twice: their ids and emails become duplicated values.
    extra = tables["shop_customers"].orderBy("customer_id").limit(2)
    tables["shop_customers"] = tables["shop_customers"].unionByName(extra)
    found = q.violations(tables).cache()
    got = {(r.table_name, r.rule): (r.n, r.rows_quarantined) for r in q.audit_counts(tables, found).collect()}

    want_n = {}
    for r in q.check_unique(tables).groupBy("table_name").count().collect():
        want_n[(r.table_name, "unique")] = r["count"]
    for r in q.check_foreign_keys(tables).groupBy("table_name").count().collect():
        want_n[(r.table_name, "foreign_key")] = r["count"]
    for r in q.check_types(tables).groupBy("table_name").count().collect():
        want_n[(r.table_name, "length")] = r["count"]
    n_range = q.check_row_rules(tables["product_reviews"]).count()
    if n_range:
        want_n[("product_reviews", "range")] = n_range
    assert {k: v[0] for k, v in got.items()} == want_n
    assert want_n[("shop_customers", "unique")] >= 2

    rows = {(r.table_name, r.rule): r.n for r in
            found.groupBy("table_name", "rule").agg(F.count_distinct("row_key").alias("n")).collect()}
    assert {k: v[1] for k, v in got.items()} == rows
