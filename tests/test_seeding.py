"""A generated web-shop database has the asked sizes and passes every constraint check."""

from __future__ import annotations

from opsdeck.operators import quality as q
from opsdeck.operators.changes import table_checksum
from opsdeck.operators.seeding import rows_at
from opsdeck.plans.seeding import SHOP_NAMES, seed_ecom


def test_seed_sizes_and_checks(spark, sf001, tmp_path):
    out = str(tmp_path / "seed")
    counts = {r.table_name: r.n for r in seed_ecom(spark, sf001, scale=0.02, seed=4, out=out).collect()}
    for name, n in rows_at(0.02).items():
        assert counts[SHOP_NAMES.get(name, name)] == n
    tables = {name: spark.read.parquet(f"{out}/{name}.parquet")
              for name in ["shop_customers", "shop_products", "shop_categories", "product_categories",
                           "shop_orders", "order_lines", "product_reviews"]}
    assert counts["categories"] == tables["shop_categories"].count()
    assert q.check_unique(tables).count() == 0
    assert q.check_foreign_keys(tables).count() == 0
    assert q.check_types(tables).count() == 0
    assert q.check_row_rules(tables["product_reviews"]).count() == 0


def test_same_seed_same_rows(spark, sf001, tmp_path):
    a = seed_ecom(spark, sf001, scale=0.01, seed=9, out=str(tmp_path / "a"))
    b = seed_ecom(spark, sf001, scale=0.01, seed=9, out=str(tmp_path / "b"))
    assert sorted(a.collect()) == sorted(b.collect())
    for name in ["shop_orders", "order_lines", "shop_customers"]:
        x = table_checksum(spark.read.parquet(str(tmp_path / "a" / f"{name}.parquet"))).first()
        y = table_checksum(spark.read.parquet(str(tmp_path / "b" / f"{name}.parquet")).repartition(3)).first()
        assert x == y


def test_seed_hotel(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from opsdeck.operators.seeding import HOTEL_BASE_ROWS, HOTEL_FIXED, HOTEL_REFERENCES
    from opsdeck.plans.seeding import seed_hotel
    from opsdeck.sources.tables import read_table
    out = str(tmp_path / "hotel")
    counts = {r.table_name: r.n for r in seed_hotel(spark, sf001, scale=0.03, seed=2, out=out).collect()}
    want = {**HOTEL_FIXED, **{t: round(v * 0.03) for t, v in HOTEL_BASE_ROWS.items()}}
    assert counts == want
    t = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in counts}
    for child, col, parent, key in HOTEL_REFERENCES:
        orphans = t[child].where(F.col(col).isNotNull()).join(t[parent].select(F.col(key).alias(col)), col, "left_anti")
        assert orphans.count() == 0, (child, col)
    assert t["reviews"].where(~F.col("rating").between(1, 5)).count() == 0
    for name, col in [("guests", "email"), ("reservations", "reservation_code"), ("invoices", "invoice_number"),
                      ("rooms", "room_number")]:
        assert t[name].select(col).distinct().count() == t[name].count()
    nations = {r.n_name for r in read_table(spark, sf001, "nation").collect()}
    assert {r.nationality for r in t["guests"].select("nationality").distinct().collect()} <= nations


def _check_generated(spark, out, counts, want, references, unique):
    from pyspark.sql import functions as F
    assert counts == want
    t = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in counts}
    for child, col, parent, key in references:
        orphans = t[child].where(F.col(col).isNotNull()).join(t[parent].select(F.col(key).alias(col)), col, "left_anti")
        assert orphans.count() == 0, (child, col)
    for name, col in unique:
        assert t[name].select(col).distinct().count() == t[name].count(), (name, col)
    return t


def test_seed_hrm(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from opsdeck.operators.seeding import HRM_BASE_ROWS, HRM_FIXED, HRM_REFERENCES
    from opsdeck.plans.seeding import seed_hrm
    from opsdeck.sources.tables import read_table
    out = str(tmp_path / "hrm")
    counts = {r.table_name: r.n for r in seed_hrm(spark, sf001, scale=0.02, seed=1, out=out).collect()}
    want = {**HRM_FIXED, **{k: round(v * 0.02) for k, v in HRM_BASE_ROWS.items()}}
    t = _check_generated(spark, out, counts, want, HRM_REFERENCES,
                         [("employees_hrm", "employee_code"), ("employees_hrm", "email")])
    assert t["performance_reviews"].where(~F.col("rating").between(1, 5)).count() == 0
    regions = {r.r_name for r in read_table(spark, sf001, "region").collect()}
    assert {r.name for r in t["organizations"].collect()} <= regions


def test_seed_erp(spark, sf001, tmp_path):
    from opsdeck.operators.seeding import ERP_BASE_ROWS, ERP_FIXED, ERP_REFERENCES
    from opsdeck.plans.seeding import seed_erp
    out = str(tmp_path / "erp")
    counts = {r.table_name: r.n for r in seed_erp(spark, sf001, scale=0.01, seed=1, out=out).collect()}
    want = {**ERP_FIXED, **{k: round(v * 0.01) for k, v in ERP_BASE_ROWS.items()}}
    _check_generated(spark, out, counts, want, ERP_REFERENCES,
                     [("departments", "code"), ("projects", "code"), ("accounts", "number")])


def test_seed_store(spark, sf001, tmp_path):
    from opsdeck.operators.seeding import STORE_BASE_ROWS, STORE_FIXED, STORE_REFERENCES
    from opsdeck.plans.seeding import seed_store
    out = str(tmp_path / "store")
    counts = {r.table_name: r.n for r in seed_store(spark, sf001, scale=0.01, seed=1, out=out).collect()}
    want = {**STORE_FIXED, **{k: round(v * 0.01) for k, v in STORE_BASE_ROWS.items()}}
    _check_generated(spark, out, counts, want, STORE_REFERENCES,
                     [("products_store", "sku"), ("product_variants", "barcode"),
                      ("sales_transactions", "receipt_number")])


def test_codes_are_never_cut(spark):
    from opsdeck.operators.seeding import code
    row = spark.range(123456789, 123456790).withColumnRenamed("id", "k").select(code("X-", "k", 4).alias("c")).first()
    assert row.c == "X-123456789"
