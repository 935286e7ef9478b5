"""Write routines of the other business databases match their reference SQL."""

from __future__ import annotations

import os

import pytest

from opsdeck.plans import routines as r

from .duck import compare

PAIRS = {
    "hotel_update_reservation": (r.hotel_update_reservation, r.RESERVATION_UPDATE_SQL),
    "hrm_update_employee": (r.hrm_update_employee, r.HR_EMPLOYEE_UPDATE_SQL),
    "erp_update_employee": (r.erp_update_employee, r.ERP_SALARY_UPDATE_SQL),
    "dept_update_product": (r.dept_update_product, r.STORE_PRICE_UPDATE_SQL),
    "erp_update_timesheet": (r.erp_update_timesheet, r.TIMESHEET_APPROVAL_SQL),
    "dept_update_movement": (r.dept_update_movement, r.MOVEMENT_NOTES_SQL),
    "hotel_update_housekeeping": (r.hotel_update_housekeeping, r.HOUSEKEEPING_SQL),
    "hrm_delete_enrollment": (r.hrm_delete_enrollment, r.ENROLLMENT_DELETE_SQL),
    "dept_delete_promotion": (r.dept_delete_promotion, r.PROMOTION_DELETE_SQL),
    "ecom_delete_cart": (r.ecom_delete_cart, r.CART_DELETE_SQL),
    "hrm_create_attendance": (r.hrm_create_attendance, r.ATTENDANCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_routine_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job, sql = PAIRS[name]
    ok, msg = compare(job(spark, root), root, sql)
    assert ok, msg


def test_notes_keep_order_across_chunks(spark):
    from pyspark.sql import functions as F
    from opsdeck.operators.routines import ordered_notes
    reqs = spark.range(0, 50).select(F.lit(7).alias("k"), (F.col("id") * 13 % 50).alias("seq"))
    got = ordered_notes(reqs, "k", F.concat(F.lit("|"), F.col("seq").cast("string")), chunk=4).first()["notes"]
    assert got == "".join(f"|{i}" for i in range(50))


def test_cart_items_of_requested_carts_are_removed(spark, sf001, tmp_path):
    out = str(tmp_path / "cart")
    outcomes = r.ecom_delete_cart(spark, sf001, out)
    from opsdeck.sources.tables import read_table
    from opsdeck.operators.writes import requests_of
    asked = {row.target_id for row in requests_of(read_table(spark, sf001, "write_requests"), "ecom_update_order")
             .select("target_id").collect() if row.target_id is not None}
    items = spark.read.parquet(f"{out}/cart_items")
    assert items.where(items.order_id.isin(list(asked))).count() == 0
    returned = {row.returned_id for row in outcomes.collect() if row.returned_id is not None}
    carts = spark.read.parquet(f"{out}/carts")
    assert carts.where(carts.cart_id.isin(list(returned))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_projects_have_unique_codes_and_three_tasks(spark, data_dir, tmp_path, folder):
    import re
    from opsdeck.sources.tables import read_table
    root = os.path.join(data_dir, folder)
    out = str(tmp_path / "p")
    rows = r.erp_create_project(spark, root, out=out).collect()
    nations = {x.n_nationkey for x in read_table(spark, root, "nation").collect()}
    assert len({x.code for x in rows}) == len(rows) == len({x.project_id for x in rows})
    for x in rows:
        assert re.fullmatch(r"PRJ-\d+-\d{4}(-\d{3})?", x.code) and x.company_id in nations
        assert x.status == "planning" and x.task_count == 3
    tasks = spark.read.parquet(f"{out}/tasks")
    assert tasks.count() == 3 * len(rows)
    assert tasks.groupBy("project_id").count().where("count != 3").count() == 0


def test_clashing_codes_get_suffixes(spark):
    from opsdeck.operators.routines import unique_codes
    base = spark.createDataFrame([(i, "PRJ-1-0001" if i < 40 else f"PRJ-2-{i:04d}") for i in range(60)], "seq long, base string")
    # 39 requests must share 100 two-digit suffixes, so several rounds are needed.
    codes = unique_codes(base, seed=1, width=2)
    got = {x.seq: x.code for x in codes.collect()}
    assert len(got) == 60 and len(set(got.values())) == 60
    assert got[0] == "PRJ-1-0001"
