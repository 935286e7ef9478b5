"""Per-database write batches: one outcome per request and routine, failures explained."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from opsdeck.plans import batches
from opsdeck.sources.tables import read_table

FEEDS = {
    "hotel_write_batch": {"hotel_update_reservation": "ecom_update_order", "hotel_update_housekeeping": "ecom_update_order",
                          "hotel_create_review": "ecom_create_review", "hotel_delete_review": "ecom_delete_review",
                          "hotel_delete_cancellation": "ecom_advance_orders"},
    "erp_write_batch": {"erp_update_timesheet": "ecom_update_review", "erp_create_project": "ecom_create_product",
                        "erp_update_employee": "ecom_create_product", "erp_delete_timesheet": "ecom_delete_review",
                        "erp_delete_leave": "ecom_update_order"},
    "hrm_write_batch": {"hrm_update_employee": "ecom_update_order", "hrm_delete_enrollment": "ecom_update_order",
                        "hrm_create_attendance": "ecom_create_review", "hrm_delete_attendance": "ecom_delete_review"},
    "store_write_batch": {"dept_update_movement": "ecom_update_review", "dept_delete_promotion": "ecom_create_review",
                          "dept_update_product": "ecom_create_product", "dept_delete_movement": "ecom_delete_review"},
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(FEEDS))
def test_one_outcome_per_request_and_routine(spark, data_dir, tmp_path, folder, job):
    root = os.path.join(data_dir, folder)
    got = getattr(batches, job)(spark, root, out=str(tmp_path / job)).cache()
    counts = {r.routine: r["count"] for r in got.groupBy("routine").count().collect()}
    reqs = read_table(spark, root, "write_requests")
    for routine, op in FEEDS[job].items():
        want = reqs.where(F.col("op") == op).select("seq").distinct().count()
        assert counts.get(routine, 0) == want, routine
    assert got.groupBy("seq", "routine").count().where("count > 1").count() == 0
    assert got.where(~F.col("success") & F.col("error").isNull()).count() == 0
    got.unpersist()
