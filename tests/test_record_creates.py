"""Laws of the routines that create rows of the hotel, ERP, HR and store databases."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsdeck.functions.codes import shuffled, suffixed_codes, unshuffled
from opsdeck.functions.ids import number_rows
from opsdeck.plans import records

REQUEST = "seq long, ts timestamp_ntz, db string, op string, employee_id long, project_task_id long, inventory_id long, quantity int, hours decimal(5,2)"
STORED = "row_id long, table_name string, parent_id long, email string, status string"


def test_a_million_shuffled_numbers_never_repeat_and_can_be_undone(spark):
    codes = spark.range(1_000_000).select("id", shuffled(F.col("id"), 6, 5).alias("code"))
    found = codes.agg(F.count_distinct("code"), F.min("code"), F.max("code"), F.count_if(unshuffled(F.col("code"), 6, 5) != F.col("id"))).first()
    assert tuple(found) == (1_000_000, 0, 999_999, 0)
    assert codes.where("code between id - 1000 and id + 1000").count() < 10_000


@pytest.mark.parametrize("width", [1, 3])
def test_every_free_suffix_is_used_and_no_taken_one(spark, width):
    free = 10 ** width - 4
    wanted = spark.createDataFrame([(k, "a\\b") for k in range(free)] + [(9999, "c")], "seq long, base string")
    taken = [f"a\\b-{k:0{width}d}" for k in (0, 3, 4, 9)]
    got = [r.code for r in suffixed_codes(wanted, spark.createDataFrame([(t,) for t in [*taken, *taken, "a\\b", "c", "c-x"]], "code string"), width, 1).collect()]
    assert len(got) == len(set(got)) == free + 1 and not set(got) & set(taken)
    assert all(re.fullmatch(rf"(a\\b|c)-\d{{{width}}}", c) for c in got)


def test_numbers_follow_the_order_however_sparse_the_keys(spark):
    rows = spark.range(0, 5000).select((F.col("id") * F.lit(10 ** 14)).alias("key")).repartition(7)
    assert [r.idx for r in number_rows(rows, ["key"], start=3).sort("key").collect()] == list(range(3, 5003))


@pytest.fixture
def shop(spark, tmp_path):
    """A writer of small made-up requests and stored rows."""

    def write(op: str, stored: list[tuple], n: int = 300, **given) -> str:
        names = [c.split()[0] for c in REQUEST.split(", ")]
        asked = [tuple({"seq": k, "ts": dt.datetime(2026, 5, 1, 23, 30), "db": "x", "op": op, **given}.get(c) for c in names) for k in range(n)]
        spark.createDataFrame([*asked, asked[0]], REQUEST).write.parquet(f"{tmp_path}/routine_requests.parquet")
        spark.createDataFrame(stored, STORED).write.parquet(f"{tmp_path}/stored_rows.parquet")
        return str(tmp_path)

    return write


def test_employees_join_departments_of_their_company(spark, shop):
    stored = [(1, "companies", None, None, None), (2, "companies", None, None, None), (3, "companies", None, None, None),
              (10, "departments", 1, None, None), (11, "departments", 1, None, None), (12, "departments", 2, None, None),
              (50, "employees", 10, "load.emp.123456789012345@erp.com", None)]
    rows = records.erp_create_employee(spark, shop("erp_create_employee", stored)).collect()
    hired = [r for r in rows if r.employee_id is not None]
    assert len(rows) == 300 and 50 < 300 - len(hired) < 150  # the third company has no department
    assert {(r.company_id, r.dept_id) for r in hired} == {(1, 10), (1, 11), (2, 12)}
    assert len({r.email for r in hired}) == len({r.employee_id for r in hired}) == len(hired) and min(r.employee_id for r in hired) > 50
    assert all(re.fullmatch(r"load\.emp\.\d{16}@erp\.com", r.email) and 30_000 <= r.salary <= 150_000 and r.status == "active" for r in hired)
    assert all(r[1:] == (None,) * 6 for r in rows if r.employee_id is None)


def test_sales_name_stock_of_their_product(spark, shop):
    stored = [(k, "products_store", None, None, None) for k in (1, 2, 3)] + [(k, "inventory_store", 1 if k < 190 else 2, None, None) for k in range(100, 200)]
    rows = records.dept_create_sale(spark, shop("dept_create_sale", stored)).collect()
    assert len(rows) == 300 == len({r.movement_id for r in rows}) and {r.product_id for r in rows} == {1, 2, 3}
    for r in rows:
        assert {1: r.inventory_id in range(100, 190), 2: r.inventory_id in range(190, 200), 3: r.inventory_id is None}[r.product_id]
        assert 1 <= r.quantity <= 4
    assert len({r.inventory_id for r in rows if r.product_id == 1}) > 30


def test_receipts_are_unique_and_an_unstaffed_shop_sells_as_employee_one(spark, shop):
    rows = records.dept_create_sale_transaction(spark, shop("dept_create_sale_transaction", [(7, "stores", None, None, None)])).collect()
    assert len({r.receipt_number for r in rows}) == 300 and {(r.store_id, r.employee_id) for r in rows} == {(7, 1)}
    assert all(re.fullmatch(r"RCPT-LOAD-\d{8}", r.receipt_number) and Decimal(11) <= r.total_amount <= Decimal(540) for r in rows)


def test_each_confirmed_stay_moves_once(spark, shop):
    stored = [(k, "reservations", None, None, "confirmed" if k < 40 else "Confirmed") for k in range(60)]
    rows = records.hotel_advance_reservations(spark, shop("hotel_advance_reservations", stored, 50)).collect()
    moved = {r.seq: r.reservation_id for r in rows if r.reservation_id is not None}
    assert sorted(moved) == list(range(40)) and sorted(moved.values()) == list(range(40))
    assert all((r.new_status is None) == (r.reservation_id is None) for r in rows) and len(rows) == 50


def test_timesheets_draw_what_is_not_given(spark, shop):
    stored = [(k, "employees", None, None, None) for k in (1, 2)] + [(k, "project_tasks", None, None, None) for k in (5, 6)]
    rows = records.erp_create_timesheet(spark, shop("erp_create_timesheet", stored, employee_id=2)).collect()
    assert all(r.accepted and r.employee_id == 2 and r.work_date == dt.date(2026, 5, 1) and r.hours is None for r in rows)
    assert {r.task_id for r in rows} == {5, 6} and len({r.timesheet_id for r in rows}) == 300


@pytest.mark.parametrize("op", ["hrm_create_training", "hrm_create_leave", "dept_create_promotion", "dept_create_sale_transaction"])
def test_nothing_is_created_without_parents(spark, shop, op):
    assert getattr(records, op)(spark, shop(op, [(1, "rooms", None, None, None), (2, "leave_policies", None, None, None)], 3)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_requests_create_within_their_ranges(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    asked, top = spark.read.parquet(f"{root}/routine_requests.parquet"), spark.read.parquet(f"{root}/stored_rows.parquet").agg(F.max("row_id")).first()[0]
    checks = {
        "hotel_create_reservation": ("reservation_id", lambda r, q: 0 <= (r.check_in - q.ts.date()).days <= 30 and 31 <= (r.check_out - q.ts.date()).days <= 61 and r.num_guests == q.quantity),
        "hrm_create_training": ("program_id", lambda r, q: 4 <= r.duration_hours <= 40 and re.fullmatch(r"Load Training [1-9]\d{0,2}", r.program_name)),
        "hrm_create_leave": ("leave_id", lambda r, q: r.start_date == q.ts.date() and 1 <= (r.end_date - r.start_date).days == r.total_days <= 5),
        "dept_create_promotion": ("promotion_id", lambda r, q: r.end_date - r.start_date == dt.timedelta(30) and r.start_date == q.ts and 5 <= r.discount_value <= 50),
    }
    for op, (key, holds) in checks.items():
        want = {q.seq: q for q in asked.where(F.col("op") == op).distinct().collect()}
        rows = getattr(records, op)(spark, root).collect()
        assert sorted(r.seq for r in rows) == sorted(want), op
        assert len({r[key] for r in rows}) == len(rows) and all(r[key] > top and holds(r, want[r.seq]) for r in rows), op
