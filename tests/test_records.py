"""Writes over stored rows, with small requests made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opsdeck.functions.draws import money_between
from opsdeck.operators import changes, reads, routines
from opsdeck.operators import records as r
from opsdeck.plans import quality, records

STORED = "row_id long, table_name string, status string, end_date date"


def test_creates_reject_unknown_parents_and_keep_null_ones(spark):
    stored = spark.createDataFrame([(5, "rooms", None, None), (9, "other", None, None)], STORED)
    asked = spark.createDataFrame([(1, 5), (2, 9), (3, None)], "seq long, room_id long")
    checked = r.check_parents(asked, {"room_id": r.rows_of(stored, "rooms").select("row_id")})
    rows = {x.seq: x for x in r.create_rows(checked, stored, "task_id", {"room_id": F.col("room_id")}).collect()}
    assert [rows[k].accepted for k in (1, 2, 3)] == [True, False, True]
    assert rows[2].task_id is None and len({rows[1].task_id, rows[3].task_id}) == 2 and min(rows[1].task_id, rows[3].task_id) > 9


def test_first_delete_of_a_task_returns_it(spark):
    tasks = r.rows_of(spark.createDataFrame([(5, "housekeeping_tasks", "done", None), (6, "housekeeping_tasks", None, None)], STORED), "housekeeping_tasks", "task_id")
    asked = spark.createDataFrame([(2, 5), (1, 5), (3, None), (4, 77)], "seq long, task_id long")
    outcomes, left = r.delete_tasks(tasks, asked)
    assert {x.seq: x.returned_id for x in outcomes.collect()} == {1: 5, 2: None, 3: None, 4: None}
    assert [x.task_id for x in left.collect()] == [6]


def test_last_status_wins_even_when_null(spark):
    day = dt.date(2026, 5, 1)
    rows = r.rows_of(spark.createDataFrame([(1, "training_enrollments", "enrolled", day), (2, "training_enrollments", "enrolled", None)], STORED),
                     "training_enrollments", "enrollment_id")
    asked = spark.createDataFrame([(1, 1, "completed"), (2, 1, None), (3, None, "x")], "seq long, enrollment_id long, status string")
    assert {x.enrollment_id: (x.status, x.completion_date) for x in r.set_enrollment_status(rows, asked).collect()} == {1: (None, day), 2: ("enrolled", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_answer_every_request_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    asked = spark.read.parquet(f"{root}/routine_requests.parquet")
    for job in (records.hotel_create_housekeeping, records.hotel_delete_housekeeping, records.hrm_create_enrollment, records.dept_create_movement):
        want = {x.seq for x in asked.where(asked.op == job.__name__).select("seq").distinct().collect()}
        got = [x.seq for x in job(spark, root).select("seq").collect()]
        assert sorted(want) == sorted(got), job.__name__


def test_daily_sales_count_each_order_once(spark):
    day = dt.datetime(2026, 5, 1, 10)
    orders = spark.createDataFrame([(1, day, 10.0, 1.0, None), (2, day, None, 1.0, 2.0), (3, None, 5.0, 1.0, 1.0)],
                                   "order_id long, order_date timestamp_ntz, total_amount double, tax_amount double, discount_amount double")
    lines = spark.createDataFrame([(1, 2), (1, None), (1, 3), (9, 7)], "order_id long, quantity int")
    row, = r.daily_sales(orders, lines).collect()
    assert (row.total_transactions, float(row.total_sales), float(row.avg_transaction_value), row.item_count) == (2, 10.0, 5.0, 5)


def test_checksum_sees_a_value_that_moves_between_columns(spark):
    sums = [changes.table_checksum(spark.createDataFrame([row], "a string, b string")).first().checksum for row in (("x", None), (None, "x"))]
    assert sums[0] != sums[1]


def test_money_never_reaches_its_upper_end(spark):
    drawn = spark.range(100_000).select(money_between(1, "t", 0.0, 0.05, "id").alias("m"))
    assert {float(x.m) for x in drawn.distinct().collect()} == {0.0, 0.01, 0.02, 0.03, 0.04}


def test_references_reach_past_32_bits(spark):
    from opsdeck.operators.seeding import _ref
    assert spark.range(100).select(_ref(1, "t", 3_000_000_000, "id").alias("r")).where("r > 2147483647").count() > 0


def test_kept_changes_keep_their_row_image(spark):
    log = spark.createDataFrame([(1, dt.datetime(2026, 5, 9), "d", "t", "I", 1, "{}")], "seq long, ts timestamp_ntz, db string, table_name string, op string, key long, row string")
    assert changes.expire_changes(log, dt.datetime(2026, 5, 9))[0].first().row == "{}"


def test_unreadable_target_is_left_alone(spark, sf001, tmp_path):
    (tmp_path / "shop_orders.parquet").mkdir()
    (tmp_path / "shop_orders.parquet" / "part-0.parquet").write_text("not a table")  # deliberately corrupt
    with pytest.raises(Exception):
        quality.guarded_table_load(spark, sf001, str(tmp_path), ["shop_orders"])
    assert len(list((tmp_path / "shop_orders.parquet").glob("*.parquet"))) == 1


def test_shop_reads_on_small_tables(spark):
    products = spark.createDataFrame([(1, "cup", 2.0), (2, "pen", 1.0)], "product_id long, name string, unit_price double")
    links = spark.createDataFrame([(1, 7), (1, 8)], "product_id long, category_id long")
    categories = spark.createDataFrame([(7, "Kitchen")], "category_id long, name string")
    assert sorted((x.product_id, x.category) for x in reads.ecom_read_product(products, links, categories).collect()) == [
        (1, "Kitchen"), (1, "Uncategorized"), (2, "Uncategorized")]
    customers = spark.createDataFrame([(4, "Ann", "Lee", "a@x"), (5, "Bo", "Ek", "b@x")], "customer_id long, first_name string, last_name string, email string")
    orders = spark.createDataFrame([(10, 4, "N1", "new", 3.0), (11, 4, "N2", "new", None), (12, 99, "N3", "new", 1.0)],
                                   "order_id long, customer_id long, order_number string, status string, total_amount double")
    lines = spark.createDataFrame([(10,), (10,)], "order_id long")
    assert sorted((x.order_id, x.customer, x.item_count) for x in reads.ecom_read_order(orders, customers, lines).collect()) == [(10, "Ann Lee", 2), (11, "Ann Lee", 0)]
    assert sorted((x.customer_id, x.recent_orders, float(x.total_spent)) for x in reads.ecom_read_customer(customers, orders).collect()) == [(4, 2, 3.0), (5, 0, 0.0)]


def test_hot_parent_sends_its_key_once(spark):
    parents = spark.createDataFrame([(1,), (2,)], "pid long")
    asked = spark.createDataFrame([(1, 1), (2, 2)], "seq long, target_id long")
    outcomes, left = routines.delete_unless_referenced(parents, "pid", spark.range(1000).selectExpr("1L as ref"), "ref", asked)
    assert {x.seq: x.refused for x in outcomes.collect()} == {1: True, 2: False} and [x.pid for x in left.collect()] == [1]
