"""Jobs over the stored rows of the hotel, HR and store databases, and over node attempts and daily sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import int_between, money_between, pick
from ..operators import records as r
from ..operators.orders import pick_existing, take_distinct
from ..operators.relational import pick_child
from ..operators.writes import requests_of
from ..sources.tables import read_table
from .storage import run_folder, write_new


def _inputs(spark: SparkSession, root: str, op: str) -> tuple[DataFrame, DataFrame]:
    return requests_of(read_table(spark, root, "routine_requests"), op), read_table(spark, root, "stored_rows")


def _written(spark: SparkSession, root: str, job: str, table: DataFrame) -> DataFrame:
    return spark.read.parquet(write_new(table, f"{run_folder(spark, job, root)}/{job}"))


def hotel_create_housekeeping(spark: SparkSession, root: str) -> DataFrame:
    """Create a pending housekeeping task per request; requests for unknown rooms are rejected."""
    asked, stored = _inputs(spark, root, "hotel_create_housekeeping")
    checked = r.check_parents(asked, {"room_id": r.rows_of(stored, "rooms").select("row_id")})
    return _written(spark, root, "housekeeping_added", r.create_rows(checked, stored, "task_id", {
        "room_id": F.col("room_id"), "assigned_to": F.col("assigned_to"), "task_type": F.col("task_type"), "status": F.lit("pending")}))


def hotel_delete_housekeeping(spark: SparkSession, root: str) -> DataFrame:
    """Delete housekeeping tasks by id; the tasks left are written next to the outcomes."""
    asked, stored = _inputs(spark, root, "hotel_delete_housekeeping")
    outcomes, left = r.delete_tasks(r.rows_of(stored, "housekeeping_tasks", "task_id"), asked)
    _written(spark, root, "housekeeping_left", left)
    return _written(spark, root, "housekeeping_deleted", outcomes)


def hrm_create_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Enrol employees in training programs; unknown programs and employees are rejected."""
    asked, stored = _inputs(spark, root, "hrm_create_enrollment")
    checked = r.check_parents(asked, {"program_id": r.rows_of(stored, "training_programs").select("row_id"),
                                      "hrm_employee_id": r.rows_of(stored, "employees_hrm").select("row_id")})
    return _written(spark, root, "enrollments_added", r.create_rows(checked, stored, "enrollment_id", {
        "program_id": F.col("program_id"), "employee_id": F.col("hrm_employee_id"), "status": F.col("status"), "enrolled_at": F.col("ts")}))


def hrm_update_enrollment(spark: SparkSession, root: str) -> DataFrame:
    """Write the enrollment table after all status requests."""
    asked, stored = _inputs(spark, root, "hrm_update_enrollment")
    return _written(spark, root, "enrollments", r.set_enrollment_status(r.rows_of(stored, "training_enrollments", "enrollment_id"), asked))


def dept_create_movement(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Record a stock movement per request, for the given stock row or a random one; the stock itself stays."""
    asked, stored = _inputs(spark, root, "dept_create_movement")
    stock = r.rows_of(stored, "inventory_store").select("row_id")
    drawn = pick_existing(r.check_parents(asked, {"inventory_id": stock}), stock, "row_id", seed, "movement_stock", "drawn")
    return _written(spark, root, "movements_added", r.create_rows(drawn, stored, "movement_id", {
        "inventory_id": F.coalesce("inventory_id", "drawn"), "movement_type": F.col("movement_type"), "quantity": F.col("quantity"),
        "reference_type": F.col("reference_type"), "notes": F.lit("Load test movement")}))


def hotel_create_reservation(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A confirmed reservation per request for a random guest: arrival within a month, departure in the month after."""
    asked, stored = _inputs(spark, root, "hotel_create_reservation")
    drawn = pick_existing(asked, r.rows_of(stored, "guests"), "row_id", seed, "stay_guest", "guest_id")
    day = F.to_date("ts")
    return _written(spark, root, "reservations_added", r.new_rows(drawn, stored, "reservation_id", {
        "guest_id": F.col("guest_id"), "check_in": F.date_add(day, int_between(seed, "stay_from", 0, 30, "seq")),
        "check_out": F.date_add(day, int_between(seed, "stay_to", 31, 61, "seq")), "status": F.lit("confirmed"),
        "num_guests": F.col("quantity"), "source": F.lit("load_test")}))


def hotel_advance_reservations(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Each request moves another random confirmed reservation on; the whole reservation table is written after the batch."""
    asked, stored = _inputs(spark, root, "hotel_advance_reservations")
    stays = r.rows_of(stored, "reservations", "reservation_id")
    taken = take_distinct(asked, stays.where("status = 'confirmed'"), "reservation_id", seed, "stay_advance")
    status = F.when(F.col("reservation_id").isNotNull(), pick(seed, "stay_status", ["checked_in", "checked_out", "cancelled"], "seq"))
    outcomes = _written(spark, root, "reservations_advanced", taken.select("seq", "reservation_id", status.alias("new_status")))
    moved = outcomes.where("reservation_id is not null").select("reservation_id", "new_status")
    _written(spark, root, "reservations", stays.join(moved, "reservation_id", "left")
             .withColumn("status", F.coalesce("new_status", "status")).drop("new_status"))
    return outcomes


def erp_create_timesheet(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """An unapproved timesheet entry per request, for the given employee and task or random ones; unknown ones are rejected."""
    asked, stored = _inputs(spark, root, "erp_create_timesheet")
    people, tasks = (r.rows_of(stored, t).select("row_id") for t in ("employees", "project_tasks"))
    drawn = r.check_parents(asked, {"employee_id": people, "project_task_id": tasks})
    drawn = pick_existing(drawn, people, "row_id", seed, "sheet_employee", "any_employee")
    drawn = pick_existing(drawn, tasks, "row_id", seed, "sheet_task", "any_task")
    return _written(spark, root, "timesheets_added", r.create_rows(drawn, stored, "timesheet_id", {
        "employee_id": F.coalesce("employee_id", "any_employee"), "task_id": F.coalesce("project_task_id", "any_task"), "work_date": F.to_date("ts"),
        "hours": F.col("hours"), "description": F.lit("Load test entry"), "approved": F.lit(False)}))


def erp_create_employee(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """An active employee per request in a random department of a random company; a company without departments hires nobody."""
    asked, stored = _inputs(spark, root, "erp_create_employee")
    drawn = pick_existing(asked, r.rows_of(stored, "companies"), "row_id", seed, "hire_company", "company_id")
    departments = r.rows_of(stored, "departments", "dept").select("dept", F.col("parent_id").alias("company_id"))
    drawn = pick_child(drawn, departments, "company_id", "dept", seed, "hire_department", "dept_id").withColumn("accepted", F.col("dept_id").isNotNull())
    hired = r.create_rows(drawn, stored, "employee_id", {
        "company_id": F.col("company_id"), "dept_id": F.col("dept_id"), "email": r.unused_addresses(F.col("employee_id"), stored, seed),
        "salary": money_between(seed, "hire_salary", 30_000, 150_000.01, "seq", precision=12), "status": F.lit("active")})
    return _written(spark, root, "employees_added", hired.drop("accepted"))


def hrm_create_training(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """An active online training program per request at a random organization; none without organizations."""
    asked, stored = _inputs(spark, root, "hrm_create_training")
    drawn = pick_existing(asked, r.rows_of(stored, "organizations"), "row_id", seed, "training_org", "org_id").where("org_id is not null")
    return _written(spark, root, "training_added", r.new_rows(drawn, stored, "program_id", {
        "org_id": F.col("org_id"), "program_name": F.concat(F.lit("Load Training "), int_between(seed, "training_name", 1, 999, "seq").cast("string")),
        "duration_hours": int_between(seed, "training_hours", 4, 40, "seq"), "mode": F.lit("online"), "is_active": F.lit(True)}))


def hrm_create_leave(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A pending leave of one to five days per request, for a random employee under a random policy; none where either is missing."""
    asked, stored = _inputs(spark, root, "hrm_create_leave")
    drawn = pick_existing(asked, r.rows_of(stored, "employees_hrm"), "row_id", seed, "leave_employee", "drawn_employee")
    drawn = pick_existing(drawn, r.rows_of(stored, "leave_policies"), "row_id", seed, "leave_policy", "policy_id")
    day, days = F.to_date("ts"), int_between(seed, "leave_days", 1, 5, "seq")
    return _written(spark, root, "leave_added", r.new_rows(drawn.where("drawn_employee is not null and policy_id is not null"), stored, "leave_id", {
        "employee_id": F.col("drawn_employee"), "policy_id": F.col("policy_id"), "start_date": day, "end_date": F.date_add(day, days), "total_days": days,
        "reason": F.lit("Load test leave"), "status": F.lit("pending")}))


def dept_create_sale(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Sell a random product per request and book it as an outbound movement of any of its stock rows; the stock itself stays.

    Stock rows are numbered within their product in chunks, so a product with very many of them never meets in one task.
    """
    asked, stored = _inputs(spark, root, "dept_create_sale")
    drawn = pick_existing(asked.drop("inventory_id"), r.rows_of(stored, "products_store"), "row_id", seed, "sale_product", "product_id")
    stock = r.rows_of(stored, "inventory_store", "stock").select("stock", F.col("parent_id").alias("product_id"))
    drawn = pick_child(drawn, stock, "product_id", "stock", seed, "sale_stock", "inventory_id")
    return _written(spark, root, "sales_booked", r.new_rows(drawn, stored, "movement_id", {
        "product_id": F.col("product_id"), "inventory_id": F.col("inventory_id"), "quantity": int_between(seed, "sale_quantity", 1, 4, "seq"),
        "movement_type": F.lit("outbound"), "reference_type": F.lit("sale"), "notes": F.lit("Auto-generated sale")})
        .select("seq", "product_id", "movement_id", "inventory_id", "quantity", "movement_type", "reference_type", "notes"))


def dept_create_sale_transaction(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A completed sale per request at a random store by a random employee, with a receipt number of its own; none without stores."""
    asked, stored = _inputs(spark, root, "dept_create_sale_transaction")
    drawn = pick_existing(asked.drop("employee_id"), r.rows_of(stored, "stores"), "row_id", seed, "till_store", "store_id").where("store_id is not null")
    drawn = pick_existing(drawn, r.rows_of(stored, "employees_store"), "row_id", seed, "till_employee", "employee_id")
    return _written(spark, root, "sale_transactions_added", r.new_rows(drawn, stored, "transaction_id", {
        "store_id": F.col("store_id"), "employee_id": F.coalesce("employee_id", F.lit(1)),
        "subtotal": money_between(seed, "till_subtotal", 10, 500.01, "seq", precision=12), "tax_amount": money_between(seed, "till_tax", 1, 40.01, "seq"),
        "total_amount": money_between(seed, "till_total", 11, 540.01, "seq", precision=12),
        "payment_method": pick(seed, "till_payment", ["cash", "credit_card", "debit_card", "mobile_pay"], "seq"),
        "receipt_number": r.receipt_numbers(F.col("transaction_id"), stored, seed), "status": F.lit("completed")}))


def dept_create_promotion(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """A percentage promotion of 30 days per request at a random store; none without stores."""
    asked, stored = _inputs(spark, root, "dept_create_promotion")
    drawn = pick_existing(asked, r.rows_of(stored, "stores"), "row_id", seed, "promo_store", "store_id").where("store_id is not null")
    return _written(spark, root, "promotions_added", r.new_rows(drawn, stored, "promotion_id", {
        "store_id": F.col("store_id"), "promotion_name": F.concat(F.lit("Load Promo "), int_between(seed, "promo_name", 1, 999, "seq").cast("string")),
        "discount_type": F.lit("percent"), "discount_value": money_between(seed, "promo_value", 5, 50.01, "seq"),
        "min_purchase": money_between(seed, "promo_least", 10, 100.01, "seq"), "start_date": F.col("ts"),
        "end_date": F.col("ts") + F.expr("interval 30 days"), "is_active": F.lit(True)}))


def hotel_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals, stays and guests for every night with a guest."""
    return r.hotel_occupancy(r.rows_of(read_table(spark, root, "stored_rows"), "reservations"))


def daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write sales, tax, discounts and items sold per day."""
    return _written(spark, root, "daily_sales", r.daily_sales(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines")))


def node_failover_report(spark: SparkSession, root: str) -> DataFrame:
    """How calls on server nodes ended after up to three tries."""
    return r.failover_report(read_table(spark, root, "node_attempts"))
