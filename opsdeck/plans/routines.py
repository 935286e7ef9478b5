"""Write routines of the hotel, ERP, HR and store databases, run on web-shop stand-in tables.

The five databases share one request log (``write_requests``); each routine
maps a web-shop table onto its own (orders for reservations, products for
employees, reviews for timesheets, ...), applies its requests set-at-a-time,
writes the changed table into a fresh folder under the shared store and
returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import routines as r
from ..operators.writes import delete_by_id, last_value, requests_of
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .storage import run_folder, write_new


def _requests(spark, root, op):
    return requests_of(read_table(spark, root, "write_requests"), op)


def _store(spark, df: DataFrame, job: str, root: str, name: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, job, root)
    write_new(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def hotel_update_reservation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reservation statuses set in bulk, the last request per reservation winning."""
    res = read_table(spark, root, "shop_orders", ["order_id", "status"]).withColumnRenamed("order_id", "reservation_id")
    done = r.set_last(res, "reservation_id", "status", _requests(spark, root, "ecom_update_order"), "status")
    return _store(spark, done, "hotel_update_reservation", root, "reservations", out)


def hrm_update_employee(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """HR employee statuses set in bulk; exit dates are left as stored."""
    emp = read_table(spark, root, "shop_orders", ["order_id", "status", "order_date"]).select(
        F.col("order_id").alias("employee_id"), "status", F.to_date("order_date").alias("exit_date"))
    done = r.set_last(emp, "employee_id", "status", _requests(spark, root, "ecom_update_order"), "status")
    return _store(spark, done.select("employee_id", "status", "exit_date"), "hrm_update_employee", root, "employees", out)


def erp_update_employee(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """ERP salaries set by sku match; requests without a cost are rejected and reported."""
    emp = read_table(spark, root, "shop_products", ["product_id", "sku", "cost_price"]).select(
        F.col("product_id").alias("employee_id"), "sku", F.col("cost_price").alias("salary"))
    reqs = _requests(spark, root, "ecom_create_product")
    done, rejected = r.set_by_match(emp, "sku", "salary", reqs, "sku", "cost", F.col("cost").isNotNull())
    out = out or run_folder(spark, "erp_update_employee", root)
    write_new(rejected.withColumn("reason", F.lit("salary is NULL")), f"{out}/rejected")
    return _store(spark, done.select("employee_id", "salary"), "erp_update_employee", root, "employees", out)


def dept_update_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store prices set by sku match; NULL or negative prices are rejected; no price history is written."""
    prod = read_table(spark, root, "shop_products", ["product_id", "sku", "unit_price"])
    reqs = _requests(spark, root, "ecom_create_product")
    done, rejected = r.set_by_match(prod, "sku", "unit_price", reqs, "sku", "price", F.col("price") >= 0)
    out = out or run_folder(spark, "dept_update_product", root)
    write_new(rejected.withColumn("reason", F.when(F.col("price").isNull(), "price is NULL").otherwise("price is negative")),
              f"{out}/rejected")
    return _store(spark, done.select("product_id", "unit_price"), "dept_update_product", root, "products", out)


def erp_update_timesheet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unapproved timesheets named by a request become approved and marked reviewed, once."""
    ts = read_table(spark, root, "product_reviews", ["review_id", "is_verified", "title"]).select(
        F.col("review_id").alias("timesheet_id"), F.col("is_verified").alias("approved"),
        F.col("title").alias("description"))
    done, affected = r.approve_once(ts, "timesheet_id", "approved", "description",
                                    _requests(spark, root, "ecom_update_review"))
    out = out or run_folder(spark, "erp_update_timesheet", root)
    write_new(affected, f"{out}/outcomes")
    return _store(spark, done, "erp_update_timesheet", root, "timesheets", out)


def dept_update_movement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each request naming a stock movement appends an update note stamped with its time."""
    mv = read_table(spark, root, "product_reviews", ["review_id", "review_text"]).select(
        F.col("review_id").alias("movement_id"), F.col("review_text").alias("notes"))
    reqs = _requests(spark, root, "ecom_update_review").select("seq", "ts", "target_id")
    done = r.append_update_notes(mv, "movement_id", "notes", r._known(reqs, mv, "movement_id"))
    return _store(spark, done, "dept_update_movement", root, "movements", out)


def hotel_update_housekeeping(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Housekeeping statuses, completion times and update notes from a batch of requests."""
    tasks = read_table(spark, root, "shop_orders", ["order_id", "status"]).select(
        F.col("order_id").alias("task_id"), "status",
        F.lit(None).cast("timestamp_ntz").alias("completed_time"), F.lit(None).cast("string").alias("notes"))
    reqs = _requests(spark, root, "ecom_update_order").select("seq", "ts", "target_id", "status")
    reqs = r._known(reqs, tasks, "task_id")
    done = r.set_last(tasks, "task_id", "status", reqs, "status")
    completed = last_value(reqs.where(F.col("status") == "completed"), "target_id", "ts", "task_id")
    done = (done.drop("completed_time").join(completed.withColumnRenamed("ts", "completed_time"), "task_id", "left"))
    done = r.append_update_notes(done, "task_id", "notes", reqs, base_if_named=F.lit(""))
    return _store(spark, done.select("task_id", "status", "completed_time", "notes"),
                  "hotel_update_housekeeping", root, "tasks", out)


def hrm_delete_enrollment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete enrollments by id, refusing those that feedback rows still refer to."""
    enr = read_table(spark, root, "shop_orders").withColumnRenamed("order_id", "enrollment_id")
    feedback = read_table(spark, root, "order_lines", ["order_id"])
    outcomes, remaining = r.delete_unless_referenced(enr, "enrollment_id", feedback, "order_id",
                                                     _requests(spark, root, "ecom_update_order"))
    out = out or run_folder(spark, "hrm_delete_enrollment", root)
    write_new(remaining, f"{out}/enrollments")
    return _store(spark, outcomes.select("seq", "enrollment_id", "refused", "returned_id"),
                  "hrm_delete_enrollment", root, "outcomes", out)


def dept_delete_promotion(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete promotions by id, refusing those that product links still refer to."""
    promo = read_table(spark, root, "shop_products").withColumnRenamed("product_id", "promotion_id")
    links = read_table(spark, root, "order_lines", ["product_id"])
    outcomes, remaining = r.delete_unless_referenced(promo, "promotion_id", links, "product_id",
                                                     _requests(spark, root, "ecom_create_review"), "product_id")
    out = out or run_folder(spark, "dept_delete_promotion", root)
    write_new(remaining, f"{out}/promotions")
    return _store(spark, outcomes.select("seq", "promotion_id", "refused", "returned_id"),
                  "dept_delete_promotion", root, "outcomes", out)


def ecom_delete_cart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete carts by id with all their items; items of a requested cart go even if the cart is gone."""
    carts = read_table(spark, root, "shop_orders").withColumnRenamed("order_id", "cart_id")
    items = read_table(spark, root, "order_lines")
    reqs = _requests(spark, root, "ecom_update_order")
    outcomes, remaining = delete_by_id(carts, "cart_id", reqs)
    asked = reqs.select(F.col("target_id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()
    kept_items = items.join(asked, "order_id", "left_anti")
    out = out or run_folder(spark, "ecom_delete_cart", root)
    write_new(kept_items, f"{out}/cart_items")
    write_new(remaining, f"{out}/carts")
    return _store(spark, outcomes.select("seq", F.col("target_id").alias("cart_id"), "returned_id"),
                  "ecom_delete_cart", root, "outcomes", out)


LAST_STATUS = """
WITH r AS (SELECT DISTINCT seq, target_id, status FROM write_requests WHERE op = 'ecom_update_order'),
l AS (SELECT target_id, status FROM (
    SELECT target_id, status, ROW_NUMBER() OVER (PARTITION BY target_id ORDER BY seq DESC) AS rn
    FROM r WHERE target_id IS NOT NULL) WHERE rn = 1)"""

RESERVATION_UPDATE_SQL = LAST_STATUS + """
SELECT o.order_id AS reservation_id, CASE WHEN l.target_id IS NOT NULL THEN l.status ELSE o.status END AS status
FROM shop_orders o LEFT JOIN l ON l.target_id = o.order_id
"""

HR_EMPLOYEE_UPDATE_SQL = LAST_STATUS + """
SELECT o.order_id AS employee_id, CASE WHEN l.target_id IS NOT NULL THEN l.status ELSE o.status END AS status,
       CAST(o.order_date AS DATE) AS exit_date
FROM shop_orders o LEFT JOIN l ON l.target_id = o.order_id
"""

ERP_SALARY_UPDATE_SQL = """
WITH r AS (SELECT DISTINCT seq, sku, cost FROM write_requests WHERE op = 'ecom_create_product'),
l AS (SELECT sku, cost FROM (SELECT sku, cost, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY seq DESC) AS rn
      FROM r WHERE sku IS NOT NULL AND cost IS NOT NULL) WHERE rn = 1)
SELECT p.product_id AS employee_id,
       CASE WHEN l.sku IS NOT NULL THEN CAST(l.cost AS DECIMAL(10,2)) ELSE p.cost_price END AS salary
FROM shop_products p LEFT JOIN l ON l.sku = p.sku
"""

STORE_PRICE_UPDATE_SQL = """
WITH r AS (SELECT DISTINCT seq, sku, price FROM write_requests WHERE op = 'ecom_create_product'),
l AS (SELECT sku, price FROM (SELECT sku, price, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY seq DESC) AS rn
      FROM r WHERE sku IS NOT NULL AND price >= 0) WHERE rn = 1)
SELECT p.product_id, CASE WHEN l.sku IS NOT NULL THEN CAST(l.price AS DECIMAL(10,2)) ELSE p.unit_price END AS unit_price
FROM shop_products p LEFT JOIN l ON l.sku = p.sku
"""

TIMESHEET_APPROVAL_SQL = """
WITH h AS (SELECT DISTINCT target_id FROM write_requests WHERE op = 'ecom_update_review' AND target_id IS NOT NULL)
SELECT review_id AS timesheet_id,
       CASE WHEN h.target_id IS NOT NULL AND NOT is_verified THEN true ELSE is_verified END AS approved,
       CASE WHEN h.target_id IS NOT NULL AND NOT is_verified THEN COALESCE(title, '') || ' | reviewed'
            ELSE title END AS description
FROM product_reviews p LEFT JOIN h ON h.target_id = p.review_id
"""

MOVEMENT_NOTES_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, target_id FROM write_requests WHERE op = 'ecom_update_review'),
n AS (SELECT target_id, string_agg(' | updated ' || strftime(ts, '%Y-%m-%d %H:%M:%S'), '' ORDER BY seq) AS added
      FROM r WHERE target_id IS NOT NULL GROUP BY 1)
SELECT review_id AS movement_id,
       CASE WHEN n.target_id IS NOT NULL THEN COALESCE(review_text, '') || n.added ELSE review_text END AS notes
FROM product_reviews p LEFT JOIN n ON n.target_id = p.review_id
"""

HOUSEKEEPING_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, target_id, status FROM write_requests
           WHERE op = 'ecom_update_order' AND target_id IS NOT NULL),
l AS (SELECT target_id, status FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY target_id ORDER BY seq DESC) AS rn FROM r) WHERE rn = 1),
c AS (SELECT target_id, arg_max(ts, seq) AS completed_time FROM r WHERE status = 'completed' GROUP BY 1),
n AS (SELECT target_id, string_agg(' | updated ' || strftime(ts, '%Y-%m-%d %H:%M:%S'), '' ORDER BY seq) AS notes
      FROM r GROUP BY 1)
SELECT o.order_id AS task_id, CASE WHEN l.target_id IS NOT NULL THEN l.status ELSE o.status END AS status,
       c.completed_time, n.notes
FROM shop_orders o LEFT JOIN l ON l.target_id = o.order_id LEFT JOIN c ON c.target_id = o.order_id
     LEFT JOIN n ON n.target_id = o.order_id
"""


def _restricted_delete_sql(op: str, req_key: str, table: str, key: str, child_key: str, out: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT seq, {req_key} AS target_id FROM write_requests WHERE op = '{op}'),
c AS (SELECT r.seq, r.target_id, t.{key} IS NOT NULL AS ex,
             EXISTS (SELECT 1 FROM order_lines l WHERE l.{child_key} = r.target_id) AS ref
      FROM r LEFT JOIN {table} t ON t.{key} = r.target_id),
f AS (SELECT target_id, MIN(seq) AS seq FROM c WHERE ex AND NOT ref GROUP BY 1)
SELECT c.seq, c.target_id AS {out}, (c.ex AND c.ref) AS refused, f.target_id AS returned_id
FROM c LEFT JOIN f ON f.seq = c.seq
"""


ENROLLMENT_DELETE_SQL = _restricted_delete_sql("ecom_update_order", "target_id", "shop_orders", "order_id",
                                               "order_id", "enrollment_id")
PROMOTION_DELETE_SQL = _restricted_delete_sql("ecom_create_review", "product_id", "shop_products", "product_id",
                                              "product_id", "promotion_id")

CART_DELETE_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id FROM write_requests WHERE op = 'ecom_update_order'),
f AS (SELECT r.target_id, MIN(r.seq) AS seq FROM r JOIN shop_orders o ON o.order_id = r.target_id GROUP BY 1)
SELECT r.seq, r.target_id AS cart_id, f.target_id AS returned_id FROM r LEFT JOIN f ON f.seq = r.seq
"""


def hrm_create_attendance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Present attendance rows for valid requests; one outcome per request, accepted rows appended."""
    checkpoint_dir(spark)
    rows = r.create_attendance(_requests(spark, root, "ecom_create_review"),
                               read_table(spark, root, "shop_customers", ["customer_id"]), 0).checkpoint()
    out = out or run_folder(spark, "hrm_create_attendance", root)
    write_new(rows.where("accepted").drop("accepted", "seq"), f"{out}/attendance_added")
    return _store(spark, rows.drop("employee_id"), "hrm_create_attendance", root, "outcomes", out)


def erp_create_project(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Planning projects with unique codes and three pending tasks each; projects written after their tasks."""
    checkpoint_dir(spark)
    projects, tasks = r.create_projects(_requests(spark, root, "ecom_create_product"),
                                        read_table(spark, root, "nation", ["n_nationkey"]), seed)
    projects = projects.checkpoint()
    out = out or run_folder(spark, "erp_create_project", root)
    write_new(tasks, f"{out}/tasks")
    write_new(projects, f"{out}/projects")
    return spark.read.parquet(f"{out}/projects").select("seq", "project_id", "company_id", "code", "name", "status",
                                                        "task_count")


ATTENDANCE_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, customer_id, rating FROM write_requests WHERE op = 'ecom_create_review'),
c AS (SELECT r.*, COALESCE(rating IS NOT NULL AND rating >= 0
                           AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers)),
                           false) AS ok FROM r),
n AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS attendance_id FROM c WHERE ok)
SELECT c.seq, c.ok AS accepted, n.attendance_id,
       CASE WHEN ok THEN CAST(ts AS DATE) END AS work_date, CASE WHEN ok THEN '08:00:00' END AS clock_in,
       CASE WHEN ok THEN strftime(TIMESTAMP '2000-01-01 08:00:00' + to_hours(rating), '%H:%M:%S') END AS clock_out,
       CASE WHEN ok THEN CAST(rating AS DECIMAL(5,2)) END AS hours_worked, CASE WHEN ok THEN 'present' END AS status
FROM c LEFT JOIN n ON n.seq = c.seq
"""
