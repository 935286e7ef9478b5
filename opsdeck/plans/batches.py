"""Mixed write batches of the hotel, ERP, HR and store databases, on web-shop stand-in tables.

The five databases share one request log.  Each batch below states which
request routine feeds which of its database's routines, runs every routine
set-at-a-time on its stand-in table, writes the changed tables into a fresh
folder, and returns one outcome row per (request, routine):
``seq, routine, success, error, rows_affected``.  As in the web-shop batch,
every routine reads the tables as they were when the batch started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, high_water
from ..operators import orders as o
from ..operators import routines as r
from ..operators import writes as w
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .storage import run_folder, write_new

OUTCOME_COLUMNS = ["seq", "routine", "success", "error", "rows_affected"]
RATING_RANGE = "rating must be between 1 and 5"
UNKNOWN_GUEST = "guest does not exist"
NO_CANCELLED = "no cancelled reservation left"


def _outcome(df: DataFrame, routine: str, success: Column | bool = True, error: Column | None = None,
             rows: Column | None = None) -> DataFrame:
    return df.select("seq", F.lit(routine).alias("routine"),
                     (F.lit(success) if isinstance(success, bool) else success).alias("success"),
                     (error if error is not None else F.lit(None).cast("string")).alias("error"),
                     (rows if rows is not None else F.lit(1)).cast("long").alias("rows_affected"))


def _exists(reqs: DataFrame, table: DataFrame, key: str, req_key: str = "target_id") -> DataFrame:
    """Requests with ``_n`` = 1 when their key names a stored row, else 0."""
    known = table.select(F.col(key).alias(req_key)).distinct().withColumn("_n", F.lit(1))
    return reqs.join(known, req_key, "left").withColumn("_n", F.coalesce("_n", F.lit(0)))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _finish(spark: SparkSession, outcomes: list[DataFrame], tables: dict[str, DataFrame], job: str, root: str,
            out: str | None) -> DataFrame:
    out = out or run_folder(spark, job, root)
    for name, df in tables.items():
        write_new(df, f"{out}/{name}")
    write_new(_union(outcomes), f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes").select(*OUTCOME_COLUMNS)


def _batch(spark, root):
    checkpoint_dir(spark)
    reqs = read_table(spark, root, "write_requests").distinct().checkpoint()
    return lambda op: reqs.where(F.col("op") == op)


def hotel_write_batch(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Reservations (orders), reviews (reviews by customers as guests), housekeeping (orders), cancellations.

    ecom_update_order feeds hotel_update_reservation and hotel_update_housekeeping;
    ecom_create_review feeds hotel_create_review; ecom_delete_review feeds
    hotel_delete_review; ecom_advance_orders feeds hotel_delete_cancellation,
    which removes a different random cancelled reservation per request.
    """
    req = _batch(spark, root)
    orders = read_table(spark, root, "shop_orders", ["order_id", "status"])
    reviews = read_table(spark, root, "product_reviews")
    guests = read_table(spark, root, "shop_customers", ["customer_id"])
    outcomes, tables = [], {}

    status = req("ecom_update_order")
    res = orders.withColumnRenamed("order_id", "reservation_id")
    tables["reservations"] = r.set_last(res, "reservation_id", "status", status, "status")
    outcomes.append(_outcome(_exists(status, orders, "order_id"), "hotel_update_reservation", rows=F.col("_n")))
    tasks = orders.select(F.col("order_id").alias("task_id"), "status",
                          F.lit(None).cast("timestamp_ntz").alias("completed_time"))
    known = r._known(status.select("seq", "ts", "target_id", "status"), tasks, "task_id")
    done = r.set_last(tasks, "task_id", "status", known, "status")
    completed = w.last_value(known.where(F.col("status") == "completed"), "target_id", "ts", "task_id")
    tables["housekeeping_tasks"] = done.drop("completed_time").join(
        completed.withColumnRenamed("ts", "completed_time"), "task_id", "left")
    outcomes.append(_outcome(_exists(status, orders, "order_id"), "hotel_update_housekeeping", rows=F.col("_n")))

    asked = req("ecom_create_review")
    checked = _exists(asked, guests, "customer_id", "customer_id")
    err = (F.when(~F.col("rating").between(1, 5), F.lit(RATING_RANGE))
           .when(F.col("customer_id").isNotNull() & (F.col("_n") == 0), F.lit(UNKNOWN_GUEST)))
    checked = checked.withColumn("error", err)
    accepted = assign_ids(checked.where(F.col("error").isNull()), high_water(reviews, "review_id"), out="review_id")
    tables["reviews_added"] = accepted.select("review_id", F.col("customer_id").alias("guest_id"), "rating",
                                              F.col("review_text").alias("comment"), F.col("ts").alias("created_at"))
    outcomes.append(_outcome(checked, "hotel_create_review", F.col("error").isNull(), F.col("error"),
                             F.when(F.col("error").isNull(), 1).otherwise(0)))

    deleted, tables["reviews"] = w.delete_by_id(reviews, "review_id", req("ecom_delete_review"))
    outcomes.append(_outcome(deleted, "hotel_delete_review",
                             rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))

    cancelled = orders.where(F.col("status") == "cancelled").select(F.col("order_id").alias("reservation_id"))
    taken = o.take_distinct(req("ecom_advance_orders"), cancelled, "reservation_id", seed, "cancel")
    tables["reservations_deleted"] = taken.where(F.col("reservation_id").isNotNull())
    tables["reservations"] = tables["reservations"].join(tables["reservations_deleted"], "reservation_id", "left_anti")
    outcomes.append(_outcome(taken, "hotel_delete_cancellation", F.col("reservation_id").isNotNull(),
                             F.when(F.col("reservation_id").isNull(), F.lit(NO_CANCELLED)),
                             F.when(F.col("reservation_id").isNotNull(), 1).otherwise(0)))
    return _finish(spark, outcomes, tables, "hotel_write_batch", root, out)


def erp_write_batch(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Timesheets (reviews), projects (new), employees (products) and leaves (orders).

    ecom_update_review feeds erp_update_timesheet; ecom_create_product feeds
    erp_create_project and erp_update_employee; ecom_delete_review feeds
    erp_delete_timesheet; ecom_update_order feeds erp_delete_leave.
    """
    req = _batch(spark, root)
    reviews = read_table(spark, root, "product_reviews", ["review_id", "is_verified", "title"])
    products = read_table(spark, root, "shop_products", ["product_id", "sku", "cost_price"])
    orders = read_table(spark, root, "shop_orders", ["order_id", "status"])
    outcomes, tables = [], {}

    sheets = reviews.select(F.col("review_id").alias("timesheet_id"), F.col("is_verified").alias("approved"),
                            F.col("title").alias("description"))
    approved, affected = r.approve_once(sheets, "timesheet_id", "approved", "description", req("ecom_update_review"))
    outcomes.append(_outcome(affected, "erp_update_timesheet", rows=F.col("rows_affected")))

    creates = req("ecom_create_product")
    projects, tables["project_tasks"] = r.create_projects(creates, read_table(spark, root, "nation", ["n_nationkey"]), seed)
    tables["projects"] = projects
    outcomes.append(_outcome(projects, "erp_create_project", rows=F.lit(4)))

    emp = products.select(F.col("product_id").alias("employee_id"), "sku", F.col("cost_price").alias("salary"))
    tables["employees"], rejected = r.set_by_match(emp, "sku", "salary", creates, "sku", "cost",
                                                   F.col("cost").isNotNull())
    bad = rejected.select("seq", F.lit(True).alias("_bad"))
    matched = creates.join(emp.select("sku").distinct().withColumn("_hit", F.lit(True)), "sku", "left").join(bad, "seq", "left")
    outcomes.append(_outcome(matched, "erp_update_employee", F.col("_bad").isNull(),
                             F.when(F.col("_bad"), F.lit("salary is NULL")),
                             F.when(F.col("_hit") & F.col("_bad").isNull(), 1).otherwise(0)))

    removed, tables["timesheets"] = w.delete_by_id(approved, "timesheet_id", req("ecom_delete_review"))
    outcomes.append(_outcome(removed, "erp_delete_timesheet",
                             rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))
    leaves = orders.withColumnRenamed("order_id", "leave_id")
    gone, tables["leaves"] = w.delete_by_id(leaves, "leave_id", req("ecom_update_order"))
    outcomes.append(_outcome(gone, "erp_delete_leave", rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))
    return _finish(spark, outcomes, tables, "erp_write_batch", root, out)


def hrm_write_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enrollments (orders with lines as feedback), attendance (new), leaves and employees (orders).

    ecom_update_order feeds hrm_update_employee and hrm_delete_enrollment;
    ecom_create_review feeds hrm_create_attendance; ecom_delete_review feeds
    hrm_delete_attendance, which removes attendance rows created by this batch.
    """
    req = _batch(spark, root)
    orders = read_table(spark, root, "shop_orders")
    lines = read_table(spark, root, "order_lines", ["order_id"])
    customers = read_table(spark, root, "shop_customers", ["customer_id"])
    outcomes, tables = [], {}

    status = req("ecom_update_order")
    emp = orders.select(F.col("order_id").alias("employee_id"), "status", F.to_date("order_date").alias("exit_date"))
    tables["employees"] = r.set_last(emp, "employee_id", "status", status, "status")
    outcomes.append(_outcome(_exists(status, orders, "order_id"), "hrm_update_employee", rows=F.col("_n")))
    enr = orders.select(F.col("order_id").alias("enrollment_id"), "status")
    res, tables["enrollments"] = r.delete_unless_referenced(enr, "enrollment_id", lines, "order_id", status)
    outcomes.append(_outcome(res, "hrm_delete_enrollment", ~F.col("refused"),
                             F.when(F.col("refused"), F.lit("feedback still refers to it")),
                             F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))

    att = r.create_attendance(req("ecom_create_review"), customers, 0).checkpoint()
    tables["attendance_added"] = att.where("accepted").drop("accepted")
    outcomes.append(_outcome(att, "hrm_create_attendance", F.col("accepted"),
                             F.when(~F.col("accepted"), F.lit("hours or employee invalid")),
                             F.when(F.col("accepted"), 1).otherwise(0)))
    removed, tables["attendance"] = w.delete_by_id(tables["attendance_added"], "attendance_id", req("ecom_delete_review"))
    outcomes.append(_outcome(removed, "hrm_delete_attendance",
                             rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))
    return _finish(spark, outcomes, tables, "hrm_write_batch", root, out)


def store_write_batch(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stock movements (reviews), promotions (products linked by order lines) and prices (products).

    ecom_update_review feeds dept_update_movement; ecom_create_review feeds
    dept_delete_promotion (product_id names the promotion); ecom_create_product
    feeds dept_update_product; ecom_delete_review feeds dept_delete_movement.
    """
    req = _batch(spark, root)
    reviews = read_table(spark, root, "product_reviews", ["review_id", "review_text"])
    products = read_table(spark, root, "shop_products")
    lines = read_table(spark, root, "order_lines", ["product_id"])
    outcomes, tables = [], {}

    mv = reviews.select(F.col("review_id").alias("movement_id"), F.col("review_text").alias("notes"))
    upd = req("ecom_update_review").select("seq", "ts", "target_id")
    noted = r.append_update_notes(mv, "movement_id", "notes", r._known(upd, mv, "movement_id"))
    outcomes.append(_outcome(_exists(upd, mv, "movement_id"), "dept_update_movement", rows=F.col("_n")))
    gone, tables["movements"] = w.delete_by_id(noted, "movement_id", req("ecom_delete_review"))
    outcomes.append(_outcome(gone, "dept_delete_movement",
                             rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))

    promo = products.select(F.col("product_id").alias("promotion_id"), "name")
    res, tables["promotions"] = r.delete_unless_referenced(promo, "promotion_id", lines, "product_id",
                                                           req("ecom_create_review"), "product_id")
    outcomes.append(_outcome(res, "dept_delete_promotion", ~F.col("refused"),
                             F.when(F.col("refused"), F.lit("products still linked")),
                             F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))

    prices = req("ecom_create_product")
    tables["products"], rejected = r.set_by_match(products.select("product_id", "sku", "unit_price"), "sku",
                                                  "unit_price", prices, "sku", "price", F.col("price") >= 0)
    bad = rejected.select("seq", F.lit(True).alias("_bad"))
    named = products.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    outcomes.append(_outcome(prices.join(named, "sku", "left").join(bad, "seq", "left"), "dept_update_product",
                             F.col("_bad").isNull(), F.when(F.col("_bad"), F.lit("price is NULL or negative")),
                             F.when(F.col("_bad").isNull(), F.coalesce("_n", F.lit(0))).otherwise(0)))
    return _finish(spark, outcomes, tables, "store_write_batch", root, out)
