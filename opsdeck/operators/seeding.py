"""Deterministic generation of the web-shop database at any scale.

Every table grows from ``spark.range``: ids are dense (1..n) and every
value is a keyed draw of (seed, column, id), so the same parameters give the
same rows under any partitioning and the work spreads over all tasks.  A
reference draws an id in its parent's dense range, so it always points to a
written row without a join; unique text (emails, SKUs, order numbers) embeds
the row's id.  Category links pick among the stored categories by index join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import digits, int_between, money_between, pick, uniform
from .orders import numbered, pick_existing

# Rows per table at scale 1.
BASE_ROWS = {
    "shop_products": 50_000, "product_categories": 50_000, "inventory": 50_000, "shop_customers": 50_000,
    "product_reviews": 50_000, "shop_orders": 100_000, "order_lines": 200_000, "payments": 100_000,
}

# Made-up word lists for names and texts.
FIRST_NAMES = ["Ana", "Ben", "Chloé", "Dmitri", "Eva", "Farid", "Grace", "Hiro", "Inés", "Jonas", "Kira", "Liam",
               "Maya", "Noah", "Olga", "Pedro", "Quinn", "Rosa", "Sven", "Tara", "Uma", "Victor", "Wen", "Yara", "Zoë"]
LAST_NAMES = ["Abbott", "Berg", "Costa", "Dubois", "Eriksen", "Fischer", "García", "Huang", "Ivanova", "Jensen",
              "Kowalski", "López", "Müller", "Novak", "O'Neil", "Petrov", "Quint", "Rossi", "Sato", "Tanaka"]
ADJECTIVES = ["Compact", "Deluxe", "Eco", "Classic", "Smart", "Rugged", "Light", "Pro", "Mini", "Premium"]
NOUNS = ["Lamp", "Kettle", "Backpack", "Chair", "Headset", "Blender", "Jacket", "Monitor", "Speaker", "Drill"]
REVIEW_TITLES = ["Great value", "Works as described", "Not for me", "Excellent", "Average", "Would buy again"]
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]
PAYMENT_STATUSES = ["pending", "paid", "refunded", "failed"]
PAYMENT_METHODS = ["card", "paypal", "bank_transfer", "gift_card"]
WAREHOUSES = ["north", "south", "east", "west"]
GENDERS = ["M", "F", "Other"]


def code(prefix: str, key: str, width: int) -> Column:
    """``prefix`` + the key zero-padded to at least ``width`` digits (never cut, so unique at any scale)."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col(key)))


def rows_at(scale: float) -> dict[str, int]:
    return {t: int(round(n * scale)) for t, n in BASE_ROWS.items()}


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def _ref(seed: int, tag: str, n: int, key: str) -> Column:
    """A uniformly drawn id in 1..n (NULL when the parent table is empty)."""
    return F.when(F.lit(n) > 0, (F.floor(uniform(seed, tag, key) * F.lit(n)) + 1).cast("long"))


def _time_before(seed: int, tag: str, as_of: dt.datetime, max_days: int, key: str) -> Column:
    secs = F.floor(uniform(seed, tag, key) * F.lit(max_days * 86400)).cast("int")
    return (F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=secs.cast("decimal(18,6)"))).cast("timestamp_ntz")


def ecom_tables(spark: SparkSession, categories: DataFrame, scale: float, seed: int = 0,
                as_of: dt.datetime = dt.datetime(2026, 5, 1)) -> dict[str, DataFrame]:
    n = rows_at(scale)
    tables: dict[str, DataFrame] = {"shop_categories": categories}

    first, last = pick(seed, "first", FIRST_NAMES, "customer_id"), pick(seed, "last", LAST_NAMES, "customer_id")
    reg = _time_before(seed, "registered", as_of, 730, "customer_id")
    tables["shop_customers"] = _ids(spark, n["shop_customers"], "customer_id").select(
        "customer_id", first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(F.regexp_replace(F.concat(first, F.lit("."), last), "[^A-Za-z.]", ""), F.lit("."),
                         F.col("customer_id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat(F.lit("+1-555-"), digits(seed, "phone", 7, "customer_id")).alias("phone"),
        F.sha2(F.concat(F.lit(str(seed)), F.col("customer_id").cast("string")), 256).alias("password_hash"),
        reg.alias("registered_at"), (uniform(seed, "active", "customer_id") < 0.95).alias("is_active"),
        (reg + F.make_dt_interval(days=int_between(seed, "login", 0, 60, "customer_id"))).cast("timestamp_ntz")
        .alias("last_login"),
        F.date_add(F.lit(dt.date(1950, 1, 1)), int_between(seed, "dob", 0, 20000, "customer_id")).alias("date_of_birth"),
        pick(seed, "gender", GENDERS, "customer_id").alias("gender"))

    price = money_between(seed, "price", 5.0, 1000.0, "product_id")
    created = _time_before(seed, "p_created", as_of, 1000, "product_id")
    tables["shop_products"] = _ids(spark, n["shop_products"], "product_id").select(
        "product_id", code("SKU-", "product_id", 8).alias("sku"),
        F.concat(pick(seed, "adj", ADJECTIVES, "product_id"), F.lit(" "), pick(seed, "noun", NOUNS, "product_id"))
        .alias("name"),
        F.concat(F.lit("Generated product "), F.col("product_id").cast("string")).alias("description"),
        price.alias("unit_price"),
        (price * F.lit(0.6)).cast("decimal(10,2)").alias("cost_price"),
        money_between(seed, "weight", 0.1, 50.0, "product_id", precision=8).alias("weight"),
        (uniform(seed, "p_active", "product_id") < 0.9).alias("is_active"),
        created.alias("created_at"), created.alias("updated_at"))

    links = _ids(spark, n["product_categories"], "pc_id").withColumn("seq", F.col("pc_id"))
    links = pick_existing(links, categories, "category_id", seed, "category", "category_id")
    np = n["shop_products"]
    tables["product_categories"] = links.select(
        "pc_id", F.when(F.lit(np) > 0, (F.col("pc_id") - 1) % F.lit(max(np, 1)) + 1).cast("long").alias("product_id"),
        "category_id")

    tables["inventory"] = _ids(spark, n["inventory"], "inventory_id").select(
        "inventory_id", _ref(seed, "inv_product", np, "inventory_id").alias("product_id"),
        int_between(seed, "stock", 0, 500, "inventory_id").alias("quantity"),
        pick(seed, "warehouse", WAREHOUSES, "inventory_id").alias("warehouse"))

    nc = n["shop_customers"]
    tables["product_reviews"] = _ids(spark, n["product_reviews"], "review_id").select(
        "review_id", _ref(seed, "rv_product", np, "review_id").alias("product_id"),
        _ref(seed, "rv_customer", nc, "review_id").alias("customer_id"),
        int_between(seed, "rating", 1, 5, "review_id").alias("rating"),
        pick(seed, "title", REVIEW_TITLES, "review_id").alias("title"),
        F.concat(F.lit("Review "), F.col("review_id").cast("string")).alias("review_text"),
        (uniform(seed, "verified", "review_id") < 0.7).alias("is_verified"),
        int_between(seed, "helpful", 0, 100, "review_id").alias("helpful_count"),
        _time_before(seed, "rv_created", as_of, 365, "review_id").alias("created_at"))

    tables["shop_orders"] = _ids(spark, n["shop_orders"], "order_id").select(
        "order_id", _ref(seed, "o_customer", nc, "order_id").alias("customer_id"),
        _time_before(seed, "o_date", as_of, 365, "order_id").alias("order_date"),
        money_between(seed, "o_total", 20.0, 2000.0, "order_id", precision=12).alias("total_amount"),
        money_between(seed, "o_ship", 0.0, 30.0, "order_id").alias("shipping_amount"),
        money_between(seed, "o_tax", 0.0, 100.0, "order_id").alias("tax_amount"),
        money_between(seed, "o_disc", 0.0, 50.0, "order_id").alias("discount_amount"),
        pick(seed, "o_status", ORDER_STATUSES, "order_id").alias("status"),
        pick(seed, "o_pay", PAYMENT_STATUSES, "order_id").alias("payment_status"),
        code("ORD-", "order_id", 10).alias("order_number"))

    no = n["shop_orders"]
    unit = money_between(seed, "l_price", 5.0, 1000.0, "order_item_id")
    qty = int_between(seed, "l_qty", 1, 5, "order_item_id")
    tables["order_lines"] = _ids(spark, n["order_lines"], "order_item_id").select(
        "order_item_id",
        F.when(F.lit(no) > 0, (F.col("order_item_id") - 1) % F.lit(max(no, 1)) + 1).cast("long").alias("order_id"),
        _ref(seed, "l_product", np, "order_item_id").alias("product_id"), qty.alias("quantity"),
        unit.alias("unit_price"), (unit * qty).cast("decimal(12,2)").alias("total_price"),
        F.lit(0).cast("decimal(10,2)").alias("discount"))

    tables["payments"] = _ids(spark, n["payments"], "payment_id").select(
        "payment_id",
        F.when(F.lit(no) > 0, (F.col("payment_id") - 1) % F.lit(max(no, 1)) + 1).cast("long").alias("order_id"),
        money_between(seed, "pay_amount", 20.0, 2000.0, "payment_id", precision=12).alias("amount"),
        pick(seed, "pay_method", PAYMENT_METHODS, "payment_id").alias("method"),
        _time_before(seed, "paid", as_of, 365, "payment_id").alias("paid_at"))
    return tables


# Hotel tables: fixed dimension sizes and rows per table at scale 1.
HOTEL_FIXED = {"room_types": 6, "rooms": 100, "amenities": 10}
HOTEL_BASE_ROWS = {"guests": 50_000, "reservations": 100_000, "bookings": 100_000, "payments": 100_000,
                   "invoices": 100_000, "reviews": 30_000, "housekeeping_tasks": 30_000}
ROOM_TYPE_NAMES = ["Single", "Double", "Twin", "Suite", "Family", "Deluxe"]
AMENITY_NAMES = ["Wi-Fi", "Pool", "Gym", "Spa", "Parking", "Breakfast", "Minibar", "Sauna", "Shuttle", "Laundry"]
RESERVATION_STATUSES = ["pending", "confirmed", "checked_in", "checked_out", "cancelled"]
HOUSEKEEPING_STATUSES = ["pending", "in_progress", "completed"]
HOUSEKEEPING_TYPES = ["cleaning", "linen", "inspection", "maintenance"]
BOOKING_CHANNELS = ["web", "phone", "agency", "walk_in"]


def _within(seed: int, tag: str, n: int, key: str) -> Column:
    """A uniform reference into a parent's dense ids 1..n, NULL when n is 0."""
    return _ref(seed, tag, n, key)


def hotel_tables(spark: SparkSession, nations: DataFrame, scale: float, seed: int = 0,
                 as_of: dt.datetime = dt.datetime(2026, 5, 1)) -> dict[str, DataFrame]:
    n = {**HOTEL_FIXED, **{t: int(round(v * scale)) for t, v in HOTEL_BASE_ROWS.items()}}
    t: dict[str, DataFrame] = {}
    t["room_types"] = _ids(spark, n["room_types"], "room_type_id").select(
        "room_type_id", F.element_at(F.array(*[F.lit(x) for x in ROOM_TYPE_NAMES]), F.col("room_type_id").cast("int"))
        .alias("type_name"),
        money_between(seed, "rt_price", 60.0, 600.0, "room_type_id").alias("base_price"))
    t["rooms"] = _ids(spark, n["rooms"], "room_id").select(
        "room_id", (F.floor((F.col("room_id") - 1) / 10) + 1).cast("int").alias("floor"),
        F.concat((F.floor((F.col("room_id") - 1) / 10) + 1).cast("string"),
                 F.format_string("%03d", F.col("room_id"))).alias("room_number"),
        _within(seed, "room_type", n["room_types"], "room_id").alias("room_type_id"),
        (uniform(seed, "room_active", "room_id") < 0.95).alias("is_active"))
    t["amenities"] = _ids(spark, n["amenities"], "amenity_id").select(
        "amenity_id", F.element_at(F.array(*[F.lit(x) for x in AMENITY_NAMES]), F.col("amenity_id").cast("int"))
        .alias("name"))

    first, last = pick(seed, "g_first", FIRST_NAMES, "guest_id"), pick(seed, "g_last", LAST_NAMES, "guest_id")
    guests = _ids(spark, n["guests"], "guest_id").withColumn("seq", F.col("guest_id"))
    guests = pick_existing(guests, nations, "n_nationkey", seed, "nationality", "_nation")
    names = nations.select(F.col("n_nationkey").alias("_nation"), F.col("n_name").alias("nationality"))
    t["guests"] = guests.join(names, "_nation", "left").select(
        "guest_id", first.alias("first_name"), last.alias("last_name"),
        F.lower(F.concat(F.lit("guest."), F.col("guest_id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.concat(F.lit("+1-555-"), digits(seed, "g_phone", 7, "guest_id")).alias("phone"), "nationality")

    ng, nr, nres = n["guests"], n["rooms"], n["reservations"]
    check_in = F.date_sub(F.lit(as_of.date()), int_between(seed, "r_in", 0, 365, "reservation_id"))
    t["reservations"] = _ids(spark, nres, "reservation_id").select(
        "reservation_id", code("RES-", "reservation_id", 10)
        .alias("reservation_code"),
        _within(seed, "r_guest", ng, "reservation_id").alias("guest_id"),
        _within(seed, "r_room", nr, "reservation_id").alias("room_id"),
        check_in.alias("check_in"), F.date_add(check_in, int_between(seed, "r_nights", 1, 14, "reservation_id"))
        .alias("check_out"),
        int_between(seed, "r_guests", 1, 4, "reservation_id").alias("num_guests"),
        pick(seed, "r_status", RESERVATION_STATUSES, "reservation_id").alias("status"))
    t["bookings"] = _ids(spark, n["bookings"], "booking_id").select(
        "booking_id", _within(seed, "b_res", nres, "booking_id").alias("reservation_id"),
        pick(seed, "b_channel", BOOKING_CHANNELS, "booking_id").alias("channel"),
        _time_before(seed, "b_at", as_of, 365, "booking_id").alias("booked_at"))
    t["payments"] = _ids(spark, n["payments"], "payment_id").select(
        "payment_id", _within(seed, "p_res", nres, "payment_id").alias("reservation_id"),
        money_between(seed, "p_amount", 50.0, 5000.0, "payment_id", precision=12).alias("amount"),
        pick(seed, "p_method", PAYMENT_METHODS, "payment_id").alias("method"),
        _time_before(seed, "p_at", as_of, 365, "payment_id").alias("paid_at"))
    t["invoices"] = _ids(spark, n["invoices"], "invoice_id").select(
        "invoice_id", code("INV-", "invoice_id", 10).alias("invoice_number"),
        _within(seed, "i_guest", ng, "invoice_id").alias("guest_id"),
        _within(seed, "i_res", nres, "invoice_id").alias("reservation_id"),
        money_between(seed, "i_total", 50.0, 5000.0, "invoice_id", precision=12).alias("total_amount"),
        pick(seed, "i_status", ["open", "paid", "void"], "invoice_id").alias("status"))
    t["reviews"] = _ids(spark, n["reviews"], "review_id").select(
        "review_id", _within(seed, "rv_guest", ng, "review_id").alias("guest_id"),
        _within(seed, "rv_room", nr, "review_id").alias("room_id"),
        int_between(seed, "rv_rating", 1, 5, "review_id").alias("rating"),
        pick(seed, "rv_comment", REVIEW_TITLES, "review_id").alias("comment"))
    t["housekeeping_tasks"] = _ids(spark, n["housekeeping_tasks"], "task_id").select(
        "task_id", _within(seed, "h_room", nr, "task_id").alias("room_id"),
        pick(seed, "h_type", HOUSEKEEPING_TYPES, "task_id").alias("task_type"),
        pick(seed, "h_status", HOUSEKEEPING_STATUSES, "task_id").alias("status"),
        _time_before(seed, "h_at", as_of, 60, "task_id").alias("scheduled_at"))
    return t


# References of the generated hotel tables: (child, column, parent, parent key).
HOTEL_REFERENCES = [
    ("rooms", "room_type_id", "room_types", "room_type_id"),
    ("reservations", "guest_id", "guests", "guest_id"),
    ("reservations", "room_id", "rooms", "room_id"),
    ("bookings", "reservation_id", "reservations", "reservation_id"),
    ("payments", "reservation_id", "reservations", "reservation_id"),
    ("invoices", "guest_id", "guests", "guest_id"),
    ("invoices", "reservation_id", "reservations", "reservation_id"),
    ("reviews", "guest_id", "guests", "guest_id"),
    ("reviews", "room_id", "rooms", "room_id"),
    ("housekeeping_tasks", "room_id", "rooms", "room_id"),
]


def spec_table(spark: SparkSession, n: int, key: str, cols: list[tuple[str, Column]]) -> DataFrame:
    """A table of ``n`` rows with dense ids in ``key`` and the given column expressions of that key."""
    return _ids(spark, n, key).select(key, *[c.alias(name) for name, c in cols])


def named_after(spark: SparkSession, n: int, key: str, source: DataFrame, source_key: str, source_name: str,
                out: str) -> DataFrame:
    """``n`` rows whose ``out`` is the name of source row ``(id - 1) mod m`` in key order, by index join."""
    idx, m = numbered(source, source_key)
    names = idx.join(source.select(source_key, source_name), source_key).select("_idx", F.col(source_name).alias(out))
    ids = _ids(spark, n, key).withColumn("_idx", ((F.col(key) - 1) % F.lit(max(m, 1))).cast("long"))
    return ids.join(names, "_idx", "left").drop("_idx")


HRM_FIXED = {"organizations": 5, "branches": 40, "departments_hrm": 400, "positions_hrm": 4000,
             "leave_policies": 40, "training_programs": 500}
HRM_BASE_ROWS = {"employees_hrm": 50_000, "leave_applications_hrm": 100_000, "clock_logs": 200_000,
                 "payrolls": 100_000, "performance_reviews": 50_000, "training_enrollments": 10_000,
                 "job_applications": 20_000}
HRM_REFERENCES = [
    ("branches", "organization_id", "organizations", "organization_id"),
    ("departments_hrm", "branch_id", "branches", "branch_id"),
    ("positions_hrm", "department_id", "departments_hrm", "department_id"),
    ("leave_policies", "organization_id", "organizations", "organization_id"),
    ("employees_hrm", "position_id", "positions_hrm", "position_id"),
    ("leave_applications_hrm", "employee_id", "employees_hrm", "employee_id"),
    ("leave_applications_hrm", "policy_id", "leave_policies", "policy_id"),
    ("clock_logs", "employee_id", "employees_hrm", "employee_id"),
    ("payrolls", "employee_id", "employees_hrm", "employee_id"),
    ("performance_reviews", "employee_id", "employees_hrm", "employee_id"),
    ("training_enrollments", "program_id", "training_programs", "program_id"),
    ("training_enrollments", "employee_id", "employees_hrm", "employee_id"),
    ("job_applications", "position_id", "positions_hrm", "position_id"),
]


def hrm_tables(spark: SparkSession, regions: DataFrame, scale: float, seed: int = 0,
               as_of: dt.datetime = dt.datetime(2026, 5, 1)) -> dict[str, DataFrame]:
    n = {**HRM_FIXED, **{t: int(round(v * scale)) for t, v in HRM_BASE_ROWS.items()}}

    def r(tag: str, parent: str, key: str) -> Column:
        return _ref(seed, tag, n[parent], key)

    ne = n["employees_hrm"]
    t = {"organizations": named_after(spark, n["organizations"], "organization_id", regions, "r_regionkey", "r_name",
                                      "name")}
    t["branches"] = spec_table(spark, n["branches"], "branch_id", [
        ("organization_id", r("br_org", "organizations", "branch_id")), ("name", code("Branch ", "branch_id", 2))])
    t["departments_hrm"] = spec_table(spark, n["departments_hrm"], "department_id", [
        ("branch_id", r("dp_branch", "branches", "department_id")), ("name", code("Dept ", "department_id", 3))])
    t["positions_hrm"] = spec_table(spark, n["positions_hrm"], "position_id", [
        ("department_id", r("ps_dept", "departments_hrm", "position_id")), ("title", code("Position ", "position_id", 4))])
    t["leave_policies"] = spec_table(spark, n["leave_policies"], "policy_id", [
        ("organization_id", r("lp_org", "organizations", "policy_id")),
        ("days_per_year", int_between(seed, "lp_days", 10, 30, "policy_id"))])
    t["training_programs"] = spec_table(spark, n["training_programs"], "program_id", [
        ("name", code("Program ", "program_id", 3)), ("hours", int_between(seed, "tp_hours", 4, 80, "program_id"))])
    t["employees_hrm"] = spec_table(spark, ne, "employee_id", [
        ("employee_code", code("EMP-", "employee_id", 6)),
        ("first_name", pick(seed, "e_first", FIRST_NAMES, "employee_id")),
        ("last_name", pick(seed, "e_last", LAST_NAMES, "employee_id")),
        ("email", F.concat(F.lit("employee."), F.col("employee_id").cast("string"), F.lit("@example.com"))),
        ("position_id", r("e_pos", "positions_hrm", "employee_id")),
        ("status", pick(seed, "e_status", ["active", "on_leave", "terminated"], "employee_id")),
        ("hired_at", F.date_sub(F.lit(as_of.date()), int_between(seed, "e_hired", 0, 3650, "employee_id")))])
    t["leave_applications_hrm"] = spec_table(spark, n["leave_applications_hrm"], "leave_id", [
        ("employee_id", r("la_emp", "employees_hrm", "leave_id")), ("policy_id", r("la_pol", "leave_policies", "leave_id")),
        ("days", int_between(seed, "la_days", 1, 15, "leave_id")),
        ("status", pick(seed, "la_status", ["pending", "approved", "rejected"], "leave_id"))])
    t["clock_logs"] = spec_table(spark, n["clock_logs"], "log_id", [
        ("employee_id", r("cl_emp", "employees_hrm", "log_id")), ("clock_at", _time_before(seed, "cl_at", as_of, 365, "log_id")),
        ("direction", pick(seed, "cl_dir", ["in", "out"], "log_id"))])
    t["payrolls"] = spec_table(spark, n["payrolls"], "payroll_id", [
        ("employee_id", r("pr_emp", "employees_hrm", "payroll_id")),
        ("gross", money_between(seed, "pr_gross", 1500.0, 12000.0, "payroll_id", precision=12)),
        ("period", F.date_trunc("month", _time_before(seed, "pr_period", as_of, 730, "payroll_id")).cast("date"))])
    t["performance_reviews"] = spec_table(spark, n["performance_reviews"], "review_id", [
        ("employee_id", r("pv_emp", "employees_hrm", "review_id")),
        ("rating", int_between(seed, "pv_rating", 1, 5, "review_id"))])
    t["training_enrollments"] = spec_table(spark, n["training_enrollments"], "enrollment_id", [
        ("program_id", r("te_prog", "training_programs", "enrollment_id")),
        ("employee_id", r("te_emp", "employees_hrm", "enrollment_id")),
        ("status", pick(seed, "te_status", ["enrolled", "completed", "dropped"], "enrollment_id"))])
    t["job_applications"] = spec_table(spark, n["job_applications"], "application_id", [
        ("position_id", r("ja_pos", "positions_hrm", "application_id")),
        ("candidate_email", F.concat(F.lit("candidate."), F.col("application_id").cast("string"), F.lit("@example.com"))),
        ("status", pick(seed, "ja_status", ["new", "interview", "offer", "rejected"], "application_id"))])
    return t


ERP_FIXED = {"companies": 3, "departments": 30, "positions": 300, "accounts": 100}
ERP_BASE_ROWS = {"employees": 10_000, "projects": 50_000, "project_tasks": 100_000, "journal_entries": 100_000,
                 "journal_lines": 200_000, "attendance": 200_000}
ERP_REFERENCES = [
    ("departments", "company_id", "companies", "company_id"),
    ("departments", "manager_id", "employees", "employee_id"),
    ("positions", "department_id", "departments", "department_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "position_id", "positions", "position_id"),
    ("projects", "company_id", "companies", "company_id"),
    ("project_tasks", "project_id", "projects", "project_id"),
    ("journal_entries", "company_id", "companies", "company_id"),
    ("journal_lines", "entry_id", "journal_entries", "entry_id"),
    ("journal_lines", "account_id", "accounts", "account_id"),
    ("attendance", "employee_id", "employees", "employee_id"),
]


def erp_tables(spark: SparkSession, nations: DataFrame, scale: float, seed: int = 0,
               as_of: dt.datetime = dt.datetime(2026, 5, 1)) -> dict[str, DataFrame]:
    n = {**ERP_FIXED, **{t: int(round(v * scale)) for t, v in ERP_BASE_ROWS.items()}}

    def r(tag: str, parent: str, key: str) -> Column:
        return _ref(seed, tag, n[parent], key)

    t = {"companies": named_after(spark, n["companies"], "company_id", nations, "n_nationkey", "n_name", "country")
         .withColumn("name", code("Company ", "company_id", 1))}
    # Departments get their managers drawn from the employees written below.
    t["departments"] = spec_table(spark, n["departments"], "department_id", [
        ("company_id", r("d_company", "companies", "department_id")), ("code", code("DEP-", "department_id", 3)),
        ("name", code("Department ", "department_id", 2)), ("manager_id", r("d_manager", "employees", "department_id"))])
    t["positions"] = spec_table(spark, n["positions"], "position_id", [
        ("department_id", r("p_dept", "departments", "position_id")), ("title", code("Position ", "position_id", 3))])
    t["accounts"] = spec_table(spark, n["accounts"], "account_id", [
        ("number", code("ACC-", "account_id", 4)),
        ("kind", pick(seed, "a_kind", ["asset", "liability", "equity", "income", "expense"], "account_id"))])
    t["employees"] = spec_table(spark, n["employees"], "employee_id", [
        ("first_name", pick(seed, "e_first", FIRST_NAMES, "employee_id")),
        ("last_name", pick(seed, "e_last", LAST_NAMES, "employee_id")),
        ("email", F.concat(F.lit("staff."), F.col("employee_id").cast("string"), F.lit("@example.com"))),
        ("department_id", r("e_dept", "departments", "employee_id")), ("position_id", r("e_pos", "positions", "employee_id")),
        ("salary", money_between(seed, "e_salary", 2000.0, 15000.0, "employee_id")),
        ("status", pick(seed, "e_status", ["active", "inactive"], "employee_id"))])
    t["projects"] = spec_table(spark, n["projects"], "project_id", [
        ("code", code("PRJ-", "project_id", 6)), ("company_id", r("pj_company", "companies", "project_id")),
        ("name", code("Project ", "project_id", 1)),
        ("budget", money_between(seed, "pj_budget", 1000.0, 500000.0, "project_id", precision=12)),
        ("status", pick(seed, "pj_status", ["planning", "active", "done"], "project_id"))])
    t["project_tasks"] = spec_table(spark, n["project_tasks"], "task_id", [
        ("project_id", r("pt_proj", "projects", "task_id")), ("name", code("Task ", "task_id", 1)),
        ("status", pick(seed, "pt_status", ["pending", "in_progress", "done"], "task_id"))])
    t["journal_entries"] = spec_table(spark, n["journal_entries"], "entry_id", [
        ("company_id", r("je_company", "companies", "entry_id")),
        ("posted_at", _time_before(seed, "je_at", as_of, 365, "entry_id"))])
    t["journal_lines"] = spec_table(spark, n["journal_lines"], "line_id", [
        ("entry_id", r("jl_entry", "journal_entries", "line_id")), ("account_id", r("jl_account", "accounts", "line_id")),
        ("amount", money_between(seed, "jl_amount", 1.0, 10000.0, "line_id", precision=12)),
        ("side", pick(seed, "jl_side", ["debit", "credit"], "line_id"))])
    t["attendance"] = spec_table(spark, n["attendance"], "attendance_id", [
        ("employee_id", r("at_emp", "employees", "attendance_id")),
        ("work_date", F.date_sub(F.lit(as_of.date()), int_between(seed, "at_day", 0, 365, "attendance_id"))),
        ("hours", int_between(seed, "at_hours", 4, 10, "attendance_id"))])
    return t


STORE_FIXED = {"stores": 6, "sections": 60, "departments_store": 600, "categories_store": 16_800,
               "daily_summaries": 365}
STORE_BASE_ROWS = {"products_store": 50_000, "product_variants": 100_000, "inventory_store": 100_000,
                   "customers": 50_000, "sales_transactions": 100_000, "sale_lines": 200_000, "promotions": 2_000,
                   "inventory_movements": 100_000, "employees_store": 10_000}
STORE_REFERENCES = [
    ("sections", "store_id", "stores", "store_id"),
    ("departments_store", "section_id", "sections", "section_id"),
    ("categories_store", "department_id", "departments_store", "department_id"),
    ("products_store", "category_id", "categories_store", "category_id"),
    ("product_variants", "product_id", "products_store", "product_id"),
    ("inventory_store", "variant_id", "product_variants", "variant_id"),
    ("inventory_store", "store_id", "stores", "store_id"),
    ("sales_transactions", "store_id", "stores", "store_id"),
    ("sales_transactions", "customer_id", "customers", "customer_id"),
    ("sales_transactions", "employee_id", "employees_store", "employee_id"),
    ("sale_lines", "transaction_id", "sales_transactions", "transaction_id"),
    ("sale_lines", "variant_id", "product_variants", "variant_id"),
    ("promotions", "store_id", "stores", "store_id"),
    ("inventory_movements", "inventory_id", "inventory_store", "inventory_id"),
    ("employees_store", "store_id", "stores", "store_id"),
]


def store_tables(spark: SparkSession, nations: DataFrame, scale: float, seed: int = 0,
                 as_of: dt.datetime = dt.datetime(2026, 5, 1)) -> dict[str, DataFrame]:
    n = {**STORE_FIXED, **{t: int(round(v * scale)) for t, v in STORE_BASE_ROWS.items()}}

    def r(tag: str, parent: str, key: str) -> Column:
        return _ref(seed, tag, n[parent], key)

    t = {"stores": named_after(spark, n["stores"], "store_id", nations, "n_nationkey", "n_name", "country")
         .withColumn("name", code("Store ", "store_id", 1))}
    t["sections"] = spec_table(spark, n["sections"], "section_id", [
        ("store_id", r("s_store", "stores", "section_id")), ("name", code("Section ", "section_id", 2))])
    t["departments_store"] = spec_table(spark, n["departments_store"], "department_id", [
        ("section_id", r("d_section", "sections", "department_id")), ("name", code("Dept ", "department_id", 3))])
    t["categories_store"] = spec_table(spark, n["categories_store"], "category_id", [
        ("department_id", r("c_dept", "departments_store", "category_id")), ("name", code("Category ", "category_id", 5))])
    t["daily_summaries"] = spec_table(spark, n["daily_summaries"], "summary_id", [
        ("day", F.date_sub(F.lit(as_of.date()), F.col("summary_id").cast("int"))),
        ("revenue", money_between(seed, "ds_rev", 1000.0, 100000.0, "summary_id", precision=12))])
    t["products_store"] = spec_table(spark, n["products_store"], "product_id", [
        ("sku", code("ST-", "product_id", 8)), ("category_id", r("p_cat", "categories_store", "product_id")),
        ("name", F.concat(pick(seed, "p_adj", ADJECTIVES, "product_id"), F.lit(" "),
                          pick(seed, "p_noun", NOUNS, "product_id"))),
        ("price", money_between(seed, "p_price", 1.0, 500.0, "product_id"))])
    t["product_variants"] = spec_table(spark, n["product_variants"], "variant_id", [
        ("product_id", r("v_product", "products_store", "variant_id")), ("barcode", code("", "variant_id", 13)),
        ("size", pick(seed, "v_size", ["S", "M", "L", "XL"], "variant_id"))])
    t["inventory_store"] = spec_table(spark, n["inventory_store"], "inventory_id", [
        ("variant_id", r("i_variant", "product_variants", "inventory_id")),
        ("store_id", r("i_store", "stores", "inventory_id")),
        ("quantity", int_between(seed, "i_qty", 0, 500, "inventory_id"))])
    t["customers"] = spec_table(spark, n["customers"], "customer_id", [
        ("first_name", pick(seed, "c_first", FIRST_NAMES, "customer_id")),
        ("last_name", pick(seed, "c_last", LAST_NAMES, "customer_id")),
        ("email", F.concat(F.lit("shopper."), F.col("customer_id").cast("string"), F.lit("@example.com")))])
    t["employees_store"] = spec_table(spark, n["employees_store"], "employee_id", [
        ("store_id", r("es_store", "stores", "employee_id")),
        ("first_name", pick(seed, "es_first", FIRST_NAMES, "employee_id")),
        ("last_name", pick(seed, "es_last", LAST_NAMES, "employee_id"))])
    t["sales_transactions"] = spec_table(spark, n["sales_transactions"], "transaction_id", [
        ("receipt_number", code("RCP-", "transaction_id", 10)),
        ("store_id", r("t_store", "stores", "transaction_id")),
        ("customer_id", r("t_customer", "customers", "transaction_id")),
        ("employee_id", r("t_employee", "employees_store", "transaction_id")),
        ("sold_at", _time_before(seed, "t_at", as_of, 365, "transaction_id"))])
    t["sale_lines"] = spec_table(spark, n["sale_lines"], "line_id", [
        ("transaction_id", r("sl_tx", "sales_transactions", "line_id")),
        ("variant_id", r("sl_variant", "product_variants", "line_id")),
        ("quantity", int_between(seed, "sl_qty", 1, 5, "line_id")),
        ("price", money_between(seed, "sl_price", 1.0, 500.0, "line_id"))])
    t["promotions"] = spec_table(spark, n["promotions"], "promotion_id", [
        ("store_id", r("pm_store", "stores", "promotion_id")), ("name", code("Promo ", "promotion_id", 4)),
        ("discount_pct", int_between(seed, "pm_disc", 5, 50, "promotion_id")),
        ("is_active", uniform(seed, "pm_active", "promotion_id") < 0.5)])
    t["inventory_movements"] = spec_table(spark, n["inventory_movements"], "movement_id", [
        ("inventory_id", r("m_inv", "inventory_store", "movement_id")),
        ("movement_type", pick(seed, "m_type", ["in", "out", "adjust"], "movement_id")),
        ("quantity", int_between(seed, "m_qty", 1, 100, "movement_id")),
        ("notes", F.lit(None).cast("string"))])
    return t
