"""Hotel, ERP, HR and department-store reads run over the stored tables.

The four other business databases share the web-shop's shape closely enough
that their read routines can be exercised on web-shop (and nation, region and
supplier) tables: each job below maps the stored columns onto the domain's
names and hands them to the generic read in :mod:`opsdeck.operators.reads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reads
from ..sources.tables import read_table

# ---------------------------------------------------------------- hotel


def hotel_read_guest(spark: SparkSession, root: str, keys=None) -> DataFrame:
    guests = read_table(spark, root, "shop_customers").withColumnRenamed("customer_id", "guest_id")
    return reads.hotel_read_guest(guests, keys)


HOTEL_GUEST_SQL = "SELECT customer_id AS guest_id, first_name, last_name, email FROM shop_customers"


def hotel_read_invoice(spark: SparkSession, root: str, keys=None) -> DataFrame:
    invoices = read_table(spark, root, "shop_orders").select(
        F.col("order_id").alias("invoice_id"), F.col("order_number").alias("invoice_number"),
        F.col("customer_id").alias("guest_id"), "total_amount", F.col("payment_status").alias("status"))
    guests = read_table(spark, root, "shop_customers").withColumnRenamed("customer_id", "guest_id")
    payments = read_table(spark, root, "order_lines").select(
        F.col("order_id").alias("invoice_id"), F.col("total_price").alias("amount"))
    return reads.hotel_read_invoice(invoices, guests, payments, keys)


HOTEL_INVOICE_SQL = """
SELECT o.order_id AS invoice_id, o.order_number AS inv_num, c.first_name || ' ' || c.last_name AS guest_name,
       o.total_amount AS total, o.payment_status AS status,
       CAST(COALESCE((SELECT SUM(l.total_price) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(22,2)) AS paid
FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
"""


def hotel_read_room(spark: SparkSession, root: str, keys=None) -> DataFrame:
    rooms = read_table(spark, root, "shop_products").select(
        F.col("product_id").alias("room_id"), F.col("sku").alias("room_number"),
        F.col("unit_price").alias("base_price"), "is_active")
    links = read_table(spark, root, "product_categories").select(
        F.col("product_id").alias("room_id"), F.col("category_id").alias("room_type_id"))
    types = read_table(spark, root, "shop_categories").select(
        F.col("category_id").alias("room_type_id"), F.col("name").alias("type_name"))
    return reads.hotel_read_room(rooms, links, types, keys)


HOTEL_ROOM_SQL = """
WITH t AS (
  SELECT pc.product_id, MIN(c.category_id) AS category_id
  FROM product_categories pc JOIN shop_categories c ON c.category_id = pc.category_id
  GROUP BY pc.product_id)
SELECT p.product_id AS room_id, p.sku AS room_number, c.name AS room_type, p.unit_price AS base_price,
       CASE WHEN p.is_active THEN 'active' WHEN NOT p.is_active THEN 'inactive' END AS status
FROM shop_products p JOIN t ON t.product_id = p.product_id JOIN shop_categories c ON c.category_id = t.category_id
"""

# ---------------------------------------------------------------- ERP


def erp_read_employee(spark: SparkSession, root: str, keys=None) -> DataFrame:
    employees = read_table(spark, root, "shop_customers").withColumnRenamed("customer_id", "employee_id")
    return reads.erp_read_employee(employees, keys)


ERP_EMPLOYEE_SQL = "SELECT customer_id AS employee_id, first_name, last_name, email FROM shop_customers"


def erp_read_employee_detail(spark: SparkSession, root: str, keys=None) -> DataFrame:
    employees = read_table(spark, root, "customer").select(
        F.col("c_custkey").cast("long").alias("employee_id"), F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("department_id"), F.col("c_acctbal").cast("double").alias("salary"),
        F.col("c_mktsegment").alias("status"))
    departments = read_table(spark, root, "nation").select(
        F.col("n_nationkey").alias("department_id"), F.col("n_name").alias("department_name"),
        F.col("n_regionkey").alias("company_id"))
    companies = read_table(spark, root, "region").select(
        F.col("r_regionkey").alias("company_id"), F.col("r_name").alias("company_name"))
    return reads.erp_read_employee_detail(employees, departments, companies, keys)


ERP_EMPLOYEE_DETAIL_SQL = """
SELECT CAST(c.c_custkey AS BIGINT) AS employee_id, c.c_name AS name, COALESCE(n.n_name, 'N/A') AS department,
       COALESCE(r.r_name, 'N/A') AS company, CAST(c.c_acctbal AS DOUBLE) AS salary, c.c_mktsegment AS status
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
"""


def erp_read_project(spark: SparkSession, root: str, keys=None) -> DataFrame:
    projects = read_table(spark, root, "shop_orders").select(
        F.col("order_id").alias("project_id"), F.col("order_number").alias("name"), "status",
        F.col("total_amount").alias("budget"))
    tasks = read_table(spark, root, "order_lines").select(F.col("order_id").alias("project_id"))
    return reads.erp_read_project(projects, tasks, keys)


ERP_PROJECT_SQL = """
SELECT o.order_id AS project_id, o.order_number AS name, o.status,
       (SELECT COUNT(*) FROM order_lines l WHERE l.order_id = o.order_id) AS task_count,
       o.total_amount AS budget
FROM shop_orders o
"""

# ---------------------------------------------------------------- HR


def hrm_read_employee(spark: SparkSession, root: str, keys=None) -> DataFrame:
    employees = read_table(spark, root, "shop_customers").select(
        F.col("customer_id").alias("employee_id"), F.col("phone").alias("employee_code"),
        "first_name", "last_name", "email")
    return reads.hrm_read_employee(employees, keys)


HRM_EMPLOYEE_SQL = "SELECT customer_id AS employee_id, phone AS code, first_name, last_name, email FROM shop_customers"


def hrm_read_enrollment(spark: SparkSession, root: str, keys=None) -> DataFrame:
    enrollments = read_table(spark, root, "product_reviews").select(
        F.col("review_id").alias("enrollment_id"), F.col("product_id").alias("program_id"),
        F.col("customer_id").alias("employee_id"), "rating", F.col("created_at").alias("enrolled_at"))
    programs = read_table(spark, root, "shop_products").select(
        F.col("product_id").alias("program_id"), F.col("name").alias("program_name"))
    employees = read_table(spark, root, "shop_customers").withColumnRenamed("customer_id", "employee_id")
    return reads.hrm_read_enrollment(enrollments, programs, employees, keys)


HRM_ENROLLMENT_SQL = """
SELECT r.review_id AS enrollment_id, p.name AS prog_name, c.first_name || ' ' || c.last_name AS employee_name,
       r.rating, r.created_at AS enrolled_at
FROM product_reviews r JOIN shop_products p ON p.product_id = r.product_id
JOIN shop_customers c ON c.customer_id = r.customer_id
"""


def hrm_read_organization(spark: SparkSession, root: str, keys=None) -> DataFrame:
    orgs = read_table(spark, root, "nation").select(F.col("n_nationkey").alias("org_id"), F.col("n_name").alias("org_name"))
    members = read_table(spark, root, "customer").select(
        F.col("c_nationkey").alias("org_id"), (F.col("c_acctbal") > 0).alias("is_active"))
    return reads.hrm_read_organization(orgs, members, keys)


HRM_ORGANIZATION_SQL = """
SELECT n.n_nationkey AS org_id, n.n_name AS org_name,
       (SELECT COUNT(*) FROM customer c WHERE c.c_nationkey = n.n_nationkey) AS emp_count,
       (SELECT COUNT(*) FROM customer c WHERE c.c_nationkey = n.n_nationkey AND c.c_acctbal > 0) AS active_count
FROM nation n
"""

# ---------------------------------------------------------------- department store


def dept_read_product(spark: SparkSession, root: str, keys=None) -> DataFrame:
    return reads.dept_read_product(read_table(spark, root, "shop_products"), keys)


DEPT_PRODUCT_SQL = "SELECT product_id, name, unit_price AS price, sku FROM shop_products"


def dept_read_inventory(spark: SparkSession, root: str, keys=None) -> DataFrame:
    stock = read_table(spark, root, "order_lines").select(
        F.col("order_item_id").alias("inventory_id"), "product_id", "quantity")
    return reads.dept_read_inventory(stock, read_table(spark, root, "shop_products"), keys)


DEPT_INVENTORY_SQL = """
SELECT l.order_item_id AS inventory_id, p.name AS product_name, l.quantity, p.unit_price AS price
FROM order_lines l JOIN shop_products p ON p.product_id = l.product_id
"""


def dept_read_promotion(spark: SparkSession, root: str, keys=None) -> DataFrame:
    promos = read_table(spark, root, "supplier").select(
        F.col("s_suppkey").cast("long").alias("promotion_id"), F.col("s_name").alias("promo_name"),
        F.col("s_nationkey").alias("store_id"), F.col("s_acctbal").cast("double").alias("discount"))
    promos = promos.withColumn("active", F.col("discount") > 0)
    stores = read_table(spark, root, "nation").select(
        F.col("n_nationkey").alias("store_id"), F.col("n_name").alias("store_name"))
    return reads.dept_read_promotion(promos, stores, keys)


DEPT_PROMOTION_SQL = """
SELECT CAST(s.s_suppkey AS BIGINT) AS promotion_id, s.s_name AS promo_name, n.n_name AS store_name,
       CAST(s.s_acctbal AS DOUBLE) AS discount, CAST(s.s_acctbal AS DOUBLE) > 0 AS active
FROM supplier s JOIN nation n ON n.n_nationkey = s.s_nationkey
"""
