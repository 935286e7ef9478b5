"""Set-at-a-time versions of the single-row read routines.

Every read takes ``keys`` (see :func:`opsdeck.functions.keys.restrict`) and
puts the key first.  Child tables are aggregated to one row per parent key
*before* the join, so a join never multiplies rows and a hot parent never
lands whole in one task; the key filter is applied to each side so Parquet
row groups are skipped on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import restrict
from ..functions.text import full_name

# ---------------------------------------------------------------- web shop


def ecom_read_order(orders: DataFrame, customers: DataFrame, lines: DataFrame, keys=None) -> DataFrame:
    """Order with its customer's name (inner) and its line count (0 if none)."""
    o = restrict(orders, "order_id", keys).select("order_id", "customer_id", "order_number", "status", "total_amount")
    counts = (restrict(lines.select("order_id"), "order_id", keys)
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count")))
    c = customers.select("customer_id", "first_name", "last_name")
    return (o.join(c, "customer_id", "inner")
             .join(counts, "order_id", "left")
             .select("order_id", F.col("order_number").alias("order_num"), full_name().alias("customer"),
                     "status", F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                     F.col("total_amount").alias("total")))


def ecom_read_customer(customers: DataFrame, orders: DataFrame, keys=None) -> DataFrame:
    """Customer with distinct order count and sum of stored totals (0 if none)."""
    c = restrict(customers, "customer_id", keys).select("customer_id", "first_name", "last_name", "email")
    agg = (restrict(orders.select("customer_id", "order_id", "total_amount"), "customer_id", keys)
           .where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct("order_id").alias("recent_orders"), F.sum("total_amount").alias("spent")))
    return (c.join(agg, "customer_id", "left")
             .select("customer_id", "first_name", "last_name", "email",
                     F.coalesce("recent_orders", F.lit(0)).cast("long").alias("recent_orders"),
                     F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent")))


def ecom_read_product(products: DataFrame, links: DataFrame, categories: DataFrame, keys=None) -> DataFrame:
    """One row per category link ('Uncategorized' when the category is unknown or the product has none)."""
    p = restrict(products, "product_id", keys).select("product_id", "name", "unit_price")
    l = restrict(links.select("product_id", "category_id"), "product_id", keys)
    cat = categories.select("category_id", F.col("name").alias("category_name"))
    return (p.join(l, "product_id", "left")
             .join(cat, "category_id", "left")
             .select("product_id", "name", "unit_price",
                     F.coalesce("category_name", F.lit("Uncategorized")).alias("category")))


def ecom_read_product_price(products: DataFrame, keys=None) -> DataFrame:
    return restrict(products, "product_id", keys).select("product_id", "name", "unit_price")


PRODUCT_PRICE_SQL = "SELECT product_id, name, unit_price FROM shop_products"


def customer_order_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order, customer email and product SKU (left lookups)."""
    o = orders.select("order_id", "order_number", "order_date", F.col("status"), "customer_id")
    c = customers.select("customer_id", "email")
    p = products.select("product_id", "sku")
    return (lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price")
                 .join(o, "order_id", "left")
                 .join(c, "customer_id", "left")
                 .join(p, "product_id", "left")
                 .select("order_item_id", "order_id", "order_number", "order_date", "status", "customer_id",
                         "email", "product_id", "sku", "quantity", "unit_price", "total_price"))


ORDER_LINE_WIDE_SQL = """
SELECT l.order_item_id, l.order_id, o.order_number, o.order_date, o.status, o.customer_id, c.email,
       l.product_id, p.sku, l.quantity, l.unit_price, l.total_price
FROM order_lines l
LEFT JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN shop_products p ON p.product_id = l.product_id
"""

# ---------------------------------------------------------------- hotel


def hotel_read_guest(guests: DataFrame, keys=None) -> DataFrame:
    cols = ["guest_id", "first_name", "last_name", "email"]
    if "nationality" in guests.columns:
        cols.append("nationality")
    return restrict(guests, "guest_id", keys).select(*cols)


def hotel_read_invoice(invoices: DataFrame, guests: DataFrame, payments: DataFrame, keys=None) -> DataFrame:
    """Invoice with its guest (inner) and the amount paid against it (0 if nothing).

    ``invoices``: invoice_id, invoice_number, guest_id, total_amount, status;
    ``payments``: invoice_id, amount.
    """
    inv = restrict(invoices, "invoice_id", keys)
    paid = (restrict(payments.select("invoice_id", "amount"), "invoice_id", keys)
            .groupBy("invoice_id").agg(F.sum("amount").alias("paid_sum")))
    g = guests.select("guest_id", "first_name", "last_name")
    return (inv.join(g, "guest_id", "inner")
               .join(paid, "invoice_id", "left")
               .select("invoice_id", F.col("invoice_number").alias("inv_num"), full_name().alias("guest_name"),
                       F.col("total_amount").alias("total"), "status",
                       F.coalesce("paid_sum", F.lit(0)).cast("decimal(22,2)").alias("paid")))


def hotel_read_room(rooms: DataFrame, room_type_links: DataFrame, room_types: DataFrame, keys=None) -> DataFrame:
    """Room with its type: the existing type with the smallest id among its links; untyped rooms drop.

    ``rooms``: room_id, room_number, base_price, is_active; links: room_id,
    room_type_id; ``room_types``: room_type_id, type_name.
    """
    r = restrict(rooms, "room_id", keys)
    t = room_types.select("room_type_id", "type_name")
    chosen = (restrict(room_type_links.select("room_id", "room_type_id"), "room_id", keys)
              .join(t.select("room_type_id"), "room_type_id", "left_semi")
              .groupBy("room_id").agg(F.min("room_type_id").alias("room_type_id")))
    return (r.join(chosen, "room_id", "inner").join(t, "room_type_id", "inner")
             .select("room_id", "room_number", F.col("type_name").alias("room_type"), "base_price",
                     F.when(F.col("is_active"), "active").when(~F.col("is_active"), "inactive").alias("status")))

# ---------------------------------------------------------------- ERP


def erp_read_employee(employees: DataFrame, keys=None) -> DataFrame:
    return restrict(employees, "employee_id", keys).select("employee_id", "first_name", "last_name", "email")


def erp_read_employee_detail(employees: DataFrame, departments: DataFrame, companies: DataFrame, keys=None) -> DataFrame:
    """Employee with department and company names ('N/A' when missing); never drops an employee.

    ``employees``: employee_id, name, department_id, salary, status;
    ``departments``: department_id, department_name, company_id;
    ``companies``: company_id, company_name.  The company hangs off the department.
    """
    e = restrict(employees, "employee_id", keys)
    d = departments.select("department_id", "department_name", "company_id")
    c = companies.select("company_id", "company_name")
    return (e.join(d, "department_id", "left").join(c, "company_id", "left")
             .select("employee_id", "name", F.coalesce("department_name", F.lit("N/A")).alias("department"),
                     F.coalesce("company_name", F.lit("N/A")).alias("company"),
                     "salary", "status"))


def erp_read_project(projects: DataFrame, tasks: DataFrame, keys=None) -> DataFrame:
    """Project with its task count (0 if none).  ``tasks``: project_id per task."""
    p = restrict(projects, "project_id", keys)
    n = (restrict(tasks.select("project_id"), "project_id", keys)
         .groupBy("project_id").agg(F.count(F.lit(1)).alias("task_count")))
    return (p.join(n, "project_id", "left")
             .select("project_id", "name", "status", F.coalesce("task_count", F.lit(0)).cast("long").alias("task_count"),
                     "budget"))

# ---------------------------------------------------------------- HR


def hrm_read_employee(employees: DataFrame, keys=None) -> DataFrame:
    return (restrict(employees, "employee_id", keys)
            .select("employee_id", F.col("employee_code").alias("code"), "first_name", "last_name", "email"))


def hrm_read_enrollment(enrollments: DataFrame, programs: DataFrame, employees: DataFrame, keys=None) -> DataFrame:
    """Enrollment with program name and employee name, both inner.

    ``enrollments``: enrollment_id, program_id, employee_id, rating, enrolled_at.
    """
    e = restrict(enrollments, "enrollment_id", keys)
    p = programs.select("program_id", F.col("program_name"))
    m = employees.select("employee_id", "first_name", "last_name")
    return (e.join(p, "program_id", "inner").join(m, "employee_id", "inner")
             .select("enrollment_id", F.col("program_name").alias("prog_name"), full_name().alias("employee_name"),
                     "rating", "enrolled_at"))


def hrm_read_organization(organizations: DataFrame, employees: DataFrame, keys=None, active=None) -> DataFrame:
    """Headcount and active headcount per organization (0 when none).

    ``employees``: org_id and a boolean ``is_active`` (NULL counts as not active).
    """
    o = restrict(organizations, "org_id", keys)
    n = (restrict(employees.select("org_id", "is_active"), "org_id", keys)
         .groupBy("org_id")
         .agg(F.count(F.lit(1)).alias("emp_count"), F.count_if(F.coalesce("is_active", F.lit(False))).alias("active_count")))
    return (o.join(n, "org_id", "left")
             .select("org_id", "org_name", F.coalesce("emp_count", F.lit(0)).cast("long").alias("emp_count"),
                     F.coalesce("active_count", F.lit(0)).cast("long").alias("active_count")))

# ---------------------------------------------------------------- department store


def dept_read_product(products: DataFrame, keys=None) -> DataFrame:
    return (restrict(products, "product_id", keys)
            .select("product_id", "name", F.col("unit_price").alias("price"), "sku"))


def dept_read_inventory(inventory: DataFrame, products: DataFrame, keys=None) -> DataFrame:
    """Stock row with its product's name and price (inner)."""
    i = restrict(inventory, "inventory_id", keys).select("inventory_id", "product_id", "quantity")
    p = products.select("product_id", F.col("name").alias("product_name"), F.col("unit_price").alias("price"))
    return i.join(p, "product_id", "inner").select("inventory_id", "product_name", "quantity", "price")


def dept_read_promotion(promotions: DataFrame, stores: DataFrame, keys=None) -> DataFrame:
    """Promotion with its store (inner).  ``promotions``: promotion_id, promo_name, store_id, discount, active."""
    pr = restrict(promotions, "promotion_id", keys)
    s = stores.select("store_id", "store_name")
    return pr.join(s, "store_id", "inner").select("promotion_id", "promo_name", "store_name", "discount", "active")
