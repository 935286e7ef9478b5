"""Declared schemas of the stored tables.

Keys and references are 64-bit, money is decimal and times are timestamps
without zone, as the operational databases declare them.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.TimestampNTZType()
DATE = T.DateType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "load_jobs": _struct(("job_id", L), ("env", S), ("seconds", I), ("threads", I), ("users", I),
                         ("status", S), ("started", TS), ("elapsed", D)),
    "op_events": _struct(("job_id", L), ("seq", L), ("ts", TS), ("db", S), ("crud_type", S), ("op", S),
                         ("success", B), ("error", S), ("thread", I), ("app", S), ("user", S),
                         ("node", S), ("rows_affected", L)),
    "command_events": _struct(("id", L), ("seq", L), ("ts", TS), ("source", S), ("command", S),
                              ("status", S), ("output", S)),
    "shop_customers": _struct(("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
                              ("phone", S), ("password_hash", S), ("registered_at", TS), ("is_active", B),
                              ("last_login", TS), ("date_of_birth", DATE), ("gender", S)),
    "shop_products": _struct(("product_id", L), ("sku", S), ("name", S), ("description", S),
                             ("unit_price", dec(10, 2)), ("cost_price", dec(10, 2)), ("weight", dec(8, 2)),
                             ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "shop_categories": _struct(("category_id", L), ("name", S), ("description", S),
                               ("parent_category_id", L), ("is_active", B), ("display_order", I)),
    "product_categories": _struct(("pc_id", L), ("product_id", L), ("category_id", L)),
    "shop_orders": _struct(("order_id", L), ("customer_id", L), ("order_date", TS),
                           ("total_amount", dec(12, 2)), ("shipping_amount", dec(10, 2)),
                           ("tax_amount", dec(10, 2)), ("discount_amount", dec(10, 2)), ("status", S),
                           ("payment_status", S), ("order_number", S)),
    "order_lines": _struct(("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I),
                           ("unit_price", dec(10, 2)), ("total_price", dec(12, 2)), ("discount", dec(10, 2))),
    "product_reviews": _struct(("review_id", L), ("product_id", L), ("customer_id", L), ("rating", I),
                               ("title", S), ("review_text", S), ("is_verified", B), ("helpful_count", I),
                               ("created_at", TS)),
    "write_requests": _struct(("seq", L), ("ts", TS), ("job_id", L), ("op", S), ("target_id", L),
                              ("customer_id", L), ("product_id", L), ("status", S), ("sku", S), ("name", S),
                              ("price", dec(10, 2)), ("cost", dec(10, 2)), ("rating", I), ("title", S),
                              ("review_text", S)),
    "change_log": _struct(("seq", L), ("ts", TS), ("db", S), ("table_name", S), ("op", S), ("key", L),
                          ("row", S)),
    "replica_log": _struct(("id", L), ("ts", TS), ("replica", S), ("db", S), ("table_name", S), ("step", S), ("upto_seq", L)),
    "customer": _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
                        ("c_mktsegment", S)),
    "supplier": _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
    "nation": _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "region": _struct(("r_regionkey", I), ("r_name", S)),
}

# The web-shop tables with their primary key (first column).
SHOP_TABLES = ["shop_customers", "shop_products", "shop_categories", "product_categories",
               "shop_orders", "order_lines", "product_reviews"]

# Tables a load leaves behind, audited by the row-count check.
AUDITED_TABLES = ["load_jobs", "op_events", "command_events", *SHOP_TABLES, "write_requests", "change_log"]


def primary_key(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]
