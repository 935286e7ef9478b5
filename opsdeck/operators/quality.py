"""Whole-table constraint checks of the web-shop schema.

The stored databases enforce keys, references, widths and ranges one row at
a time; here each rule is one distributed pass that returns its violations
as rows.  Each table is scanned once per check: the per-column tests of a
table are folded into one ``explode`` of an array of candidate violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import primary_key

# Unique columns besides each table's first column.
UNIQUE_COLUMNS = {"shop_customers": ["email"], "shop_products": ["sku"], "shop_orders": ["order_number"]}

# References: (child table, column, parent table).  The parent key is the
# parent's first column.
FOREIGN_KEYS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("product_reviews", "customer_id", "shop_customers"),
    ("order_lines", "product_id", "shop_products"),
    ("product_categories", "product_id", "shop_products"),
    ("product_reviews", "product_id", "shop_products"),
    ("order_lines", "order_id", "shop_orders"),
    ("product_categories", "category_id", "shop_categories"),
    ("shop_categories", "parent_category_id", "shop_categories"),
]

# Declared VARCHAR widths, in characters.
WIDTHS = {
    "shop_customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "password_hash": 100,
                       "gender": 10},
    "shop_products": {"sku": 50, "name": 200},
    "shop_orders": {"status": 20, "payment_status": 20, "order_number": 30},
    "product_reviews": {"title": 200},
    "shop_categories": {"name": 100},
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, n) for each non-NULL value held by two or more rows."""
    out = []
    for name, df in tables.items():
        for col in [primary_key(name), *UNIQUE_COLUMNS.get(name, [])]:
            out.append(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                         .where(F.col("n") >= 2)
                         .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.col(col).cast("string").alias("value"), "n"))
    return _union(out)


def check_foreign_keys(tables: dict[str, DataFrame], references=FOREIGN_KEYS) -> DataFrame:
    """(table_name, row_key, column_name, value) for each non-NULL reference with no parent row."""
    out = []
    for child, col, parent in references:
        c = tables[child]
        pk = primary_key(parent)
        p = tables[parent].select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = (c.select(F.col(primary_key(child)).alias("row_key"), F.col(col).alias("value"))
                    .where(F.col("value").isNotNull())
                    .join(p, F.col("value") == F.col("_pk"), "left_anti"))
        out.append(orphans.select(F.lit(child).alias("table_name"), "row_key", F.lit(col).alias("column_name"),
                                  F.col("value").cast("long").alias("value")))
    return _union(out)


def check_types(tables: dict[str, DataFrame], widths=WIDTHS) -> DataFrame:
    """(table_name, row_key, column_name, length) for each text longer than its declared width."""
    out = []
    for name, cols in widths.items():
        if name not in tables:
            continue
        df = tables[name]
        cands = [F.when(F.char_length(c) > w, F.struct(F.lit(c).alias("column_name"),
                                                        F.char_length(c).cast("int").alias("length")))
                 for c, w in cols.items()]
        v = df.select(F.col(primary_key(name)).alias("row_key"),
                      F.explode(F.array_compact(F.array(*cands))).alias("_v"))
        out.append(v.select(F.lit(name).alias("table_name"), "row_key", "_v.column_name", "_v.length"))
    return _union(out)


# The same three checks asked of a SQL engine, one branch per checked column.
UNIQUE_VALUES_SQL = """
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, COUNT(*) AS n
  FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_customers', 'email', email, COUNT(*)
  FROM shop_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_products', 'product_id', CAST(product_id AS VARCHAR), COUNT(*)
  FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_products', 'sku', sku, COUNT(*)
  FROM shop_products WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_categories', 'category_id', CAST(category_id AS VARCHAR), COUNT(*)
  FROM shop_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'product_categories', 'pc_id', CAST(pc_id AS VARCHAR), COUNT(*)
  FROM product_categories WHERE pc_id IS NOT NULL GROUP BY pc_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), COUNT(*)
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'shop_orders', 'order_number', order_number, COUNT(*)
  FROM shop_orders WHERE order_number IS NOT NULL GROUP BY order_number HAVING COUNT(*) >= 2
UNION ALL SELECT 'order_lines', 'order_item_id', CAST(order_item_id AS VARCHAR), COUNT(*)
  FROM order_lines WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) >= 2
UNION ALL SELECT 'product_reviews', 'review_id', CAST(review_id AS VARCHAR), COUNT(*)
  FROM product_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING COUNT(*) >= 2
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'shop_orders' AS table_name, c.order_id AS row_key, 'customer_id' AS column_name, c.customer_id AS value
  FROM shop_orders c WHERE c.customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'product_reviews', c.review_id, 'customer_id', c.customer_id
  FROM product_reviews c WHERE c.customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'order_lines', c.order_item_id, 'product_id', c.product_id
  FROM order_lines c WHERE c.product_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'product_categories', c.pc_id, 'product_id', c.product_id
  FROM product_categories c WHERE c.product_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'product_reviews', c.review_id, 'product_id', c.product_id
  FROM product_reviews c WHERE c.product_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'order_lines', c.order_item_id, 'order_id', c.order_id
  FROM order_lines c WHERE c.order_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'product_categories', c.pc_id, 'category_id', c.category_id
  FROM product_categories c WHERE c.category_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_categories p WHERE p.category_id = c.category_id)
UNION ALL SELECT 'shop_categories', c.category_id, 'parent_category_id', c.parent_category_id
  FROM shop_categories c WHERE c.parent_category_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM shop_categories p WHERE p.category_id = c.parent_category_id)
"""

OVERLONG_TEXT_SQL = """
WITH v AS (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key,
         [('first_name', length(first_name), 50), ('last_name', length(last_name), 50), ('email', length(email), 100),
          ('phone', length(phone), 20), ('password_hash', length(password_hash), 100), ('gender', length(gender), 10)] AS c
    FROM shop_customers
  UNION ALL SELECT 'shop_products', product_id, [('sku', length(sku), 50), ('name', length(name), 200)] FROM shop_products
  UNION ALL SELECT 'shop_orders', order_id,
         [('status', length(status), 20), ('payment_status', length(payment_status), 20),
          ('order_number', length(order_number), 30)] FROM shop_orders
  UNION ALL SELECT 'product_reviews', review_id, [('title', length(title), 200)] FROM product_reviews
  UNION ALL SELECT 'shop_categories', category_id, [('name', length(name), 100)] FROM shop_categories),
e AS (SELECT table_name, row_key, unnest(c) AS x FROM v)
SELECT table_name, row_key, x[1] AS column_name, CAST(x[2] AS INT) AS length FROM e WHERE x[2] > x[3]
"""


def check_row_rules(reviews: DataFrame) -> DataFrame:
    """Reviews whose rating lies outside 1..5 (NULL passes)."""
    return (reviews.where(~F.col("rating").between(1, 5))
                   .select("review_id", F.lit("rating_range").alias("rule"), "rating"))


ROW_RULES_SQL = "SELECT review_id, 'rating_range' AS rule, rating FROM product_reviews WHERE rating NOT BETWEEN 1 AND 5"


def check_delete_restrict(candidates: DataFrame, key: str, children: dict[str, DataFrame]) -> DataFrame:
    """(key, child_table, n) for each candidate that a child table still refers to.

    Children are counted per key first (partial aggregation absorbs hot
    keys), then semi-joined to the candidates.
    """
    cand = candidates.select(key).where(F.col(key).isNotNull())
    out = []
    for name, child in children.items():
        n = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        out.append(n.join(cand, key, "left_semi").select(key, F.lit(name).alias("child_table"), "n"))
    return _union(out)


DELETE_RESTRICT_SQL = """
SELECT p.product_id, c.child_table, COUNT(*) AS n
FROM shop_products p JOIN (
  SELECT product_id, 'order_lines' AS child_table FROM order_lines
  UNION ALL SELECT product_id, 'product_reviews' FROM product_reviews
  UNION ALL SELECT product_id, 'product_categories' FROM product_categories) c USING (product_id)
WHERE p.is_active = false GROUP BY 1, 2
"""


def normalized_email(col: str = "email"):
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def email_case_conflicts(customers: DataFrame) -> DataFrame:
    """Normalized emails (trimmed, lower-cased) held by two or more customers, with their ids."""
    c = customers.where(F.col("email").isNotNull()).select("customer_id", normalized_email().alias("email_norm"))
    return (c.groupBy("email_norm")
             .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
             .where(F.col("n") >= 2))


EMAIL_CONFLICTS_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm, COUNT(*) AS n,
       list_sort(list(customer_id)) AS customer_ids
FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All rule violations as (table_name, row_key, rule, column_name, detail)."""
    uniq = check_unique(tables)
    uniq_rows = []
    for name, df in tables.items():
        for col in [primary_key(name), *UNIQUE_COLUMNS.get(name, [])]:
            dup = uniq.where((F.col("table_name") == name) & (F.col("column_name") == col)).select("value")
            uniq_rows.append(df.select(F.col(primary_key(name)).alias("row_key"), F.col(col).cast("string").alias("value"))
                               .join(dup, "value", "left_semi")
                               .select(F.lit(name).alias("table_name"), "row_key", F.lit("unique").alias("rule"),
                                       F.lit(col).alias("column_name"), F.col("value").alias("detail")))
    fk = check_foreign_keys(tables).select("table_name", "row_key", F.lit("foreign_key").alias("rule"), "column_name",
                                           F.col("value").cast("string").alias("detail"))
    ln = check_types(tables).select("table_name", "row_key", F.lit("length").alias("rule"), "column_name",
                                    F.col("length").cast("string").alias("detail"))
    rr = check_row_rules(tables["product_reviews"]).select(F.lit("product_reviews").alias("table_name"),
                                                          F.col("review_id").alias("row_key"),
                                                          F.lit("range").alias("rule"),
                                                          F.lit("rating").alias("column_name"),
                                                          F.col("rating").cast("string").alias("detail"))
    return _union([*uniq_rows, fk, ln, rr])


def audit_counts(tables: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """(table_name, rule, n, rows_quarantined) from the stored violation rows.

    For 'unique', n counts duplicated values: the distinct (column, value)
    pairs among the violation rows, so the tables are not scanned again.
    """
    per_rule = found.groupBy("table_name", "rule").agg(F.count_distinct("row_key").alias("rows_quarantined"))
    uniq_n = (found.where(F.col("rule") == "unique").groupBy("table_name")
                   .agg(F.count_distinct("column_name", "detail").alias("n"))
                   .withColumn("rule", F.lit("unique")))
    other_n = (found.where(F.col("rule") != "unique").groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n")))
    n = uniq_n.select("table_name", "rule", "n").unionByName(other_n)
    return n.join(per_rule, ["table_name", "rule"], "inner").select("table_name", "rule", "n", "rows_quarantined")


# The audit's counts from the four checks above; a 'unique' violation names every row holding the value.
AUDIT_COUNTS_SQL = f"""
WITH u AS ({UNIQUE_VALUES_SQL}),
f AS ({ORPHAN_REFERENCES_SQL}),
l AS ({OVERLONG_TEXT_SQL}),
r AS ({ROW_RULES_SQL}),
kv AS (
  SELECT 'shop_customers' AS t, customer_id AS k, 'customer_id' AS c, CAST(customer_id AS VARCHAR) AS v FROM shop_customers
  UNION ALL SELECT 'shop_customers', customer_id, 'email', email FROM shop_customers
  UNION ALL SELECT 'shop_products', product_id, 'product_id', CAST(product_id AS VARCHAR) FROM shop_products
  UNION ALL SELECT 'shop_products', product_id, 'sku', sku FROM shop_products
  UNION ALL SELECT 'shop_categories', category_id, 'category_id', CAST(category_id AS VARCHAR) FROM shop_categories
  UNION ALL SELECT 'product_categories', pc_id, 'pc_id', CAST(pc_id AS VARCHAR) FROM product_categories
  UNION ALL SELECT 'shop_orders', order_id, 'order_id', CAST(order_id AS VARCHAR) FROM shop_orders
  UNION ALL SELECT 'shop_orders', order_id, 'order_number', order_number FROM shop_orders
  UNION ALL SELECT 'order_lines', order_item_id, 'order_item_id', CAST(order_item_id AS VARCHAR) FROM order_lines
  UNION ALL SELECT 'product_reviews', review_id, 'review_id', CAST(review_id AS VARCHAR) FROM product_reviews),
v AS (
  SELECT kv.t AS table_name, kv.k AS row_key, 'unique' AS rule
  FROM kv JOIN u ON u.table_name = kv.t AND u.column_name = kv.c AND u.value = kv.v
  UNION ALL SELECT table_name, row_key, 'foreign_key' FROM f
  UNION ALL SELECT table_name, row_key, 'length' FROM l
  UNION ALL SELECT 'product_reviews', review_id, 'range' FROM r),
n AS (
  SELECT table_name, 'unique' AS rule, COUNT(*) AS n FROM u GROUP BY table_name
  UNION ALL SELECT table_name, 'foreign_key', COUNT(*) FROM f GROUP BY table_name
  UNION ALL SELECT table_name, 'length', COUNT(*) FROM l GROUP BY table_name
  UNION ALL SELECT 'product_reviews', 'range', COUNT(*) FROM r HAVING COUNT(*) > 0)
SELECT n.table_name, n.rule, n.n, q.rows_quarantined
FROM n JOIN (SELECT table_name, rule, COUNT(DISTINCT row_key) AS rows_quarantined FROM v GROUP BY 1, 2) q
  USING (table_name, rule)
"""
