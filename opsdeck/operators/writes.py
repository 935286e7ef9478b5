"""Set-at-a-time versions of the web-shop write routines.

A batch of requests (one row per request, ordered by ``seq``) is applied to a
table in one pass, with the result each request would have had if the batch
had run one call at a time in ``seq`` order:

* "last request wins" updates keep, per key, the request with the largest
  ``seq`` through a partial ``max(struct(seq, value))`` aggregation, so a key
  requested millions of times is pre-combined map-side and never gathered
  into one task;
* "first request wins" rules find the smallest ``seq`` per key the same way
  and join back on ``(key, seq)``, a join key that spreads a hot key's
  requests over every partition;
* new ids are dense and increasing in ``seq`` above the table's high-water
  mark (:func:`opsdeck.functions.ids.assign_ids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import suffixed_codes
from ..functions.ids import assign_ids

GENERATED_DESCRIPTION = "Generated by load test"

# Rejection texts of review creation, in the order the checks run.
RATING_OUT_OF_RANGE = "rating must be between 1 and 5"
UNKNOWN_PRODUCT = "product does not exist"
UNKNOWN_CUSTOMER = "customer does not exist"


def requests_of(requests: DataFrame, op: str) -> DataFrame:
    """The requests of one routine, one row per ``seq`` (repeated deliveries are copies)."""
    return requests.where(F.col("op") == F.lit(op)).distinct()


def last_value(requests: DataFrame, key: str, value: str, out_key: str | None = None) -> DataFrame:
    """Per non-NULL ``key``: the ``value`` of the request with the largest ``seq`` (NULL values count)."""
    return (requests.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(out_key or key))
            .agg(F.max(F.struct("seq", value)).getField(value).alias(value)))


def first_seq(requests: DataFrame, key: str) -> DataFrame:
    """Per non-NULL ``key``: the smallest ``seq``; joined back on (key, seq) it marks the first request."""
    return (requests.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("seq").alias("seq")))


def mark_first(requests: DataFrame, key: str, flag: str = "is_first") -> DataFrame:
    """Add ``flag``: true on the earliest request of each non-NULL key, false elsewhere."""
    firsts = first_seq(requests, key).withColumn(flag, F.lit(True))
    return (requests.join(firsts, [key, "seq"], "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))

# ---------------------------------------------------------------- updates


def update_order_status(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Order table after the status requests: the last request per order wins, others keep theirs."""
    last = last_value(requests.select("seq", "target_id", "status"), "target_id", "status", "order_id")
    last = last.select("order_id", F.col("status").alias("_new_status"), F.lit(True).alias("_hit"))
    return (orders.join(last, "order_id", "left")
            .withColumn("status", F.when(F.col("_hit"), F.col("_new_status")).otherwise(F.col("status")))
            .drop("_new_status", "_hit"))


def add_helpful_votes(reviews: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reviews after the votes (count + requests naming it; NULL stays NULL) and rows affected per request."""
    votes = (requests.where(F.col("target_id").isNotNull())
             .groupBy(F.col("target_id").alias("review_id")).agg(F.count(F.lit(1)).alias("_votes")))
    updated = (reviews.join(votes, "review_id", "left")
               .withColumn("helpful_count",
                           (F.col("helpful_count") + F.coalesce("_votes", F.lit(0))).cast("int"))
               .drop("_votes"))
    known = reviews.select(F.col("review_id").alias("target_id"), F.lit(1).alias("rows_affected"))
    affected = (requests.select("seq", "target_id").join(known, "target_id", "left")
                .select("seq", "target_id", F.coalesce("rows_affected", F.lit(0)).alias("rows_affected")))
    return updated, affected

# ---------------------------------------------------------------- deletes


def delete_by_id(table: DataFrame, key: str, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete rows named by ``target_id``; each existing row is returned once, to its earliest request.

    Returns (outcomes: seq, target_id, returned_id; the table without the deleted rows).
    """
    existing = table.select(F.col(key).alias("target_id"), F.lit(True).alias("_exists"))
    reqs = requests.select("seq", "target_id").join(existing, "target_id", "left")
    hits = mark_first(reqs.where(F.col("_exists")).select("seq", "target_id"), "target_id")
    outcomes = (reqs.select("seq", "target_id")
                .join(hits.where("is_first").select("seq", F.col("target_id").alias("returned_id")), "seq", "left"))
    deleted = hits.where("is_first").select(F.col("target_id").alias(key))
    remaining = table.join(deleted, key, "left_anti")
    return outcomes, remaining

# ---------------------------------------------------------------- creates


def validate_reviews(requests: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``error`` (NULL when the request may be stored): rating range first, then unknown parents."""
    p = products.select("product_id", F.lit(True).alias("_p_ok"))
    c = customers.select("customer_id", F.lit(True).alias("_c_ok"))
    checked = requests.join(p, "product_id", "left").join(c, "customer_id", "left")
    error = (F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5), F.lit(RATING_OUT_OF_RANGE))
              .when(F.col("product_id").isNotNull() & F.col("_p_ok").isNull(), F.lit(UNKNOWN_PRODUCT))
              .when(F.col("customer_id").isNotNull() & F.col("_c_ok").isNull(), F.lit(UNKNOWN_CUSTOMER)))
    return checked.withColumn("error", error).drop("_p_ok", "_c_ok")


def create_reviews(requests: DataFrame, products: DataFrame, customers: DataFrame,
                   high_water: int, now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(outcomes: seq, accepted, review_id, error; new review rows) for a batch of review requests."""
    checked = validate_reviews(requests, products, customers)
    accepted = assign_ids(checked.where(F.col("error").isNull()), high_water, out="review_id")
    new_rows = accepted.select(
        "review_id", "product_id", "customer_id", "rating", "title", "review_text",
        F.lit(False).alias("is_verified"), F.lit(0).alias("helpful_count"),
        (now if now is not None else F.col("ts")).alias("created_at"))
    outcomes = (checked.select("seq", "error")
                .join(accepted.select("seq", "review_id"), "seq", "left")
                .select("seq", F.col("error").isNull().alias("accepted"), "review_id", "error"))
    return outcomes, new_rows


def sku_owner(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per request: the smallest stored product id holding its sku exactly (NULL if none or NULL sku)."""
    owners = (products.where(F.col("sku").isNotNull())
              .groupBy("sku").agg(F.min("product_id").alias("product_id")))
    return (requests.select("seq", "sku").join(owners, "sku", "left")
            .select("seq", "sku", "product_id", F.col("product_id").isNotNull().alias("taken")))


def missing_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Creation requests whose sku is new: not stored, not NULL, the first request per sku."""
    stored = products.where(F.col("sku").isNotNull()).select("sku").distinct()
    fresh = requests.where(F.col("sku").isNotNull()).join(stored, "sku", "left_anti")
    return (mark_first(fresh, "sku").where("is_first")
            .select("sku", "seq", "name", F.col("price").cast("decimal(10,2)").alias("unit_price"),
                    F.col("cost").cast("decimal(10,2)").alias("cost_price")))


def create_products(requests: DataFrame, products: DataFrame, high_water: int, seed: int = 0) -> DataFrame:
    """New product rows for a batch, renaming a taken sku to ``sku-NNNNNN``.

    A sku keeps its text when no stored product and no earlier request holds
    it.  Every other request takes six digits that no stored, kept or other
    renamed sku has behind the same text.
    """
    stored = products.where(F.col("sku").isNotNull()).select("sku").distinct()
    reqs = requests.select("seq", "sku", "name", "price", "cost")
    flagged = mark_first(reqs.join(stored.withColumn("_stored", F.lit(True)), "sku", "left"), "sku", "_first")
    keep = F.col("sku").isNull() | (F.col("_first") & F.col("_stored").isNull())
    fixed = flagged.where(keep).select("seq", F.col("sku").alias("final_sku"), F.lit(False).alias("suffixed"))
    taken = stored.unionByName(fixed.where(F.col("final_sku").isNotNull()).select(F.col("final_sku").alias("sku")))
    renamed = suffixed_codes(flagged.where(~keep).select("seq", F.col("sku").alias("base")), taken, 6, seed)
    chosen = fixed.unionByName(renamed.select("seq", F.col("code").alias("final_sku"), F.lit(True).alias("suffixed")))
    rows = reqs.join(chosen, "seq", "inner")
    rows = assign_ids(rows, high_water, out="product_id")
    return rows.select("seq", "product_id", F.col("final_sku").alias("sku"), "suffixed", "name",
                       F.lit(GENERATED_DESCRIPTION).alias("description"),
                       F.col("price").cast("decimal(10,2)").alias("unit_price"),
                       F.col("cost").cast("decimal(10,2)").alias("cost_price"),
                       F.lit(True).alias("is_active"))


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total set to the sum of its lines' totals (NULL without non-NULL line totals)."""
    sums = lines.groupBy("order_id").agg(F.sum("total_price").alias("_sum"))
    return (orders.join(sums, "order_id", "left")
            .withColumn("total_amount", F.col("_sum").cast("decimal(12,2)")).drop("_sum"))


UPDATE_ORDER_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id, status FROM write_requests WHERE op = 'ecom_update_order'),
last AS (SELECT target_id, status FROM (
    SELECT target_id, status, ROW_NUMBER() OVER (PARTITION BY target_id ORDER BY seq DESC) AS rn
    FROM r WHERE target_id IS NOT NULL) WHERE rn = 1)
SELECT o.order_id, CASE WHEN l.target_id IS NOT NULL THEN l.status ELSE o.status END AS status
FROM shop_orders o LEFT JOIN last l ON l.target_id = o.order_id
"""

UPDATE_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id FROM write_requests WHERE op = 'ecom_update_review'),
v AS (SELECT target_id, COUNT(*) AS n FROM r WHERE target_id IS NOT NULL GROUP BY target_id)
SELECT p.review_id, CAST(p.helpful_count + COALESCE(v.n, 0) AS INTEGER) AS helpful_count
FROM product_reviews p LEFT JOIN v ON v.target_id = p.review_id
"""

DELETE_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT seq, target_id FROM write_requests WHERE op = 'ecom_delete_review'),
f AS (SELECT r.target_id, MIN(r.seq) AS seq FROM r JOIN product_reviews p ON p.review_id = r.target_id
      GROUP BY r.target_id)
SELECT r.seq, r.target_id, f.target_id AS returned_id
FROM r LEFT JOIN f ON f.seq = r.seq
"""

RESOLVE_SKU_SQL = """
WITH r AS (SELECT DISTINCT seq, sku FROM write_requests WHERE op = 'ecom_create_product'),
o AS (SELECT sku, MIN(product_id) AS product_id FROM shop_products WHERE sku IS NOT NULL GROUP BY sku)
SELECT r.seq, r.sku, o.product_id, o.product_id IS NOT NULL AS taken
FROM r LEFT JOIN o ON o.sku = r.sku
"""

INSERT_MISSING_SQL = """
WITH r AS (SELECT DISTINCT seq, sku, name, price, cost FROM write_requests WHERE op = 'ecom_create_product'),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY seq) AS rn FROM r
      WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM shop_products WHERE sku IS NOT NULL))
SELECT sku, seq, name, CAST(price AS DECIMAL(10,2)) AS unit_price, CAST(cost AS DECIMAL(10,2)) AS cost_price
FROM f WHERE rn = 1
"""

RECOMPUTE_TOTALS_SQL = """
SELECT o.order_id, CAST((SELECT SUM(l.total_price) FROM order_lines l WHERE l.order_id = o.order_id)
                        AS DECIMAL(12,2)) AS total_amount
FROM shop_orders o
"""
