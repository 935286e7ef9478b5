"""A mixed batch of web-shop write requests, run through every routine at once.

Calls in a live run interleave by thread timing; a batch needs a stated
order instead.  Reads and random picks see the tables as they were when the
batch started; then inserts run, parents first (products, order headers with
their lines, reviews), then updates (order statuses, helpful votes, order
advances), then deletes (reviews).  Each routine is one set-at-a-time operator
from :mod:`opsdeck.operators.writes` or :mod:`opsdeck.operators.orders`, and
each request leaves one call event with its outcome, in the call-log layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import high_water
from ..operators import orders as o
from ..operators import writes as w
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .storage import run_folder, stored_once, write_new

ROUTINE_TYPES = {
    "ecom_create_product": "C", "ecom_create_review": "C", "ecom_create_order": "C",
    "ecom_create_order_header": "C", "ecom_update_review": "U", "ecom_update_order": "U",
    "ecom_advance_orders": "U", "ecom_delete_review": "D",
}
UNKNOWN_ROUTINE = "unknown routine"
NO_PRODUCTS = "fewer than two products to order"
NO_CUSTOMERS = "no customer to order for"

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "shipping_amount", "tax_amount",
                 "discount_amount", "status", "payment_status", "order_number"]


def _outcome(df: DataFrame, success, error=None, rows=None) -> DataFrame:
    return df.select("seq", F.lit(success).alias("success") if isinstance(success, bool) else success.alias("success"),
                     (error if error is not None else F.lit(None).cast("string")).alias("error"),
                     (rows if rows is not None else F.lit(None).cast("long")).cast("long").alias("rows_affected"))


def apply_write_requests(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Apply every request of ``write_requests``; write the changed tables and return one call event per request."""
    checkpoint_dir(spark)
    requests = stored_once(read_table(spark, root, "write_requests").distinct(), "requests")

    def reqs(op):
        return requests.where(F.col("op") == op)

    products = read_table(spark, root, "shop_products")
    customers = read_table(spark, root, "shop_customers", ["customer_id"])
    orders = read_table(spark, root, "shop_orders")
    lines = read_table(spark, root, "order_lines")
    reviews = read_table(spark, root, "product_reviews")
    outcomes = []

    # Inserts, parents first.
    new_products = stored_once(w.create_products(reqs("ecom_create_product"), products, high_water(products, "product_id"), seed=seed), "products")
    outcomes.append(_outcome(new_products, True, rows=F.lit(1)))
    products_after = products.select("product_id").unionByName(new_products.select("product_id"))

    order_hw = high_water(orders, "order_id")
    drawn = stored_once(o.order_lines(reqs("ecom_create_order"), customers, products.select("product_id", "unit_price"),
                                      order_hw, high_water(lines, "order_item_id"), seed), "lines")
    headers = stored_once(o.order_headers(drawn, seed), "orders")
    new_lines = drawn.select(*o.LINE_COLUMNS)
    made = headers.select("seq", F.lit(True).alias("_ok"))
    outcomes.append(_outcome(reqs("ecom_create_order").join(made, "seq", "left"),
                             F.coalesce(F.col("_ok"), F.lit(False)),
                             F.when(F.col("_ok").isNull(), F.lit(NO_PRODUCTS)),
                             F.when(F.col("_ok"), F.lit(3)).otherwise(F.lit(0))))
    header_hw = max(order_hw, high_water(headers, "order_id"))
    bare = stored_once(o.create_order_headers(reqs("ecom_create_order_header"), customers, header_hw, seed), "headers")
    made = bare.select("seq", F.lit(True).alias("_ok"))
    outcomes.append(_outcome(reqs("ecom_create_order_header").join(made, "seq", "left"),
                             F.coalesce(F.col("_ok"), F.lit(False)),
                             F.when(F.col("_ok").isNull(), F.lit(NO_CUSTOMERS)),
                             F.when(F.col("_ok"), F.lit(1)).otherwise(F.lit(0))))

    review_out, new_reviews = w.create_reviews(reqs("ecom_create_review"), products_after, customers,
                                               high_water(reviews, "review_id"))
    # Outcomes and new rows are each read twice below; materialise them once.
    review_out, new_reviews = stored_once(review_out, "review_outcomes"), stored_once(new_reviews, "reviews")
    outcomes.append(_outcome(review_out, F.col("accepted"), F.col("error"),
                             F.when(F.col("accepted"), F.lit(1)).otherwise(F.lit(0))))

    created_orders = (headers.withColumnRenamed("ts", "order_date").drop("seq")
                      .unionByName(bare.drop("seq"), allowMissingColumns=True))
    orders_now = orders.unionByName(created_orders, allowMissingColumns=True).select(*ORDER_COLUMNS)
    reviews_now = reviews.unionByName(new_reviews, allowMissingColumns=True)

    # Updates.
    status_reqs = reqs("ecom_update_order")
    orders_now = w.update_order_status(orders_now, status_reqs)
    known_orders = orders_now.select(F.col("order_id").alias("target_id"), F.lit(1).alias("_n"))
    outcomes.append(_outcome(status_reqs.join(known_orders, "target_id", "left"), True,
                             rows=F.coalesce(F.col("_n"), F.lit(0))))
    reviews_now, voted = w.add_helpful_votes(reviews_now, reqs("ecom_update_review"))
    outcomes.append(_outcome(voted, True, rows=F.col("rows_affected")))
    advanced, _ = o.advance_orders(reqs("ecom_advance_orders"), orders, seed)
    advanced = stored_once(advanced, "advanced")
    moved = advanced.where(F.col("order_id").isNotNull()).select("order_id", F.col("new_status").alias("_adv"))
    orders_now = (orders_now.join(moved, "order_id", "left")
                  .withColumn("status", F.coalesce("_adv", "status")).drop("_adv"))
    outcomes.append(_outcome(advanced, True, rows=F.when(F.col("order_id").isNotNull(), 1).otherwise(0)))

    # Deletes, children first.
    deleted, reviews_now = w.delete_by_id(reviews_now, "review_id", reqs("ecom_delete_review"))
    outcomes.append(_outcome(deleted, True, rows=F.when(F.col("returned_id").isNotNull(), 1).otherwise(0)))

    unknown = requests.where(~F.col("op").isin(*ROUTINE_TYPES))
    outcomes.append(_outcome(unknown, False, F.lit(UNKNOWN_ROUTINE), F.lit(0)))

    results = outcomes[0]
    for x in outcomes[1:]:
        results = results.unionByName(x)
    crud = F.create_map(*[v for k, t in ROUTINE_TYPES.items() for v in (F.lit(k), F.lit(t))])
    events = (requests.select("job_id", "seq", "ts", "op").join(results, "seq", "left")
              .select("job_id", "seq", "ts", F.lit("e_commerce").alias("db"),
                      F.coalesce(F.element_at(crud, F.col("op")), F.lit("?")).alias("crud_type"), "op",
                      F.coalesce("success", F.lit(False)).alias("success"), "error", "rows_affected"))

    out = out or run_folder(spark, "apply_write_requests", root)
    write_new(new_products.drop("seq", "suffixed"), f"{out}/shop_products_added")
    write_new(new_lines, f"{out}/order_lines_added")
    write_new(orders_now, f"{out}/shop_orders")
    write_new(reviews_now, f"{out}/product_reviews")
    write_new(events, f"{out}/events", ["job_id"])
    return spark.read.parquet(f"{out}/events").select(
        F.col("job_id").cast("long"), "seq", "ts", "db", "crud_type", "op", "success", "error", "rows_affected")
