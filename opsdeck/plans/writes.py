"""Web-shop write jobs: a batch of requests from ``write_requests`` applied to the stored tables.

Each job reads the requests of one routine, applies them set-at-a-time
(:mod:`opsdeck.operators.writes`), writes what the routine changes into a new
folder under the shared store and returns the per-request or per-row result
read back from that folder, so the caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import assign_ids, high_water
from ..operators import orders as o
from ..operators import writes as w
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .storage import run_folder, write_new


def _requests(spark: SparkSession, root: str, op: str) -> DataFrame:
    return w.requests_of(read_table(spark, root, "write_requests"), op)


def ecom_update_order(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply status requests; write the whole updated order table."""
    orders = read_table(spark, root, "shop_orders")
    updated = w.update_order_status(orders, _requests(spark, root, "ecom_update_order"))
    out = out or run_folder(spark, "ecom_update_order", root)
    write_new(updated, f"{out}/shop_orders")
    return spark.read.parquet(f"{out}/shop_orders").select("order_id", "status")


def ecom_update_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply helpful votes; write the updated review table and rows affected per request."""
    reviews = read_table(spark, root, "product_reviews")
    updated, affected = w.add_helpful_votes(reviews, _requests(spark, root, "ecom_update_review"))
    out = out or run_folder(spark, "ecom_update_review", root)
    write_new(updated, f"{out}/product_reviews")
    write_new(affected, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/product_reviews").select("review_id", "helpful_count")


def ecom_delete_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete reviews by id; write the remaining reviews and one outcome per request."""
    reviews = read_table(spark, root, "product_reviews")
    outcomes, remaining = w.delete_by_id(reviews, "review_id", _requests(spark, root, "ecom_delete_review"))
    out = out or run_folder(spark, "ecom_delete_review", root)
    write_new(remaining, f"{out}/product_reviews")
    write_new(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def ecom_create_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate review requests; append accepted reviews; one outcome per request."""
    reviews = read_table(spark, root, "product_reviews")
    outcomes, new_rows = w.create_reviews(
        _requests(spark, root, "ecom_create_review"),
        read_table(spark, root, "shop_products", ["product_id"]),
        read_table(spark, root, "shop_customers", ["customer_id"]),
        high_water(reviews, "review_id"))
    out = out or run_folder(spark, "ecom_create_review", root)
    write_new(new_rows, f"{out}/product_reviews_added")
    write_new(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def ecom_create_product(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Create one product per request (taken skus renamed); append them and return one row per request."""
    checkpoint_dir(spark)
    products = read_table(spark, root, "shop_products")
    rows = w.create_products(_requests(spark, root, "ecom_create_product"), products,
                             high_water(products, "product_id"), seed=seed)
    out = out or run_folder(spark, "ecom_create_product", root)
    write_new(rows, f"{out}/products_added")
    return spark.read.parquet(f"{out}/products_added")


def resolve_sku(spark: SparkSession, root: str) -> DataFrame:
    """Which stored product already holds each creation request's sku."""
    return w.sku_owner(_requests(spark, root, "ecom_create_product"), read_table(spark, root, "shop_products"))


def insert_missing_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert-if-absent by sku; append the inserted rows with new ids and return them without."""
    products = read_table(spark, root, "shop_products")
    rows = w.missing_products(_requests(spark, root, "ecom_create_product"), products)
    out = out or run_folder(spark, "insert_missing_products", root)
    write_new(assign_ids(rows, high_water(products, "product_id"), out="product_id"), f"{out}/products_added")
    return spark.read.parquet(f"{out}/products_added").select(*rows.columns)


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "shop_orders", ["order_id"])
    lines = read_table(spark, root, "order_lines", ["order_id", "total_price"])
    return w.recompute_order_totals(orders, lines).select("order_id", "total_amount")


def product_table_after(spark: SparkSession, root: str, added: str) -> DataFrame:
    """The product table as stored plus rows appended by a creation job."""
    stored = read_table(spark, root, "shop_products", ["product_id", "sku"])
    return stored.unionByName(spark.read.parquet(added).select("product_id", F.col("sku")), allowMissingColumns=True)


def ecom_create_order_header(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Pending headers without lines for random customers; appended and returned."""
    orders = read_table(spark, root, "shop_orders", ["order_id"])
    rows = o.create_order_headers(_requests(spark, root, "ecom_create_order_header"),
                                  read_table(spark, root, "shop_customers", ["customer_id"]),
                                  high_water(orders, "order_id"), seed)
    out = out or run_folder(spark, "ecom_create_order_header", root)
    write_new(rows, f"{out}/orders_added")
    return spark.read.parquet(f"{out}/orders_added")


def ecom_create_order(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Two-line pending orders for random customers and products; headers and lines appended together.

    Lines are written first and headers last, into one new folder: a reader
    that finds the headers finds their lines.
    """
    checkpoint_dir(spark)
    drawn = o.order_lines(
        _requests(spark, root, "ecom_create_order"),
        read_table(spark, root, "shop_customers", ["customer_id"]),
        read_table(spark, root, "shop_products", ["product_id", "unit_price"]),
        high_water(read_table(spark, root, "shop_orders", ["order_id"]), "order_id"),
        high_water(read_table(spark, root, "order_lines", ["order_item_id"]), "order_item_id"), seed).checkpoint()
    headers = o.order_headers(drawn, seed)
    out = out or run_folder(spark, "ecom_create_order", root)
    write_new(drawn.select(*o.LINE_COLUMNS), f"{out}/order_lines_added")
    write_new(headers, f"{out}/orders_added")
    return spark.read.parquet(f"{out}/orders_added").select(
        "seq", "order_id", "customer_id", "status", "shipping_amount", "tax_amount", "total_amount", "order_number")


def ecom_advance_orders(spark: SparkSession, root: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Each request advances a different random pending order; writes the order table, returns outcomes."""
    checkpoint_dir(spark)
    outcomes, updated = o.advance_orders(_requests(spark, root, "ecom_advance_orders"),
                                         read_table(spark, root, "shop_orders"), seed)
    outcomes = outcomes.checkpoint()
    out = out or run_folder(spark, "ecom_advance_orders", root)
    write_new(updated, f"{out}/shop_orders")
    write_new(outcomes, f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")
