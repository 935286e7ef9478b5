"""Order creation and order advance: requests that pick random existing rows.

A random pick of an existing row never gathers the table anywhere: the
candidate keys are numbered 0..m-1 with :func:`opsdeck.functions.ids.number_rows`
(range partitions, no global window), each request draws an index from a
keyed hash, and an equi-join on the index fetches the key.  Draws are pure
functions of (seed, request seq), so a retried task draws the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import int_between, money_between, pick, uniform, digits
from ..functions.ids import assign_ids, number_rows

ADVANCE_STATUSES = ["processing", "shipped", "delivered"]
ORDER_NUMBER_PREFIX = "ORD-LOAD-"


def numbered(keys: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``(distinct non-NULL keys with _idx 0..m-1 in key order, m)``; m is one scalar on the driver."""
    rows = number_rows(keys.select(key).where(F.col(key).isNotNull()).distinct(), [key], out="_idx")
    return rows, rows.count()


def pick_existing(requests: DataFrame, keys: DataFrame, key: str, seed: int, tag: str, out: str) -> DataFrame:
    """Add ``out``: a uniformly chosen existing ``key`` per request (NULL when there is none)."""
    idx, m = numbered(keys, key)
    draws = requests.withColumn("_want", F.floor(uniform(seed, tag, "seq") * F.lit(m)).cast("long"))
    return (draws.join(idx.select(F.col("_idx").alias("_want"), F.col(key).alias(out)), "_want", "left")
                 .drop("_want"))


def create_order_headers(requests: DataFrame, customers: DataFrame, high_water: int, seed: int = 0) -> DataFrame:
    """One pending header per request for a random existing customer; none when there are no customers."""
    picked = pick_existing(requests.select("seq", "ts"), customers, "customer_id", seed, "hdr_customer", "customer_id")
    rows = assign_ids(picked.where(F.col("customer_id").isNotNull()), high_water, out="order_id")
    return rows.select(
        "seq", "order_id", "customer_id", F.lit("pending").alias("status"),
        money_between(seed, "hdr_total", 20.0, 500.0, "seq", precision=12).alias("total_amount"),
        money_between(seed, "hdr_ship", 5.0, 30.0, "seq").alias("shipping_amount"),
        money_between(seed, "hdr_tax", 2.0, 40.0, "seq").alias("tax_amount"))


LINE_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "total_price", "discount"]


def order_lines(requests: DataFrame, customers: DataFrame, products: DataFrame, order_hw: int, line_hw: int,
                seed: int = 0) -> DataFrame:
    """Two lines per order request, carrying the request's ``seq``, ``ts`` and drawn ``customer_id``.

    The two products of an order are different: the second index is drawn
    from the other m-1 positions.  With fewer than two products a request
    creates nothing.  Materialise the result once and derive the headers
    from it with :func:`order_headers`, so the draws and ids run once.
    """
    reqs = pick_existing(requests.select("seq", "ts"), customers, "customer_id", seed, "ord_customer", "customer_id")
    pidx, m = numbered(products, "product_id")
    prices = products.select("product_id", "unit_price")
    if m < 2:
        reqs = reqs.limit(0)
    reqs = (reqs.withColumn("_i1", F.floor(uniform(seed, "ord_p1", "seq") * F.lit(m)).cast("long"))
            .withColumn("_i2", F.pmod(F.col("_i1") + 1 + F.floor(uniform(seed, "ord_p2", "seq") * F.lit(m - 1)),
                                      F.lit(m)).cast("long")))
    reqs = assign_ids(reqs, order_hw, out="order_id")
    lines = reqs.select("seq", "ts", "customer_id", "order_id", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("_i1").alias("_idx"), int_between(seed, "ord_q1", 1, 4, "seq").alias("quantity")),
        F.struct(F.lit(2).alias("n"), F.col("_i2").alias("_idx"), int_between(seed, "ord_q2", 1, 3, "seq").alias("quantity")),
    )).alias("l")).select("seq", "ts", "customer_id", "order_id", "l.n", "l._idx", "l.quantity")
    lines = (lines.join(pidx.select("_idx", "product_id"), "_idx").join(prices, "product_id", "left")
             .withColumn("total_price", money_between(seed, "ord_line_total", 10.0, 500.0, "seq", "n", precision=12))
             .withColumn("_line_key", F.col("seq") * 2 + F.col("n")))
    return assign_ids(lines, line_hw, order="_line_key", out="order_item_id").select(
        *LINE_COLUMNS[:-1], F.lit(0).cast("decimal(10,2)").alias("discount"), "seq", "ts", "customer_id")


def order_headers(lines: DataFrame, seed: int = 0) -> DataFrame:
    """One pending header per order of :func:`order_lines`, its total the sum of its lines."""
    g = (lines.groupBy("order_id")
              .agg(F.min("seq").alias("seq"), F.min("customer_id").alias("customer_id"), F.min("ts").alias("ts"),
                   F.sum("total_price").cast("decimal(12,2)").alias("total_amount")))
    epoch = F.unix_seconds(F.col("ts").cast("timestamp")).cast("string")
    return g.select("seq", "order_id", "customer_id", F.lit("pending").alias("status"),
                    money_between(seed, "ord_ship", 0.0, 30.0, "seq").alias("shipping_amount"),
                    money_between(seed, "ord_tax", 0.0, 20.0, "seq").alias("tax_amount"),
                    "total_amount",
                    F.concat(F.lit(ORDER_NUMBER_PREFIX), epoch, F.lit("-"), digits(seed, "ord_no", 4, "seq"))
                    .alias("order_number"),
                    F.col("ts").alias("order_date"))


def create_orders(requests: DataFrame, customers: DataFrame, products: DataFrame, order_hw: int, line_hw: int,
                  seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Two-line pending orders: ``(headers, lines)``, for callers that do not materialise the lines."""
    lines = order_lines(requests, customers, products, order_hw, line_hw, seed)
    return order_headers(lines, seed), lines.select(*LINE_COLUMNS)


def take_distinct(requests: DataFrame, candidates: DataFrame, key: str, seed: int, tag: str) -> DataFrame:
    """``seq, key``: request number i (in seq order) takes candidate number i (in a keyed random order).

    No candidate is taken twice; requests beyond the number of candidates
    get NULL.
    """
    reqs = number_rows(requests.select("seq"), ["seq"], out="_i")
    cands = number_rows(candidates.select(key).withColumn("_u", uniform(seed, tag, key)), ["_u", key], out="_i")
    return reqs.join(cands.select("_i", key), "_i", "left").select("seq", key)


def advance_orders(requests: DataFrame, orders: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Each request moves a different random 'pending' order forward: ``(outcomes, updated orders)``.

    Requests are numbered in ``seq`` order and pending orders in the order of
    a keyed random draw; request number i takes order number i, so no order
    is taken twice and requests beyond the pending count get NULL.
    """
    pending = orders.where(F.col("status") == F.lit("pending")).select("order_id")
    outcomes = (take_distinct(requests, pending, "order_id", seed, "advance")
                .select("seq", "order_id",
                        F.when(F.col("order_id").isNotNull(), pick(seed, "advance_to", ADVANCE_STATUSES, "seq"))
                        .alias("new_status")))
    moved = outcomes.where(F.col("order_id").isNotNull()).select("order_id", F.col("new_status").alias("_new"))
    updated = (orders.join(moved, "order_id", "left")
               .withColumn("status", F.coalesce(F.col("_new"), F.col("status"))).drop("_new"))
    return outcomes, updated
