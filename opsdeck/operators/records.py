"""Reports and writes over rows of the hotel, HR and store databases kept in the common exported form.

The stored rows hold every table's rows with ``row_id``, ``table_name`` and shared columns; each function
gives them the names of their own table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import as_digits, shuffled
from ..functions.ids import assign_ids, high_water
from .writes import delete_by_id, last_value


def rows_of(stored: DataFrame, table: str, key: str = "row_id") -> DataFrame:
    """The rows of one table, identified by ``key``."""
    return stored.where(F.col("table_name") == table).withColumnRenamed("row_id", key)


def check_parents(requests: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``accepted``: false when a named id is not NULL and its parent table (one key column) lacks it."""
    accepted = F.lit(True)
    for k, (column, table) in enumerate(parents.items()):
        known = table.select(F.col(table.columns[0]).alias(f"_key{k}"))
        requests = requests.join(known, F.col(column) == F.col(f"_key{k}"), "left")
        accepted = accepted & (F.col(column).isNull() | F.col(f"_key{k}").isNotNull())
    return requests.withColumn("accepted", accepted).drop(*[f"_key{k}" for k in range(len(parents))])


def new_rows(requests: DataFrame, stored: DataFrame, key: str, values: dict) -> DataFrame:
    """One new row per request: ``seq``, a ``key`` above every stored row's id, and the given columns, which may use the key."""
    return assign_ids(requests, high_water(stored, "row_id"), out=key).select("seq", key, *[v.alias(n) for n, v in values.items()])


def create_rows(checked: DataFrame, stored: DataFrame, key: str, values: dict) -> DataFrame:
    """One outcome per request: accepted ones get a new row, the others NULLs."""
    new = new_rows(checked.where("accepted"), stored, key, {"accepted": F.lit(True), **values})
    outcomes = new.unionByName(checked.where("not accepted").select("seq", "accepted"), allowMissingColumns=True)
    return outcomes.select("seq", "accepted", key, *values)


def receipt_numbers(sale: Column, stored: DataFrame, seed: int) -> Column:
    """``RCPT-LOAD-`` and eight digits for each new sale id, in no visible order and never twice."""
    return F.concat(F.lit("RCPT-LOAD-"), as_digits(shuffled(sale - F.lit(high_water(stored, "row_id") + 1), 8, seed), 8))


def unused_addresses(employee: Column, stored: DataFrame, seed: int) -> Column:
    """``load.emp.<digits>@erp.com`` for each new employee id.

    The digits are one more than in any stored address of this form, so no new address can equal a stored one.
    """
    digits = F.regexp_extract("email", "(?i)^load\\.emp\\.([0-9]+)@erp\\.com$", 1)
    longest = stored.where(F.col("email").isNotNull()).agg(F.max(F.length(digits))).first()[0] or 0
    number = employee - F.lit(high_water(stored, "row_id") + 1)
    return F.concat(F.lit("load.emp."), as_digits(shuffled(number, 12, seed), max(12, longest + 1)), F.lit("@erp.com"))


def delete_tasks(tasks: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome per request (``returned_id`` for the first to name a stored task) and the tasks left."""
    outcomes, left = delete_by_id(tasks, "task_id", requests.select("seq", F.col("task_id").alias("target_id")))
    return outcomes.select("seq", F.col("target_id").alias("task_id"), "returned_id"), left


def set_enrollment_status(enrollments: DataFrame, requests: DataFrame) -> DataFrame:
    """Enrollments after the batch: the last request per enrollment wins, completion dates stay."""
    last = last_value(requests, "enrollment_id", "status").select("enrollment_id", F.struct("status").alias("_new"))
    return enrollments.join(last, "enrollment_id", "left").select(
        "enrollment_id", F.when(F.col("_new").isNotNull(), F.col("_new.status")).otherwise(F.col("status")).alias("status"),
        F.col("end_date").alias("completion_date"))


def hotel_occupancy(reservations: DataFrame) -> DataFrame:
    """Arrivals, stays and guests per night.  Stays with the same dates are summed first, then spread over their nights."""
    kept = reservations.where("start_date < end_date and (status is null or lower(trim(status)) != 'cancelled')").select(
        "start_date", "end_date", F.coalesce("quantity", F.lit(0)).cast("long").alias("guests"))
    return (kept.groupBy("start_date", "end_date").agg(F.count(F.lit(1)).alias("n"), F.sum("guests").alias("guests"))
            .select("start_date", "n", "guests", F.explode(F.expr("sequence(start_date, date_sub(end_date, 1))")).alias("night"))
            .groupBy("night").agg(F.sum("n").alias("stays"), F.sum("guests").alias("guests"),
                                  F.sum(F.when(F.col("night") == F.col("start_date"), F.col("n")).otherwise(0)).alias("arrivals")))


HOTEL_OCCUPANCY_SQL = """
SELECT n.night, COUNT(*) AS stays, CAST(SUM(COALESCE(r.quantity, 0)) AS BIGINT) AS guests, COUNT(*) FILTER (r.start_date = n.night) AS arrivals
FROM (SELECT CAST(UNNEST(generate_series(MIN(start_date), MAX(end_date), INTERVAL 1 DAY)) AS DATE) AS night
      FROM stored_rows WHERE table_name = 'reservations') n
JOIN stored_rows r ON r.table_name = 'reservations' AND r.start_date <= n.night AND n.night < r.end_date
WHERE lower(trim(COALESCE(r.status, ''))) <> 'cancelled'
GROUP BY n.night
"""


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales figures per day; lines are summed per order before they meet their order."""
    items = lines.where("order_id is not null").groupBy("order_id").agg(F.sum("quantity").alias("items"))
    amount = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    day = orders.where("order_date is not null").join(items, "order_id", "left").groupBy(F.to_date("order_date").alias("sale_date"))
    return day.agg(F.count(F.lit(1)).alias("total_transactions"), amount("total_amount", "decimal(14,2)").alias("total_sales"),
                   amount("tax_amount", "decimal(12,2)").alias("total_tax"), amount("discount_amount", "decimal(12,2)").alias("total_discounts"),
                   F.round(amount("total_amount", "decimal(20,2)") / F.count(F.lit(1)), 2).cast("decimal(10,2)").alias("avg_transaction_value"),
                   F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("item_count"))


def failover_report(attempts: DataFrame) -> DataFrame:
    """Per run and database, how calls ended and which node failed most."""
    once = attempts.select("attempt_id", "call_id", "run_id", "db", "attempt", "node", "success").distinct()
    calls = once.groupBy("run_id", "db", "call_id").agg(
        F.max(F.expr("success and attempt = 1")).alias("first"), F.max("success").alias("any"), F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("success")).alias("failed"))
    ended = calls.groupBy("run_id", "db").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("first").alias("first_try"), F.count_if(F.expr("any and not first")).alias("rescued"),
        F.count_if(~F.col("any")).alias("lost"), F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed_attempts"))
    worst = once.where("not success").groupBy("run_id", "db", "node").agg(F.count(F.lit(1)).alias("n")).groupBy("run_id", "db").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "node")).getField("node").alias("worst_node"))
    return ended.join(worst, ["run_id", "db"], "left")


FAILOVER_SQL = """
WITH a AS (SELECT DISTINCT * FROM node_attempts),
c AS (SELECT run_id, db, call_id, bool_or(success AND attempt = 1) AS f, bool_or(success) AS s, COUNT(*) AS n, COUNT(*) FILTER (NOT success) AS bad
      FROM a GROUP BY run_id, db, call_id),
b AS (SELECT run_id, db, node, COUNT(*) AS n FROM a WHERE NOT success GROUP BY run_id, db, node),
w AS (SELECT run_id, db, node, ROW_NUMBER() OVER (PARTITION BY run_id, db ORDER BY n DESC, node) AS r FROM b)
SELECT c.run_id, c.db, COUNT(*) AS calls, COUNT(*) FILTER (f) AS first_try, COUNT(*) FILTER (s AND NOT f) AS rescued, COUNT(*) FILTER (NOT s) AS lost,
       CAST(SUM(n) AS BIGINT) AS attempts, CAST(SUM(bad) AS BIGINT) AS failed_attempts, ANY_VALUE(w.node) AS worst_node
FROM c LEFT JOIN w ON w.run_id = c.run_id AND w.db = c.db AND w.r = 1 GROUP BY c.run_id, c.db
"""
