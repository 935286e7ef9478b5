"""Set-at-a-time write routines of the hotel, ERP, HR and store databases.

They follow the same rules as :mod:`opsdeck.operators.writes`: a batch of
requests gives the table each request would have left had the batch run one
call at a time in ``seq`` order.  Appending a note per request keeps the
order with a two-level aggregation: notes are first joined per
(key, seq chunk), so a key named by very many requests is pre-combined across
tasks, and only the few chunk texts per key meet at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import suffixed_codes
from ..functions.text import ts_text
from .writes import last_value, mark_first

NOTE_CHUNK = 4096
REVIEWED_SUFFIX = " | reviewed"
UPDATED_PREFIX = " | updated "


def _known(requests: DataFrame, table: DataFrame, key: str, req_key: str = "target_id") -> DataFrame:
    return requests.join(table.select(F.col(key).alias(req_key)), req_key, "left_semi")


def set_last(table: DataFrame, key: str, column: str, requests: DataFrame, value: str,
             req_key: str = "target_id") -> DataFrame:
    """``column`` set to the ``value`` of the last request naming each key (NULL sets NULL)."""
    last = last_value(requests.select("seq", req_key, value), req_key, value, key)
    last = last.select(key, F.col(value).alias("_new"), F.lit(True).alias("_hit"))
    return (table.join(last, key, "left")
            .withColumn(column, F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column)))
            .drop("_new", "_hit"))


def set_by_match(table: DataFrame, match: str, column: str, requests: DataFrame, req_match: str, value: str,
                 valid: Column) -> tuple[DataFrame, DataFrame]:
    """Set ``column`` on every row whose ``match`` equals a request's ``req_match`` exactly.

    Requests failing ``valid`` are rejected and change nothing, so the latest
    valid request per match value wins.  Returns ``(table, rejected)``.
    """
    reqs = requests.select("seq", req_match, value).withColumn("_ok", F.coalesce(valid, F.lit(False)))
    rejected = reqs.where(~F.col("_ok")).select("seq", req_match, value)
    last = last_value(reqs.where(F.col("_ok")), req_match, value, match)
    last = last.select(match, F.col(value).alias("_new"), F.lit(True).alias("_hit"))
    out = (table.join(last, match, "left")
           .withColumn(column, F.when(F.col("_hit"), F.col("_new").cast(table.schema[column].dataType))
                       .otherwise(F.col(column)))
           .drop("_new", "_hit"))
    return out, rejected


def approve_once(table: DataFrame, key: str, flag: str, text: str, requests: DataFrame,
                 suffix: str = REVIEWED_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Rows named by a request with ``flag`` false become true with ``suffix`` appended to ``text``, once.

    Returns ``(table, rows_affected per request)``: the first request naming
    an unapproved row affects it, later ones find it approved.
    """
    pending = table.where(F.col(flag) == F.lit(False)).select(F.col(key).alias("target_id"), F.lit(True).alias("_p"))
    reqs = requests.select("seq", "target_id").join(pending, "target_id", "left")
    firsts = mark_first(reqs.where(F.col("_p")).select("seq", "target_id"), "target_id")
    affected = (reqs.select("seq", "target_id")
                .join(firsts.where("is_first").select("seq", F.lit(1).alias("rows_affected")), "seq", "left")
                .withColumn("rows_affected", F.coalesce("rows_affected", F.lit(0))))
    hit = firsts.where("is_first").select(F.col("target_id").alias(key), F.lit(True).alias("_hit"))
    out = (table.join(hit, key, "left")
           .withColumn(text, F.when(F.col("_hit"), F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(suffix)))
                       .otherwise(F.col(text)))
           .withColumn(flag, F.when(F.col("_hit"), F.lit(True)).otherwise(F.col(flag)))
           .drop("_hit"))
    return out, affected


def ordered_notes(requests: DataFrame, key: str, note: Column, chunk: int = NOTE_CHUNK) -> DataFrame:
    """Per ``key``: the ``note`` of every request naming it, joined in ``seq`` order.

    Level one joins the notes of each (key, seq chunk) and runs partial
    aggregation in every task; level two joins a key's chunk texts.
    """
    rows = requests.where(F.col(key).isNotNull()).select(key, "seq", note.alias("_note"))
    per_chunk = (rows.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)).cast("long"))
                 .groupBy(key, "_chunk")
                 .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "_note"))),
                                               lambda s: s["_note"]), "").alias("_text")))
    return (per_chunk.groupBy(key)
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))),
                                          lambda s: s["_text"]), "").alias("notes")))


def append_update_notes(table: DataFrame, key: str, notes: str, requests: DataFrame,
                        base_if_named: Column | None = None) -> DataFrame:
    """``notes`` = stored notes (NULL as '') + ' | updated <ts>' per request naming the row, in seq order."""
    added = ordered_notes(requests.withColumnRenamed("target_id", key), key,
                          F.concat(F.lit(UPDATED_PREFIX), ts_text("ts")))
    base = base_if_named if base_if_named is not None else F.coalesce(F.col(notes), F.lit(""))
    return (table.join(added.withColumnRenamed("notes", "_added"), key, "left")
            .withColumn(notes, F.when(F.col("_added").isNotNull(), F.concat(base, F.col("_added")))
                        .otherwise(F.col(notes)))
            .drop("_added"))


def delete_unless_referenced(table: DataFrame, key: str, children: DataFrame, child_key: str,
                             requests: DataFrame, req_key: str = "target_id") -> tuple[DataFrame, DataFrame]:
    """Delete requested rows unless a child row refers to them (restrict).

    Returns ``(outcomes: seq, <key>, refused, returned_id; remaining table)``.
    Only requested ids are checked against the children.  The children's keys
    are made distinct in every task first, so a parent with very many children
    sends few rows.
    """
    reqs = requests.select("seq", F.col(req_key).alias(key))
    existing = table.select(key, F.lit(True).alias("_exists"))
    asked = reqs.select(key).where(F.col(key).isNotNull()).distinct()
    referenced = (asked.join(children.select(F.col(child_key).alias(key)).distinct(), key, "left_semi")
                  .select(key, F.lit(True).alias("_ref")))
    checked = reqs.join(existing, key, "left").join(referenced, key, "left")
    refused = F.coalesce(F.col("_exists") & F.col("_ref"), F.lit(False))
    checked = checked.withColumn("refused", refused)
    deletable = checked.where(F.col("_exists") & ~F.col("refused")).select("seq", key)
    firsts = mark_first(deletable, key).where("is_first").select("seq", F.col(key).alias("returned_id"))
    outcomes = checked.select("seq", key, "refused").join(firsts, "seq", "left")
    remaining = table.join(firsts.select(F.col("returned_id").alias(key)), key, "left_anti")
    return outcomes, remaining


CLOCK_IN = "08:00:00"
PROJECT_CODE_PREFIX = "PRJ-"
TASK_NAMES = ["Task 1", "Task 2", "Task 3"]


def create_attendance(requests: DataFrame, employees: DataFrame, high_water: int) -> DataFrame:
    """Present attendance per valid request: 08:00 clock-in, clock-out ``hours`` later on a 24-hour clock.

    A request is rejected when ``hours`` is NULL or negative, or names an
    employee that does not exist (a NULL employee passes).
    """
    from ..functions.ids import assign_ids
    known = employees.select(F.col("customer_id").alias("employee_id"), F.lit(True).alias("_known"))
    checked = (requests.select("seq", "ts", F.col("customer_id").alias("employee_id"), F.col("rating").alias("hours"))
               .join(known, "employee_id", "left"))
    ok = (F.col("hours").isNotNull() & (F.col("hours") >= 0)
          & (F.col("employee_id").isNull() | F.col("_known").isNotNull()))
    checked = checked.withColumn("accepted", F.coalesce(ok, F.lit(False)))
    accepted = assign_ids(checked.where("accepted"), high_water, out="attendance_id")
    secs = (F.lit(8 * 3600) + F.col("hours").cast("long") * 3600) % F.lit(86400)
    clock_out = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), (secs % 3600 / 60).cast("int"),
                                (secs % 60).cast("int"))
    rows = accepted.select("seq", "attendance_id", F.to_date("ts").alias("work_date"), F.lit(CLOCK_IN).alias("clock_in"),
                           clock_out.alias("clock_out"), F.col("hours").cast("decimal(5,2)").alias("hours_worked"),
                           F.lit("present").alias("status"), "employee_id")
    return (checked.select("seq", "accepted").join(rows, "seq", "left")
            .select("seq", "accepted", "attendance_id", "work_date", "clock_in", "clock_out", "hours_worked", "status",
                    "employee_id"))


def unique_codes(base: DataFrame, seed: int, width: int = 3) -> DataFrame:
    """``seq, code`` from ``seq, base``: the earliest request keeps its base code; later holders get '-' and ``width`` digits."""
    first = base.groupBy("base").agg(F.min("seq").alias("seq")).withColumn("_keep", F.lit(True))
    flagged = base.join(first, ["base", "seq"], "left")
    kept = flagged.where(F.col("_keep")).select("seq", F.col("base").alias("code"))
    return kept.unionByName(suffixed_codes(flagged.where(F.col("_keep").isNull()).select("seq", "base"), kept.select("code"), width, seed))


def create_projects(requests: DataFrame, companies: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``(projects, tasks)``: one planning project per request for a random company, with three pending tasks."""
    from ..functions.draws import digits
    from ..functions.ids import assign_ids
    from .orders import pick_existing
    reqs = requests.select("seq", "ts", "name", F.col("price").alias("budget"))
    reqs = pick_existing(reqs, companies, "n_nationkey", seed, "prj_company", "company_id")
    epoch = F.unix_seconds(F.col("ts").cast("timestamp")).cast("string")
    base = reqs.select("seq", F.concat(F.lit(PROJECT_CODE_PREFIX), epoch, F.lit("-"),
                                       digits(seed, "prj_code", 4, "seq")).alias("base"))
    codes = unique_codes(base, seed)
    projects = assign_ids(reqs.join(codes, "seq"), 0, out="project_id").select(
        "seq", "project_id", F.col("company_id").cast("int").alias("company_id"), "code", "name",
        F.lit("planning").alias("status"), F.lit(len(TASK_NAMES)).alias("task_count"),
        F.col("budget").cast("decimal(12,2)").alias("budget"))
    tasks = projects.select("project_id", F.explode(F.array(*[F.lit(t) for t in TASK_NAMES])).alias("name"),
                            F.lit("pending").alias("status"))
    return projects, tasks
