"""The failure model learns a real signal and scores only later runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opsdeck.functions.draws import uniform
from opsdeck.operators import failure_model as fm


def _made_up(spark):
    """Made-up calls: node 'sql2' fails 40% of the time, 'sql1' 3%; six runs an hour apart."""
    t0 = dt.datetime(2026, 5, 1, 8, 0, 0)
    jobs = spark.createDataFrame([(j, t0 + dt.timedelta(hours=j)) for j in range(1, 7)],
                                 "job_id long, started timestamp_ntz")
    calls = (spark.range(0, 30000).withColumnRenamed("id", "seq")
             .withColumn("job_id", (F.col("seq") % 6 + 1).cast("long"))
             .withColumn("node", F.when(uniform(1, "node", "seq") < 0.5, "sql1").otherwise("sql2"))
             .withColumn("db", F.when(uniform(1, "db", "seq") < 0.5, "hotel_booking").otherwise("e_commerce"))
             .withColumn("op", F.lit("ecom_read_order"))
             .withColumn("crud_type", F.lit("R"))
             .withColumn("app", F.lit("loadgen-1"))
             .withColumn("ts", F.lit(t0).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("job_id"),
                                                                                     secs=(F.col("seq") % 600).cast("decimal(18,6)")))
             .withColumn("success", uniform(1, "fail", "seq") >= F.when(F.col("node") == "sql2", 0.4).otherwise(0.03)))
    return calls, jobs


def test_held_out_auc_beats_chance(spark):
    calls, jobs = _made_up(spark)
    feats = fm.call_features(calls, jobs)
    earlier, later = fm.split_runs(jobs, 0.34)
    later_ids = {r.job_id for r in later.collect()}
    assert later_ids and later_ids.isdisjoint({r.job_id for r in earlier.collect()})
    model = fm.fit_failure_model(feats.join(earlier, "job_id", "left_semi"))
    scored = fm.score_calls(model, feats.join(later, "job_id", "left_semi"))
    assert {r.job_id for r in scored.select("job_id").distinct().collect()} == later_ids
    auc = fm.area_under_roc(scored)
    assert auc > 0.75, auc
    by_node = {r.node: r.p for r in scored.groupBy("node").agg(F.avg("p_fail").alias("p")).collect()}
    assert by_node["sql2"] > 3 * by_node["sql1"]


def test_job_on_stored_tables(spark, sf001):
    from opsdeck.plans.models import predict_op_failure
    out = predict_op_failure(spark, sf001)
    assert out.count() > 0
    assert out.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
