"""A model of call failure: the chance that a call fails, from where and when it runs.

Features are the call's database, routine, CRUD type, server node and client
application (one-hot, unseen values mapped to their own slot), the hour of day
and the seconds since its run started.  A logistic regression is fitted with
Spark ML, whose training aggregates gradients across the cluster, on the
calls of earlier runs and scores the calls of later runs.  Runs are split by
start time at an approximate quantile, one scalar on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .run_stats import distinct_calls

CATEGORICAL = ["db", "op", "crud_type", "node", "app"]
NUMERIC = ["hour", "run_seconds"]


def call_features(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per call with its features and ``label`` (1.0 for a failure)."""
    calls = distinct_calls(events, "job_id", "ts", "db", "op", "crud_type", "node", "app", "success")
    starts = jobs.select("job_id", "started")
    secs = (F.unix_micros(F.col("ts").cast("timestamp")) - F.unix_micros(F.col("started").cast("timestamp"))) / 1e6
    return (calls.join(starts, "job_id", "left")
            .select("job_id", "seq", "success",
                    *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
                    F.hour("ts").cast("double").alias("hour"),
                    F.greatest(F.coalesce(secs, F.lit(0.0)), F.lit(0.0)).alias("run_seconds"),
                    F.when(F.col("success"), 0.0).otherwise(1.0).alias("label")))


def split_runs(jobs: DataFrame, holdout: float = 0.3) -> tuple[DataFrame, DataFrame]:
    """``(earlier runs, later runs)`` by start time; the later share is about ``holdout``.

    Of two or more start times the latest is always a later run.
    """
    started = jobs.select("job_id", F.unix_micros(F.col("started").cast("timestamp")).cast("double").alias("_s"))
    cut = started.approxQuantile("_s", [1.0 - holdout], 0.001)
    if not cut:
        return jobs.select("job_id"), jobs.select("job_id").limit(0)
    low, top = started.agg(F.min("_s"), F.max("_s")).first()
    is_later = (F.col("_s") > F.lit(cut[0])) | ((F.col("_s") == F.lit(top)) & F.lit(low < top))
    return started.where(~is_later).select("job_id"), started.where(is_later).select("job_id")


def failure_pipeline(reg: float = 0.01) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50, standardization=True)
    return Pipeline(stages=[*idx, enc, vec, lr])


def fit_failure_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    return failure_pipeline(reg).fit(train)


def score_calls(model: PipelineModel, calls: DataFrame) -> DataFrame:
    """Calls with ``p_fail``, the modelled chance of failure."""
    scored = model.transform(calls)
    return scored.select("job_id", "seq", *CATEGORICAL, "success",
                         vector_to_array("probability")[1].alias("p_fail"))


def area_under_roc(scored: DataFrame) -> float:
    """Held-out area under the ROC curve (0.5 is chance)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.when(F.col("success"), 0.0).otherwise(1.0)))
