"""Failure model job: fit on earlier runs, score the calls of later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import failure_model as fm
from ..session import checkpoint_dir
from ..sources.tables import read_table


def predict_op_failure(spark: SparkSession, root: str, holdout: float = 0.3, reg: float = 0.01) -> DataFrame:
    """Calls of the later runs with their modelled failure chance ``p_fail``.

    Runs without calls do not count in the split.  The model never scores a run it was fitted on: with a single run there is
    nothing later, and the result is empty.
    """
    checkpoint_dir(spark)
    jobs = read_table(spark, root, "load_jobs")
    feats = fm.call_features(read_table(spark, root, "op_events"), jobs).checkpoint()
    made_calls = jobs.join(feats.select("job_id").distinct(), "job_id", "left_semi")
    earlier, later = fm.split_runs(made_calls, holdout)
    train = feats.join(earlier, "job_id", "left_semi")
    test = feats.join(later, "job_id", "left_semi")
    model = fm.fit_failure_model(train, reg)
    return fm.score_calls(model, test)
