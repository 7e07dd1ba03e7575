"""Job training the claim-rejection risk model and scoring held-out claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.jobs.common import gold_fact, new_lake, source
from claimlake.operators import model as MD

MODEL_PATH = "reject_risk"


def reject_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on claims whose id does not end in 0 or 1, score those that do.

    The fitted pipeline is saved under the run's lake and the held-out ROC AUC is
    written to a one-row metrics table next to the scores.
    """
    t = source(spark, tables_dir)
    lake = new_lake(spark, "reject_risk_model")
    rows = MD.training_rows(gold_fact(t), t.read("health_plans"))
    lake.overwrite(rows, "silver", "reject_model_rows")
    run = MD.train_and_score(lake.read("silver", "reject_model_rows"), lake.path("gold", f"models/{MODEL_PATH}"))
    lake.overwrite(run.scored, "gold", "reject_risk_scores")
    metrics = spark.createDataFrame([("held_out_roc_auc", float(run.auc))], "metric string, value double")
    lake.overwrite(metrics, "gold", "reject_risk_metrics")
    return lake.read("gold", "reject_risk_scores")
