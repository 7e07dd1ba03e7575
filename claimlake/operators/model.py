"""A claim-rejection risk model trained with Spark MLlib.

Features are known before adjudication: plan and plan type, drug class and flags,
days supply (also as a category), quantity, channel and pharmacy.  Amounts and the
reject code are not features.  Categorical columns are indexed and one-hot encoded, numbers get a
missing-value indicator, and an elastic-net logistic regression is fitted (the L1
part drops the many pharmacy and plan indicators that carry no signal); training and
scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake import functions as CF
from claimlake.operators.dedupe import first_by_columns

CATEGORICAL = ["plan_id", "plan_type", "drug_class", "channel", "pharmacy_id", "supply_days"]
FLAGS = ["is_opioid", "is_generic"]
NUMERIC = ["days_supply", "quantity_dispensed"]
LABEL = "label"


@dataclass
class ModelRun:
    model: PipelineModel
    scored: DataFrame
    auc: float


def training_rows(fact: DataFrame, plans: DataFrame) -> DataFrame:
    """Clean fills of known drug class with the model's features and the rejected label.

    ``holdout`` marks claims whose id ends in 0 or 1; the rest train.
    """
    plan_types = first_by_columns(plans, "plan_id").select("plan_id", "plan_type")
    rows = fact.filter(F.col("drug_class").isNotNull()).join(plan_types, "plan_id", "left")
    out = rows.select(
        "fill_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(missing)")).alias(c) for c in CATEGORICAL if c != "supply_days"],
        # Supply length acts by standard pack (short, monthly, quarterly), not linearly.
        F.coalesce(F.col("days_supply").cast("string"), F.lit("(missing)")).alias("supply_days"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC],
        F.log1p(F.coalesce(F.col("days_supply").cast("double"), F.lit(0.0))).alias("log_days_supply"),
        CF.non_blank("reject_code").isNotNull().alias("rejected"),
        F.col("fill_id").substr(-1, 1).isin("0", "1").alias("holdout"),
    )
    return out.withColumn(LABEL, F.col("rejected").cast("double"))


def build_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(
            inputCols=encoded + FLAGS + NUMERIC + [f"{c}_missing" for c in NUMERIC] + ["log_days_supply"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100, regParam=0.01, elasticNetParam=0.5),
    ]
    return Pipeline(stages=stages)


def train_and_score(rows: DataFrame, model_path: str, max_train: int = 200_000) -> ModelRun:
    """Fit on about ``max_train`` of the training rows at most, chosen by a hash of the claim id, save the model, score the held-out rows with the saved
    model, and measure their ROC AUC.

    Scoring uses the model as loaded back from ``model_path``, so the scores are those
    the stored model gives (a reloaded model also carries no training summary, which
    holds on to the session).
    """
    train = rows.filter(~F.col("holdout"))
    share = min(1.0, max_train / max(train.count(), 1))
    train = train.filter(F.pmod(F.xxhash64("fill_id", F.lit("train")), F.lit(1_000_000)) < int(share * 1_000_000))
    held = rows.filter(F.col("holdout"))
    build_pipeline().fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(held).select(
        "fill_id", "rejected", LABEL, vector_to_array("probability")[1].alias("score")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol=LABEL, metricName="areaUnderROC").evaluate(
        scored
    )
    return ModelRun(model, scored.select("fill_id", "rejected", "score"), auc)
