"""Learned fills and scores over the clean table, trained with Spark ML.

Feature preparation, training and scoring all run as Spark jobs; categorical columns
are indexed and one-hot encoded inside the pipeline, missing categories get their own
level, and models are saved with Spark ML's writer so a scoring job can reload them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordclean.sources.io import stage

log = logging.getLogger(__name__)

MISSING = "(missing)"


def _categoricals(names: list[str]) -> list:
    stages = []
    for c in names:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def _filled(df: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    fills = {c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING)) for c in categorical}
    fills.update({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric})
    return df.withColumns(fills)


def roc_auc(scored: DataFrame, score: str, label: str, bins: int = 1000) -> float:
    """Area under the ROC curve from score histograms of positives and negatives.

    Scores in [0, 1] are bucketed; each bucket's positives are credited with the
    negatives in lower buckets plus half of those in their own, so only ``bins`` rows
    are ever ordered. Equal to the exact area up to ties within a bucket.
    """
    bucket = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("b")
    hist = scored.groupBy(bucket).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    below = F.coalesce(F.sum("neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credit = hist.select((F.col("pos") * (below + F.col("neg") / 2.0)).alias("c"), "pos", "neg")
    total = credit.agg(F.sum("c"), F.sum("pos"), F.sum("neg")).first()
    if not total[1] or not total[2]:
        return float("nan")
    return float(total[0]) / (float(total[1]) * float(total[2]))


@dataclass
class SalaryModelReport:
    model_mae: float
    baseline_mae: float
    used_model: bool


def _department_medians(train: DataFrame) -> DataFrame:
    return train.groupBy("department").agg(F.percentile(F.col("salary").cast("double"), F.lit(0.5)).alias("_median"))


def _with_baseline(df: DataFrame, medians: DataFrame, overall: float) -> DataFrame:
    joined = df.join(medians.withColumnRenamed("department", "_d"), F.col("department").eqNullSafe(F.col("_d")), "left").drop("_d")
    return joined.withColumn("baseline", F.coalesce(F.col("_median"), F.lit(overall))).drop("_median")


def impute_salaries(
    clean: DataFrame,
    model_path: str,
    holdout: F.Column | None = None,
    upper: float = 250000.0,
    seed: int = 7,
    margin: float = 0.01,
) -> tuple[DataFrame, SalaryModelReport]:
    """Predict salary from department, job title, tenure and age; fill the missing ones.

    A gradient-boosted tree model with absolute-error loss is trained on four fifths of
    the rows with a salary outside ``holdout`` and compared with the department-median
    rule on the remaining fifth. The model makes the predictions only when it beats the
    rule there by ``margin``; otherwise the department median does, so the fill is not
    worse than the median rule when the features carry no signal. The model and the
    medians are both saved under ``model_path``. Returns the predictions for rows with a
    NULL salary and the errors of both on the held-out rows.
    """
    categorical = ["department", "job_title"]
    numeric = ["tenure_years", "age"]
    data = _filled(clean, categorical, numeric).withColumn("label", F.col("salary").cast("double"))
    held = holdout if holdout is not None else F.lit(False)
    inner = F.pmod(F.xxhash64("employee_id", "full_name", "email"), F.lit(5)) == 0
    # Training reads its rows many times, so they are stored once, without the columns it doesn't need.
    data = stage(data.select("employee_id", *categorical, *numeric, "label", F.coalesce(held, F.lit(False)).alias("_held"), inner.alias("_inner")), "salary-rows")
    train = data.filter(F.col("label").isNotNull() & ~F.col("_held"))
    test = data.filter(F.col("label").isNotNull() & F.col("_held"))
    fit_part, check_part = train.filter("NOT _inner"), train.filter("_inner")

    features = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", lossType="absolute", maxIter=20, maxDepth=5, seed=seed)
    model: PipelineModel = Pipeline(stages=[*_categoricals(categorical), features, gbt]).fit(fit_part)
    model.write().save(f"{model_path}/gbt")
    overall = train.agg(F.percentile_approx("label", 0.5, 10000)).first()[0] or 0.0
    medians = _department_medians(train.withColumn("salary", F.col("label")))
    medians.write.parquet(f"{model_path}/department_medians")

    def mae(frame: DataFrame, col: str) -> float:
        return frame.agg(F.avg(F.abs(F.col(col) - F.col("label")))).first()[0] or 0.0

    checked = _with_baseline(model.transform(check_part), medians, overall)
    use_model = mae(checked, "prediction") < (1.0 - margin) * mae(checked, "baseline")

    def predict(frame: DataFrame) -> DataFrame:
        scored = _with_baseline(model.transform(frame), medians, overall)
        chosen = F.col("prediction") if use_model else F.col("baseline")
        return scored.withColumn("predicted_salary", F.least(F.greatest(chosen, F.lit(1.0)), F.lit(upper)))

    tested = predict(test)
    report = SalaryModelReport(
        model_mae=mae(tested, "predicted_salary"),
        baseline_mae=mae(tested, "baseline"),
        used_model=use_model,
    )
    log.info("salary fill held-out MAE %.2f, department-median MAE %.2f, model used: %s", report.model_mae, report.baseline_mae, use_model)
    clean.sparkSession.createDataFrame(
        [(report.model_mae, report.baseline_mae, report.used_model)], "heldout_mae double, baseline_mae double, model_used boolean"
    ).write.parquet(f"{model_path}/heldout_report")
    missing = data.filter(F.col("label").isNull())
    return predict(missing).select("employee_id", "predicted_salary"), report


def attrition_risk(previous: DataFrame, current: DataFrame, model_path: str, seed: int = 11) -> tuple[DataFrame, float]:
    """Score active employees by how much they resemble people who left since the last load.

    Training rows are people active in ``previous`` (the last load) whose id appears in
    ``current``; the label is whether their current status is Terminated or Inactive.
    Features come from the previous snapshot: department, salary, tenure, age, and the
    size of their manager's team; nothing is derived from the labels. Every active employee of ``current``
    is scored with its current features. Returns the scores and the held-out ROC AUC.
    """
    def team_sizes(df: DataFrame) -> DataFrame:
        return df.filter(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("team_size"))

    # Both are read many times; outcomes, team sizes and scores need few of the columns.
    current = stage(current.select("employee_id", "manager_id", "department", "salary", "tenure_years", "age", "status"), "attrition-current")
    prev_active = previous.filter(F.col("status") == "Active").filter(F.col("employee_id").isNotNull())
    prev_active = prev_active.dropDuplicates(["employee_id"])
    outcome = current.filter(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.max(F.coalesce(F.col("status").isin("Terminated", "Inactive"), F.lit(False)).cast("int")).alias("label")
    )
    labelled = prev_active.join(outcome, "employee_id")
    labelled = labelled.join(team_sizes(labelled), "manager_id", "left")
    categorical = ["department"]
    numeric = ["salary", "tenure_years", "age", "team_size"]
    data = _filled(labelled, categorical, numeric).select("employee_id", *categorical, *numeric, F.col("label").cast("double").alias("label"))
    data = stage(data, "attrition-rows")
    held = F.pmod(F.xxhash64("employee_id"), F.lit(5)) == 0
    train, test = data.filter(~held), data.filter(held)
    assembler = VectorAssembler(inputCols=["department_vec", *numeric], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*_categoricals(categorical), assembler, lr]).fit(train)
    model.write().save(model_path)
    auc = roc_auc(model.transform(test).select(vector_to_array("probability")[1].alias("score"), "label"), "score", "label")
    log.info("attrition model held-out ROC AUC %.3f", auc)

    active_now = current.filter(F.col("status") == "Active").filter(F.col("employee_id").isNotNull())
    scored_in = active_now.join(team_sizes(current), "manager_id", "left")
    scored = model.transform(_filled(scored_in, categorical, numeric).drop("label"))
    risk = vector_to_array("probability")[1]
    out = scored.select(
        "employee_id", F.col("department").alias("department"), "manager_id", risk.alias("risk")
    )
    return out, auc
