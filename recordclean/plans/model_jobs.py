"""Jobs that train models on the clean table and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordclean.operators import models as M
from recordclean.plans.jobs import clean_rows
from recordclean.sources import io


def salary_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted salaries for clean rows without one; a fifth of the ids is held out for scoring."""
    path = f"{io.new_work_dir(spark, 'salary_imputation_model')}/model"
    holdout = F.pmod(F.col("employee_id"), F.lit(5)) == 0
    predictions, _ = M.impute_salaries(clean_rows(spark, data_dir), path, holdout)
    return predictions


def salary_imputation_report(spark: SparkSession, data_dir: str) -> M.SalaryModelReport:
    path = f"{io.new_work_dir(spark, 'salary_imputation_model')}/model"
    holdout = F.pmod(F.col("employee_id"), F.lit(5)) == 0
    return M.impute_salaries(clean_rows(spark, data_dir), path, holdout)[1]


def attrition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attrition risk of every active employee, learned from who left since the previous load."""
    path = f"{io.new_work_dir(spark, 'attrition_risk_model')}/model"
    previous = io.read_table(spark, data_dir, "employees_current")
    scores, _ = M.attrition_risk(previous, clean_rows(spark, data_dir), path)
    return scores
