"""Models: held-out accuracy of the salary fill, attrition scores, the ROC area helper."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from recordclean.operators import models as M
from recordclean.plans import jobs
from tests.helpers import counted


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.3)) for _ in range(400)]
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "score double, label int")
    assert M.roc_auc(df, "score", "label", bins=100000) == pytest.approx(exact, abs=1e-3)


def test_salary_fill_is_no_worse_than_department_median(spark, data_root, tmp_path):
    clean = jobs.clean_rows(spark, os.path.join(data_root, "sf0.01"))
    holdout = F.pmod(F.col("employee_id"), F.lit(5)) == 0
    predictions, report = M.impute_salaries(clean, str(tmp_path / "model"), holdout)
    assert report.model_mae <= 1.02 * report.baseline_mae
    missing = clean.filter(F.col("salary").isNull()).count()
    rows = predictions.collect()
    assert len(rows) == missing
    assert all(0 < r.predicted_salary <= 250000 for r in rows)
    assert (tmp_path / "model" / "gbt").exists() and (tmp_path / "model" / "department_medians").exists()


def test_attrition_scores_every_active_employee(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    clean = jobs.clean_rows(spark, data)
    previous = spark.read.parquet(os.path.join(data, "employees_current.parquet"))
    scores, auc = M.attrition_risk(previous, clean, str(tmp_path / "model"))
    active = clean.filter((F.col("status") == "Active") & F.col("employee_id").isNotNull()).count()
    rows = scores.collect()
    assert len(rows) == active
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert 0.0 <= auc <= 1.0


def test_attrition_model_computes_its_input_once(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    clean = jobs.clean_rows(spark, data)
    rows, seen = counted(clean, "salary")
    M.attrition_risk(spark.read.parquet(os.path.join(data, "employees_current.parquet")), rows, str(tmp_path / "risk"))[0].collect()
    assert seen.value == clean.count()


def test_salary_model_computes_its_input_once(spark, data_root, tmp_path):
    clean = jobs.clean_rows(spark, os.path.join(data_root, "sf0.001"))
    rows, seen = counted(clean, "salary")
    M.impute_salaries(rows, str(tmp_path / "salary"))[0].collect()
    assert seen.value == clean.count()
