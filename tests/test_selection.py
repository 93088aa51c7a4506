"""Tests for model selection and quality gating against hand-computed cases."""

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, cos, lit, sin

from heftcast.operators import metrics, selection
from heftcast.operators.metrics import MAE, MEDIAN_ERROR, MSE, R2, RMSE
from heftcast.session import create_local_df
from tests.support import timestamp_at, make_input_df

# (comparison metric, logged metric, combined value, automatic value, best model, deploy decision)
CASES = [
    (MAE, MAE, "0.8", "0.8", "combined", True),
    (MAE, MAE, "1.0", "0.9", "automatic", False),
    (R2, R2, "0.30", "0.40", "automatic", True),
    (R2, R2, "0.35", "0.35", "combined", False),
    (MEDIAN_ERROR, MEDIAN_ERROR, "5.0", "6.0", "combined", True),
    ("no_such_metric", MAE, "0.8", "0.7", "automatic", True),
    (MAE, MAE, "0.8", None, "combined", True),
    (R2, R2, None, "0.40", "automatic", True),
    (MAE, MAE, "0.8", "nan", "combined", True),
    (MAE, MSE, "0.1", "0.1", None, False),
    (RMSE, MSE, "1.44", "1.0", "automatic", True),
    (MSE, RMSE, "1.2", "-1", "combined", False),
]


def test_each_run_uses_its_own_comparison_metric(spark):
    runs, log_rows = [], []
    for run_id, (
        comparison_metric,
        logged_metric,
        combined,
        automatic,
        _,
        _,
    ) in enumerate(CASES):
        runs.append({"run_id": run_id, "comparison_metric": comparison_metric})
        for model, value in (("combined", combined), ("automatic", automatic)):
            entry = {
                "entry_id": len(log_rows),
                "run_id": run_id,
                "logged_at": timestamp_at(0),
            }
            log_rows.append(
                entry | {"model": model, "name": logged_metric, "value": value}
            )
    metrics_df = metrics.standardize_metrics(
        make_input_df(spark, "metric_log", log_rows)
    )
    decisions_df = selection.decide_runs(
        make_input_df(spark, "training_runs", runs), metrics_df
    )
    decisions = decisions_df.orderBy("run_id").select("best_model", "deploy").collect()
    assert [tuple(row) for row in decisions] == [case[-2:] for case in CASES]


def test_selects_on_validation_split_and_gates_on_test_split(spark):
    metrics_df = create_local_df(
        spark,
        [
            ("combined", "VALIDATE", 0.7),
            ("automatic", "VALIDATE", 0.8),
            ("combined", "TEST", 0.9),
            ("automatic", "TEST", 0.1),
        ],
        f"model string, data_split string, {MAE} double",
    )
    decision = selection.decide_on_holdout(metrics_df, [], MAE, 0.9).first()
    assert tuple(decision) == ("combined", 0.7, 0.9, False)


def test_metrics_match_mllib(spark):
    scored_df = spark.range(500).select(
        lit("only").alias("model"),
        (7 + sin("id")).alias("weight_pounds"),
        (7 + sin("id") * cos(col("id") / 200)).alias("prediction"),
    )
    metrics_row = metrics.regression_metrics(scored_df, ["model"]).first()
    for metric, mllib_name in {MAE: "mae", MSE: "mse", RMSE: "rmse", R2: "r2"}.items():
        evaluator = RegressionEvaluator(labelCol="weight_pounds", metricName=mllib_name)
        assert metrics_row[metric] == pytest.approx(evaluator.evaluate(scored_df))
