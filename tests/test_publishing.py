"""End-to-end tests for training runs, including serving the released model."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from heftcast.features import FEATURES
from heftcast.models.registry import Registry
from heftcast.operators import births
from heftcast.operators.metrics import MAE, R2, STANDARD_METRICS
from heftcast.plans import evaluation, explanation, publishing, scoring
from heftcast.plans.preparation import read_valid_births
from heftcast.plans.preparation_sql import BIRTHS
from heftcast.plans.requests_sql import VALID_FORMS
from heftcast.plans.training_run import RunSettings, TrainingRun
from heftcast.sources.workspace import Workspace
from heftcast.streaming.scoring import (
    stream_score_across_releases,
    stream_score_requests,
)
from tests.least_squares import build_design_matrix, linear_baseline_mae
from tests.support import assert_same_rows, query_duckdb, collect_as_dicts, write_table


def by_model(df):
    return {row.model: row for row in df.collect()}


def compute_group_mean_error(data_dir, predictions):
    """Return the MAE against the mean weight of training births with identical features.

    Only requests that match at least 30 births are included.
    """
    join_condition = " AND ".join(
        f"f.{name} IS NOT DISTINCT FROM b.{name}::BIGINT" for name in FEATURES
    )
    group_means_sql = f"""
        SELECT request_id, avg(weight_pounds) AS weight
        FROM (SELECT DISTINCT * FROM {VALID_FORMS}) f JOIN {BIRTHS} b ON {join_condition}
        WHERE data_split = 'TRAIN' GROUP BY request_id HAVING count(*) >= 30"""
    rows = [
        row
        for row in query_duckdb(data_dir, group_means_sql)
        if row["request_id"] in predictions
    ]
    assert len(rows) >= 100
    return np.mean(
        [abs(predictions[row["request_id"]] - row["weight"]) for row in rows]
    )


@pytest.fixture(scope="module")
def released(spark, sample_dir, tmp_path_factory):
    """Return the workspace and per-model results of a training run with default settings."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("released")))
    return workspace, by_model(
        publishing.train_select_publish(spark, sample_dir, workspace)
    )


def test_best_candidate_is_registered_and_receives_all_traffic(sample_dir, released):
    workspace, candidates = released
    best, runner_up = sorted(candidates.values(), key=lambda row: row.validate_mae)
    assert (best.selected, best.published, best.version) == (True, True, "1")
    assert (runner_up.selected, runner_up.published, runner_up.version) == (
        False,
        False,
        None,
    )
    assert runner_up.validate_mae < linear_baseline_mae(sample_dir, "VALIDATE")
    split_sizes = [
        len(build_design_matrix(sample_dir, split)[1])
        for split in ("TRAIN", "VALIDATE", "TEST")
    ]
    assert [best.train_rows, best.validate_rows, best.test_rows] == split_sizes

    registry = Registry(workspace)
    (version,) = registry.versions().collect()
    assert (version.framework, set(version.metrics)) == (
        best.model,
        set(STANDARD_METRICS),
    )
    assert version.metrics[MAE] == best.test_mae
    (endpoint,) = registry.endpoints().collect()
    (split,) = registry.traffic_splits().collect()
    assert (split.endpoint_id, split.model_id) == (
        endpoint.endpoint_id,
        version.model_id,
    )
    assert split.traffic_percent == 100


def test_released_model_supports_scoring_explanation_and_serving_validation(
    spark, awkward_dir, released
):
    serving_kwargs = {"registry": released[0].root}
    batch_df = scoring.score_form_requests(spark, awkward_dir, **serving_kwargs)
    assert batch_df.where("weight_lb IS NULL OR endpoint_id IS NULL").isEmpty()
    streamed_df = stream_score_requests(spark, awkward_dir, **serving_kwargs)
    assert_same_rows(
        collect_as_dicts(streamed_df.drop("ts")),
        collect_as_dicts(batch_df.drop("endpoint_id")),
    )

    explanations_df = explanation.explain_form_requests(
        spark, awkward_dir, **serving_kwargs
    )
    totals_df = (
        explanations_df.where("position < 7")
        .groupBy("request_id")
        .agg(F.sum("contribution"))
    )
    joined_rows = totals_df.join(
        batch_df.select("request_id", "weight_lb"), "request_id"
    ).collect()
    assert joined_rows and all(
        total == pytest.approx(weight_lb) for _, total, weight_lb in joined_rows
    )

    validation_rows = scoring.validate_serving(
        spark, awkward_dir, **serving_kwargs
    ).collect()
    assert {row.status for row in validation_rows} == {
        "ok",
        "malformed",
        "wrong_schema",
        "bad_value",
    }
    assert all(
        (row.prediction is not None) == (row.status == "ok") for row in validation_rows
    )


def test_resumed_run_does_not_retrain_or_redeploy(spark, sample_dir, released):
    workspace = Workspace(spark, released[0].root)
    candidates = released[1]
    resume_settings = RunSettings(reuse=True)
    resumed_df = publishing.train_select_publish(
        spark, sample_dir, workspace, run=resume_settings
    )
    assert_same_rows(
        collect_as_dicts(resumed_df), [row.asDict() for row in candidates.values()]
    )
    assert not [
        name for name in workspace.written if name.startswith(("staging", "models"))
    ]
    assert Registry(workspace).deployments().count() == 1


def test_empty_input_selects_combined_model_without_publishing(spark, empty_dir):
    result = by_model(publishing.train_select_publish(spark, empty_dir))
    empty_stats = (0, 0, 0, None, None, None, None)
    assert tuple(result["combined"]) == ("combined", *empty_stats, True, False, None)
    assert tuple(result["automatic"]) == ("automatic", *empty_stats, False, False, None)


@pytest.mark.parametrize(
    "settings",
    [
        {"source": ""},
        {"after_year": None},
        {"metric": "mae"},
        {"thresholds": {"accuracy": 1}},
    ],
)
def test_rejects_missing_and_unknown_settings(settings):
    with pytest.raises(ValueError):
        RunSettings(**settings)


def test_predictions_are_null_without_training_data(spark, awkward_dir, tmp_path):
    write_table(tmp_path, "natality", [])
    write_table(
        tmp_path, "form_requests", query_duckdb(awkward_dir, "FROM form_requests")
    )
    scored_rows = publishing.publish_and_score(spark, str(tmp_path)).collect()
    assert scored_rows and all(row.prediction is None for row in scored_rows)


def test_steps_rerun_when_input_or_settings_change(spark, awkward_dir, tmp_path):
    source_rows = query_duckdb(awkward_dir, "FROM natality")
    write_table(tmp_path, "natality", source_rows[:300])
    output_dir = tmp_path / "output"
    resume_settings = RunSettings(reuse=True)

    def run_and_get_reuse_flags(settings):
        training_run = TrainingRun(
            Workspace(spark, str(output_dir)), str(tmp_path), settings
        )
        assert training_run.prepared
        return training_run.reused["extract"], training_run.reused["prepare"]

    assert run_and_get_reuse_flags(resume_settings) == (False, False)
    # Delete the completion marker to simulate an interrupted write of the prepared table.
    Path(output_dir, "staging/prepared/v000001/_finished.json").unlink()
    assert run_and_get_reuse_flags(resume_settings) == (True, False)
    assert run_and_get_reuse_flags(resume_settings) == (True, True)
    assert run_and_get_reuse_flags(replace(resume_settings, cap=20)) == (True, False)
    assert run_and_get_reuse_flags(replace(resume_settings, reuse=False)) == (
        False,
        False,
    )
    write_table(tmp_path, "natality", source_rows[300:])
    assert run_and_get_reuse_flags(resume_settings) == (False, False)


def test_published_model_predicts_close_to_group_means(spark, sample_dir):
    predictions = dict(
        publishing.publish_and_score(spark, sample_dir).drop("version").collect()
    )
    assert compute_group_mean_error(sample_dir, predictions) <= 0.3


def test_legacy_candidates_match_linear_baseline_with_full_param_grids(
    spark, sample_dir
):
    max_mae = 1.02 * linear_baseline_mae(sample_dir, "VALIDATE", after_year=2003)
    candidates = publishing.train_select_deploy_legacy(spark, sample_dir).collect()
    assert len(candidates) == 2 and all(
        row.validate_mae <= max_mae for row in candidates
    )


@pytest.fixture(scope="module")
def rollout(spark, sample_dir, tmp_path_factory):
    """Return the workspace and scored requests after releasing two models to one endpoint."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("rollout")))
    return (
        workspace,
        publishing.serve_trained_model(spark, sample_dir, workspace).collect(),
    )


def test_each_form_is_scored_by_its_routed_model(sample_dir, rollout):
    forms = {
        row["request_id"]: row
        for row in query_duckdb(sample_dir, f"FROM {VALID_FORMS}")
    }
    scored_rows = rollout[1]
    assert sorted(row.request_id for row in scored_rows) == sorted(forms)
    traffic_split = {(row.model, row.traffic_percent) for row in scored_rows}
    assert traffic_split == {("linear", 70), ("combined", 30)}

    combined_predictions = {
        row.request_id: row.prediction for row in scored_rows if row.model == "combined"
    }
    assert abs(len(combined_predictions) - 0.3 * len(forms)) <= 5 * math.sqrt(
        0.21 * len(forms)
    )
    assert compute_group_mean_error(sample_dir, combined_predictions) <= 0.3
    coefficients = np.linalg.lstsq(*build_design_matrix(sample_dir, "TRAIN"))[0]
    test_mae = linear_baseline_mae(sample_dir, "TEST")
    for row in (row for row in scored_rows if row.model == "linear"):
        inputs = [1, *(forms[row.request_id][feature] or 0 for feature in FEATURES)]
        assert (row.prediction, row.test_mae) == pytest.approx(
            (coefficients @ inputs, test_mae)
        )


def test_routing_jobs_serve_models_from_training_run_registry(
    spark, sample_dir, tmp_path, rollout
):
    serving_kwargs = {"registry": rollout[0].root}
    scored_rows = rollout[1]
    select_clause = f"SELECT * REPLACE ('{RunSettings.endpoint_name}' AS endpoint_name)"
    write_table(
        tmp_path,
        "form_requests",
        query_duckdb(sample_dir, f"{select_clause} FROM form_requests"),
    )

    routed_df = scoring.score_routed_requests(spark, str(tmp_path), **serving_kwargs)
    expected = {row.request_id: row.prediction for row in scored_rows}
    assert dict(routed_df["request_id", "prediction"].collect()) == expected
    (comparison,) = scoring.compare_rollout_models(
        spark, str(tmp_path), **serving_kwargs
    ).collect()
    assert comparison.requests == len(scored_rows) and comparison.max_abs_change > 0
    streamed_df = stream_score_across_releases(spark, str(tmp_path), **serving_kwargs)
    assert streamed_df.where("endpoint_id IS NOT NULL").count() == len(scored_rows)
    evaluation_rows = evaluation.evaluate_registered_models(
        spark, sample_dir, **serving_kwargs
    ).collect()
    registered_maes = sorted({row.test_mae for row in scored_rows})
    assert sorted(row.mae for row in evaluation_rows) == pytest.approx(registered_maes)


def test_predictions_are_null_when_no_model_passes_quality_gate(
    spark, awkward_dir, workspace
):
    strict_settings = RunSettings(thresholds={MAE: 0.0})
    scored_rows = publishing.serve_trained_model(
        spark, awkward_dir, workspace, run=strict_settings
    ).collect()
    assert scored_rows and {row[1:] for row in scored_rows} == {(None,) * 4}
    assert not [name for name in workspace.written if name.startswith("registry")]


def test_gestation_weeks_models_match_linear_baseline(spark, sample_dir, workspace):
    def build_gestation_design_matrix(*splits):
        inputs, weights = build_design_matrix(sample_dir, *splits)
        label_index = 1 + FEATURES.index("gestation_weeks")
        return (
            np.column_stack([np.delete(inputs, label_index, axis=1), weights]),
            inputs[:, label_index],
        )

    lenient_settings = replace(publishing.GESTATION_SETTINGS, thresholds={R2: 0.0})
    result_df = publishing.train_chosen_label(
        spark, sample_dir, workspace, run=lenient_settings
    )
    scored_pdf = result_df.orderBy("row_id").toPandas()
    inputs, weeks = build_gestation_design_matrix("VALIDATE", "TEST")
    baseline_error = np.linalg.norm(
        weeks - inputs @ np.linalg.lstsq(*build_gestation_design_matrix("TRAIN"))[0]
    )
    assert (scored_pdf["label"] == weeks).all()
    residuals = {
        name: weeks - scored_pdf[f"{name}_prediction"]
        for name in ("combined", "automatic")
    }
    assert all(
        np.linalg.norm(residual) <= 1.02 * baseline_error
        for residual in residuals.values()
    )

    validation_mask = scored_pdf["data_split"] == "VALIDATE"
    best_model = min(
        residuals, key=lambda name: np.linalg.norm(residuals[name][validation_mask])
    )
    assert (set(scored_pdf["best_model"]), set(scored_pdf["published"])) == (
        {best_model},
        {True},
    )
    (version,) = Registry(workspace).versions().collect()
    assert (version.framework, version.metadata["label"]) == (
        best_model,
        "gestation_weeks",
    )
    with pytest.raises(LookupError):
        Registry(workspace).load_model()


@pytest.mark.parametrize("label", ["height", "plurality_category", "mother_age"])
def test_rejects_invalid_label(spark, awkward_dir, workspace, label):
    with pytest.raises(ValueError, match=label):
        publishing.train_chosen_label(
            spark, awkward_dir, workspace, run=RunSettings(label=label)
        )
    assert not workspace.written


def test_chosen_label_predictions_are_null_without_train_split(
    spark, awkward_dir, tmp_path
):
    holdout_rows = query_duckdb(
        awkward_dir, f"FROM {BIRTHS} WHERE data_split <> 'TRAIN'"
    )
    write_table(tmp_path, "natality", holdout_rows)
    result = publishing.train_chosen_label(spark, str(tmp_path)).collect()
    assert [row[3:] for row in result] == [(None, None, "combined", False)] * len(
        holdout_rows
    )
