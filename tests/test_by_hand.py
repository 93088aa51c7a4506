"""Test jobs on small inputs against hand-computed expected values."""

import json
import math

import pytest

from heftcast.features import FEATURES
from heftcast.jobs import JOBS
from heftcast.models.stored import WEIGHT_COLUMNS
from heftcast.session import run_in_parallel
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_error_requests,
    collect_as_dicts,
    make_web_requests,
    write_table,
)


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


FEATURE_COLUMNS = " ".join(FEATURES)
ZERO_WEIGHT_UNIT = dict.fromkeys(WEIGHT_COLUMNS, 0.0) | {
    "rectified": False,
    "out_weight": 1.0,
}
FIFTEEN_ERRORS = make_error_requests(0, 15)
INSTANCE_JSON = json.dumps(
    dict(zip(FEATURES, ("Boy", "30", "Twins(2)", "36.0", "No", "Unknown")))
)
CONTRIBUTIONS = dict(zip(FEATURES, (0.25, 0.0, -2.0, 0.25, -0.0, -0.5)))

INPUT_TABLES = {
    # Errors: one window with 15 (after deduplication) and one with 16. Latency: a breach, a gap,
    # two consecutive breaches, then two series with p99s of 100 ms and 3000 ms.
    "request_log": [
        *FIFTEEN_ERRORS,
        *FIFTEEN_ERRORS,
        *make_error_requests(300, 16),
        *(
            make_web_requests(offset_seconds, service_name="slow", latency_ms=2_001.0)[
                0
            ]
            for offset_seconds in (0, 600)
        ),
        *(
            make_web_requests(900, service_name="slow", latency_ms=ms)[0]
            for ms in (1_000.0, 3_000.0)
        ),
        *make_web_requests(
            1_200, 5, service_name="slow", latency_ms=100.0, revision="a"
        ),
        *make_web_requests(
            1_200, service_name="slow", latency_ms=3_000.0, revision="b"
        ),
    ],
    "form_requests": make_records(
        f"request_id ts app endpoint_name {FEATURE_COLUMNS}",
        (1, timestamp_at(0), "current", "weight", 1, 30, 2, 36, 0, None),
        (2, timestamp_at(0), "legacy", "weight", 0, 61, 1, 37, 1, 0),
        (3, timestamp_at(0), None, "gone", 2, 61, 1, 37, 0, 0),
    ),
    "natality": make_records(
        f"row_id year weight_pounds {FEATURE_COLUMNS}",
        (1, 2005, 5.5, True, 30, 2, 36, None, False),
        (2, 2005, 5.0, False, 30, 2, 36, False, False),
        (3, 2005, math.nan, True, 30, 1, 19, False, False),
        (4, 2000, 7.0, True, 0, 1, 40, False, False),
    ),
    "endpoints": make_records(
        "endpoint_id display_name created_at",
        (1, "weight", timestamp_at(-9)),
        (2, "weight", None),
        (3, "other", timestamp_at(0)),
    ),
    "deployments": make_records(
        "deployed_model_id endpoint_id model_path deployed_at traffic_percentage",
        (10, 1, "old", None, None),
        (11, 1, "models/old", timestamp_at(-8), 5),
        (12, 1, "models/new", timestamp_at(-7), 70),
    ),
    "model_versions": make_records(
        "model_id name version created_at",
        ("old", "m", "1", timestamp_at(-9)),
        ("new", "m", "2", timestamp_at(-8)),
    ),
    # The old model always predicts 7 lb. The new one predicts 0.5*male - 2*plurality + 0.25*weeks - 1.
    "model_weights": [
        ZERO_WEIGHT_UNIT | {"unit_id": 1, "model_id": "old", "bias": 7.0},
        ZERO_WEIGHT_UNIT
        | {"unit_id": 2, "model_id": "new", "bias": -1.0}
        | {"w_male": 0.5, "w_plurality": -2.0, "w_weeks": 0.25},
    ],
    "predict_calls": make_records(
        "call_id ts deployed_model_id instance",
        *[(1, timestamp_at(0), 12, INSTANCE_JSON)] * 2,
    ),
    "explanations": make_records(
        "call_id ts baseline_output_value instance_output_value feature_attributions",
        *[(1, timestamp_at(0), 7.0, 5.01, CONTRIBUTIONS)] * 2,
    ),
    "eval_predictions": make_records(
        "run_id model row_id data_split weight_pounds prediction",
        (1, "combined", 1, "TEST", 3.0, 7.0),
        (1, "combined", 2, "TEST", 7.0, 7.0),
        (1, "combined", 3, "TEST", 7.0, math.inf),
    ),
    "metric_log": make_records(
        "entry_id run_id model name value logged_at",
        (2, 1, "combined", "mae", "0.5", timestamp_at(0)),
        (1, 1, "combined", "meanAbsoluteError", " 7.5e-1 ", timestamp_at(0)),
        (0, 1, "combined", "mae", "0,81", timestamp_at(-1)),
        (3, 1, "combined", "mse", "4", timestamp_at(0)),
    ),
}

EXPECTED_REPORT = [
    (0, "Baseline_Score", "--", 7.0),
    (1, "is_male", "Boy", 0.25),
    (2, "gestation_weeks", "36.0", 0.25),
    (3, "mother_age", "30", 0.0),
    (4, "cigarette_use", "No", 0.0),
    (5, "alcohol_use", "Unknown", -0.5),
    (6, "plurality", "Twins(2)", -2.0),
    (7, "Final_Prediction", "--", 5.0),
]

# Maps each job name to (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "error_alerts": ("errors_4xx > 0", "errors_4xx firing", [(15, False), (16, True)]),
    "latency_alerts": (
        "service_name = 'slow'",
        "window_start mean_p99_ms breaching firing",
        [
            (timestamp_at(0), 2_001.0, True, False),
            (timestamp_at(600), 2_001.0, True, False),
            (timestamp_at(900), 2_980.0, True, True),
            (timestamp_at(1_200), 1_550.0, False, False),
        ],
    ),
    "monitoring_dashboard": (
        "request_rate >= 0.1",
        "request_rate error_rate mean_p99_ms",
        [(0.25, 0.25, 50.0), (16 / 60, 16 / 60, 50.0), (0.1, 0.0, 1_550.0)],
    ),
    "alert_incidents": (
        "true",
        "policy opened_at closed_at window_count peak_value",
        [
            ("error", timestamp_at(300), timestamp_at(600), 1, 16 / 300),
            ("latency", timestamp_at(900), timestamp_at(1_200), 1, 2_980.0),
        ],
    ),
    "revision_health": (
        "revision IS NULL",
        "requests ratio_4xx p99_ms slow_requests",
        [(31, 1.0, 50.0, 0), (4, 0.0, 2_970.03, 3)],
    ),
    "validate_form_requests": (
        "true",
        "request_id limits reasons",
        [(1, "current", ""), (2, "legacy", ""), (3, "current", "is_male,mother_age")],
    ),
    "display_labels": (
        "request_id < 3",
        "gender age plurality gestation smoking drinking",
        [
            ("Male", "30 years", "Twins", "36 weeks", "No", "Unknown"),
            ("GIRL", "61", "SINGLE(1)", "37", "SMOKING", "NO DRINKING"),
        ],
    ),
    "encode_form_requests": (
        "request_id <> 2",
        "is_male plurality_category alcohol_use_str",
        [("true", "Twins(2)", "Unknown"), (None, "Single(1)", "false")],
    ),
    "risk_factors": (
        "true",
        "request_id position risk_factor",
        [
            (1, 1, "Premature birth (< 37 weeks)"),
            (1, 2, "Multiple birth (Twins)"),
            (2, 1, "Cigarette use during pregnancy"),
        ],
    ),
    "score_form_requests": (
        "true",
        "model_id weight_lb weight_oz band range_position risk_count",
        [("new", 4.5, 72.0, "Low", 0.0, 2)],
    ),
    "attach_deployments": (
        "true",
        "request_id deployed_model_id",
        [(1, 12), (2, 12), (3, None)],
    ),
    "compare_rollout_models": (
        "true",
        "old_model_id requests mean_change max_abs_change band_changes",
        [("old", 1, -2.5, 2.5, 1)],
    ),
    "predict_births": ("true", "row_id prediction", [(1, 4.5), (2, 4.0)]),
    "update_traffic_splits": (
        "true",
        "deployed_model_id traffic_percent",
        [(10, 15.0), (11, 15.0), (12, 70.0)],
    ),
    "roll_back_traffic": (
        "is_rollback_target",
        "stage deployed_model_id traffic_percent",
        [(0, 11, 15.0), (1, 11, 70.0), (2, 11, 100.0)],
    ),
    "traffic_split_audit": (
        "calls = 1",
        "planned_percent observed_percent",
        [(70.0, 100.0)],
    ),
    "model_version_usage": (
        "true",
        "model_id previous_version deployment_count endpoint_count calls",
        [("old", None, 2, 1, 0), ("new", "1", 1, 1, 1)],
    ),
    "list_serving_endpoints": (
        "true",
        "endpoint_id deployment_count calls model_id",
        [(1, 3, 1, "new"), (2, 0, 0, None)],
    ),
    "attribution_report": (
        "true",
        "position feature value contribution",
        EXPECTED_REPORT,
    ),
    "rank_attributions": (
        "contribution >= 0",
        "feature rank_desc rank_asc",
        [
            ("is_male", 1, 5),
            ("gestation_weeks", 2, 6),
            ("mother_age", 3, 3),
            ("cigarette_use", 4, 4),
        ],
    ),
    "attribution_waterfall": (
        "position IN (2, 6, 7)",
        "measure start_value end_value",
        [("relative", 7.25, 7.5), ("relative", 7.0, 5.0), ("total", 0.0, 5.0)],
    ),
    "attribution_additivity_check": (
        "true",
        "total gap status",
        [(5.0, -0.01, "mismatch")],
    ),
    "feature_importance": (
        "importance_rank <= 3",
        "importance_rank feature calls negative_calls",
        [(1, "plurality", 1, 1), (2, "alcohol_use", 1, 1), (3, "is_male", 1, 0)],
    ),
    "attribution_by_value": ("value = '36.0'", "calls mean_contribution", [(1, 0.25)]),
    # The baseline instance (female, singleton, 39 weeks) has a predicted weight of 6.75 lb.
    "explain_call_instances": (
        "contribution <> 0",
        "position feature contribution",
        [
            (0, "Baseline_Score", 6.75),
            (1, "is_male", 0.5),
            (5, "gestation_weeks", -0.75),
            (6, "plurality", -2.0),
            (7, "Final_Prediction", 4.5),
        ],
    ),
    "regression_metrics": (
        "true",
        "skipped_rows mean_absolute_error mean_squared_error r2_score median_absolute_error",
        [(1, 2.0, 8.0, -1.0, 2.0)],
    ),
    "relative_metrics": (
        "true",
        "usable_rows mean_absolute_percentage_error root_mean_squared_log_error",
        [(2, 200 / 3, math.log(2) / math.sqrt(2))],
    ),
    "segment_metrics": (
        "feature = 'is_male'",
        "value mean_error",
        [(1, -4.0), (0, 0.0)],
    ),
    "band_confusion": (
        "true",
        "actual_band predicted_band share_of_actual",
        [("Low", "Normal", 1.0), ("Normal", "Normal", 1.0)],
    ),
    "band_predictions": (
        "row_id > 1",
        "band status weight_kg range_position",
        [("Normal", "success", 3.175144, 0.5), (None, None, None, None)],
    ),
    "collect_eval_metrics": (
        "true",
        "mean_absolute_error root_mean_squared_error r2_score",
        [(0.75, 2.0, None)],
    ),
    "extract_rejection_report": (
        "true",
        "year kept_rows bad_year bad_weight bad_age bad_gestation",
        [(2005, 2, 0, 1, 0, 1), (2000, 0, 1, 0, 1, 0)],
    ),
    "risk_band_summary": (
        "true",
        "smoking premature multiple mean_weight low_births normal_births",
        [(False, True, True, 5.25, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for table_name, rows in INPUT_TABLES.items():
        write_table(data_dir, table_name, rows)

    def run_job(job):
        condition, columns, _ = EXPECTED_RESULTS[job]
        return collect_as_dicts(
            JOBS[job](spark, str(data_dir)).filter(condition).select(*columns.split())
        )

    return dict(
        zip(
            EXPECTED_RESULTS,
            run_in_parallel(spark, run_job, EXPECTED_RESULTS, 4),
            strict=True,
        )
    )


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_output_matches_hand_computed_values(results, job):
    _, columns, expected_rows = EXPECTED_RESULTS[job]
    assert_same_rows(results[job], make_records(columns, *expected_rows))
