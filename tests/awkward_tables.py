"""Small input tables that satisfy their key constraints but are otherwise full of edge cases.

All data is synthetic, including the deliberately malformed JSON and numbers.
"""

import json
import math
import random

from heftcast.features import FEATURES, FLAG_FEATURES
from heftcast.models.stored import WEIGHT_COLUMNS
from heftcast.operators.metrics import METRIC_ALIASES, STANDARD_METRICS
from tests.support import timestamp_at

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
ENDPOINT_NAMES = ["weight-a", "Weight-A", "weight-a ", "NATALITY", "münde", "idle", ""]

RESPONSES = [
    None,
    "",
    " ",
    "7.25",
    " 7.25\n",
    "-0",
    "7",
    "1e999",
    "1E1",
    "07",
    "7.",
    ".5",
    "+7",
    "7 8",
    "-",
    "NaN",
    "null",
    "true",
    '"7.25"',
    "<html>7.25</html>",
    "[]",
    "[5.5]",
    "[8.5, 1]",
    '["9.1", 2]',
    '[" 4e0 "]',
    '["0x10"]',
    '["7f"]',
    '["7\\n"]',
    "[[7.25]]",
    "[null, 7]",
    "[true]",
    "[7,]",
    "[7] x",
    "[7, NaN]",
    '[{"value": 7}]',
    "{}",
    '{"x": 7.25}',
    '{"x": "-7.25"}',
    '{"x": [7.25]}',
    '{"x": false}',
    '{"x": 1, "x": "6.5"}',
    '{"x": "-1", "x": "-2"}',
    "{'value': 7}",
    '{"value": 7',
    '{"value": 7}}',
    '{"value": 7} {"value": 8}',
    '{"value": 7,}',
    '{"low": 5, "value": 7.25}',
    '{"value": null, "result": 7}',
    '{"output": 1, "weight": 2}',
    '{"Value": "x", "a": 3}',
    '{"value": 1, "a": 2, "value": 3}',
    '{"z": "6.5", "a": 7}',
    '{"z": "-6.5", "a": 7}',
    '{"z": "1.2.3", "y": ".", "x": "5.", "a": 7}',
    '{"z": true, "a": 7}',
    '{"z": 1e999, "a": 7}',
    '{"z": "٧", "a": 6}',
    '{"z": 1, "a": 2, "z": "no"}',
    '{"meta": {"k": 1, "k": 2}, "value": 6}',
    '{"va\\u006cue": 6, "a": 1}',
    '{"z": " 6", "a": 7}',
    '{" value": 6, "result": 1}',
    '{"q\\"": "a\\\\", "result": "6.0"}',
    '{"a": "x\ny", "value": 6}',
    '{"value": 6},"end":null}}',
]

INSTANCE_VALUES = {
    "is_male": [
        "true",
        "false",
        "true",
        "1",
        "0",
        " Boy ",
        "GIRL",
        "Male",
        "True",
        "ıs",
        "",
    ],
    "mother_age": [
        "28",
        "39.0",
        "39",
        "007",
        "1000",
        " 30 ",
        "30\n",
        "3.5",
        "-4",
        "٣٠",
        "30.00",
    ],
    "plurality": [
        "Single(1)",
        "Twins(2)",
        "Quintuplets(5)",
        "single(1)",
        "Multiple(7)",
        "TWINS",
        "3",
        "12",
        "2.0",
        "Twins(22)",
        "(2)",
        "ſingle",
        "6",
    ],
    "gestation_weeks": ["39", "40.0", "20", "99", "thirty"],
    "cigarette_use": [
        "true",
        "false",
        "Unknown",
        "Yes",
        " no",
        "unknown",
        'say "no"',
        "back\\",
    ],
    "alcohol_use": ["true", "false", "Unknown", "False", "1"],
}
ALTERNATE_KEYS = {
    "plurality": "plurality_category",
    "cigarette_use": "cigarette_use_str",
    "alcohol_use": "alcohol_use_str",
}

THRESHOLDS = [
    None,
    "",
    "{}",
    "[0.9]",
    "0.9",
    "null",
    "{'r2_score': 0.1}",
    '{"mean_absolute_error": 0.7,',
    '{"mean_absolute_error": 0.8, "r2_score": 0.45}',
    '{"mean_absolute_error": "0.1"}',
    '{"mean_absolute_error": 0.1, "mean_absolute_error": 1}',
    '{"r2_score": -1, "r2_score": null}',
    '{"mean_absolute_error": true, "mean_squared_error": 1e0}',
    '{"mean_absolute_error": NaN}',
    '{"median_absolute_error": 0.8} x',
    ' {"root_mean_squared_error": 9e-1}\n',
]
METRIC_VALUES = [
    "0.8",
    "0.8",
    "0.9",
    "0.35",
    "1.44",
    " 0.7 ",
    "+.5",
    "5.",
    "8e-1",
    "-0.25",
    "0",
    "60",
    None,
    "",
    "nan",
    "Infinity",
    "1e999",
    "0,81",
    "0.75f",
    "0.6\n",
    "\t0.6",
    "1_0",
]


def build_tables(seed):
    """Generate all twelve tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    row_factories = {
        "natality": (600, _make_birth),
        "training_runs": (80, _make_run),
        "model_versions": (8, _make_version),
        "endpoints": (14, _make_endpoint),
        "deployments": (36, _make_deployment),
    }
    log_row_factories = {
        "metric_log": (1_800, _make_metric_entry),
        "form_requests": (500, _make_form),
        "predict_calls": (400, _make_call),
        "explanations": (150, _make_explanation),
        "request_log": (2_500, _make_web_request),
    }
    tables = {
        table: [make_row(rng, number) for number in range(count)]
        for table, (count, make_row) in (row_factories | log_row_factories).items()
    }
    for table in log_row_factories:
        rows = tables[table]
        rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 3)
    tables |= {
        "model_weights": _make_weights(rng),
        "eval_predictions": _make_predictions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_edge_case(rng, default, edge_cases, probability=0.15):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_birth(rng, number):
    weeks = _maybe_edge_case(rng, rng.randint(34, 42), [None, 19, 20, 99])
    flags = {flag: rng.choice([True, False, False, None]) for flag in FLAG_FEATURES}
    return flags | {
        "row_id": number - 5,
        "weight_pounds": _maybe_edge_case(
            rng, rng.gauss(7, 1.3), [*NON_FINITE_VALUES, 0.0, -1.0, 5.5, 8.5]
        ),
        "mother_age": _maybe_edge_case(rng, rng.randint(25, 30), [None, 0, 1, 54]),
        "plurality": _maybe_edge_case(rng, 1, [None, 0, 2, 3, 4, 5, 6, 11], 0.3),
        "gestation_weeks": weeks,
        "year": _maybe_edge_case(rng, rng.randint(2003, 2005), [None, 2000, 2001]),
        "month": _maybe_edge_case(rng, rng.randint(1, 12), [None], 0.05),
        "wday": _maybe_edge_case(rng, rng.randint(1, 7), [None, 0, 11]),
        "state": rng.choice(["QA", "QA", "qa", " QA", "", "ØV", "Unknown", None]),
        "mother_birth_state": rng.choice(["QA", "", None, "é" * 40]),
    }


def _make_run(rng, number):
    return {
        "run_id": number,
        "started_at": timestamp_at(
            rng.randint(0, 12) * 1_800 + rng.choice([0, 0.999999])
        ),
        "model_name": rng.choice(["known", "known", "Known", "known ", "new", "neu-ü"]),
        "version_aliases": rng.choice([None, "", "v2", " a , b,,a ", ",", "x\t,y"]),
        "comparison_metric": rng.choice([*STANDARD_METRICS, None, "mae", "R2_Score"]),
        "thresholds_json": rng.choice(THRESHOLDS),
        "endpoint_name": rng.choice([*ENDPOINT_NAMES, "fresh", "Fresh"]),
    }


def _make_metric_entry(rng, number):
    return {
        "entry_id": number,
        "run_id": rng.randint(4, 84),
        "model": rng.choice(["combined", "automatic"] * 4 + ["Combined", "custom"]),
        "name": rng.choice(
            [*STANDARD_METRICS, *METRIC_ALIASES, " mae", "meanSquaredError"]
        ),
        "value": rng.choice(METRIC_VALUES),
        "logged_at": timestamp_at(rng.randint(0, 2)),
    }


def _make_version(rng, number):
    return {
        "model_id": f"m{number}",
        "name": rng.choice(["known", "other"]),
        "version": rng.choice(["1", "20250101000000", "20250102000000"]),
        "aliases": rng.choice([None, [], ["v1"], ["a", None, ""], [None]]),
        "run_id": rng.choice([None, 5, 5, 6, 1_000]),
        "created_at": timestamp_at(-(number // 2)),
    }


def _make_weights(rng):
    """Generate models m0 to m6: one has a NaN, one an infinity, one too many units to inline."""
    units = []
    for model, num_units in enumerate([6, 1, 40, 4, 4, 9, 3]):
        for unit in range(num_units):
            weights = {column: rng.gauss(0, 0.05) for column in WEIGHT_COLUMNS}
            if unit == 0:
                weights |= {
                    "rectified": False,
                    "out_weight": 1.0,
                    "bias": -0.5,
                    "w_weeks": 0.2,
                }
            else:
                # Put the ReLU activation threshold near a typical birth so that features interact.
                bias = (
                    rng.gauss(0, 0.05) - 28 * weights["w_age"] - 39 * weights["w_weeks"]
                )
                weights |= {
                    "rectified": True,
                    "out_weight": rng.gauss(0, 0.5),
                    "bias": bias,
                }
            if unit == 1 and model in (3, 4):
                weights["w_alcohol"] = math.nan if model == 3 else -math.inf
            units.append(weights | {"unit_id": len(units), "model_id": f"m{model}"})
    return units


def _make_endpoint(rng, number):
    return {
        "endpoint_id": number - 2,
        "display_name": rng.choice(ENDPOINT_NAMES),
        "created_at": rng.choice([None, timestamp_at(0), timestamp_at(1)]),
    }


def _make_deployment(rng, number):
    model_id = f"m{rng.randint(0, 8)}"
    return {
        "deployed_model_id": number - 3,
        "endpoint_id": rng.randint(-2, 13),
        "model_path": _maybe_edge_case(
            rng, f"models/{model_id}", [None, model_id, f"{model_id}/", ""], 0.25
        ),
        "deployed_at": rng.choice(
            [None, timestamp_at(0), timestamp_at(300), timestamp_at(600)]
        ),
        "traffic_percentage": rng.choice([None, -5, 0, 33, 70, 70, 100, 250]),
    }


def _make_form(rng, number):
    return {
        "request_id": number - 5,
        "ts": timestamp_at(rng.choice([-1, 0, 299.999999, 300, 900])),
        "app": rng.choice(["current", "legacy", "Legacy", None]),
        "endpoint_name": rng.choice([*ENDPOINT_NAMES, None, "nowhere"]),
        "is_male": _maybe_edge_case(rng, rng.randint(0, 1), [None, -1, 2], 0.08),
        "mother_age": _maybe_edge_case(
            rng, 28, [None, 9, 10, 11, 12, 35, 60, 61, 100, 101], 0.3
        ),
        "plurality": _maybe_edge_case(rng, 1, [None, -1, 0, 2, 3, 4, 5, 6], 0.3),
        "gestation_weeks": _maybe_edge_case(
            rng, 39, [None, 9, 10, 19, 20, 36, 37, 45, 46, 50, 51], 0.3
        ),
        "cigarette_use": _maybe_edge_case(rng, 0, [None, 1, 1, 9], 0.4),
        "alcohol_use": _maybe_edge_case(rng, 0, [None, 1, 1, -1], 0.4),
    }


def _make_instance(rng):
    pairs = []
    for feature, raw_values in INSTANCE_VALUES.items():
        keys = [feature, feature, ALTERNATE_KEYS.get(feature, feature)]
        for _ in range(_maybe_edge_case(rng, 1, [0, 2, 2, 3], 0.2)):
            edge_cases = [*raw_values, None, 39, True, ["1"]]
            value = _maybe_edge_case(rng, rng.choice(raw_values[:3]), edge_cases, 0.2)
            pairs.append(
                f"{json.dumps(rng.choice(keys))}: {json.dumps(value, ensure_ascii=False)}"
            )
    payload = "{" + ",\n".join(pairs) + "}"
    malformed = [
        None,
        "",
        "{}",
        "null",
        f"[{payload}]",
        payload[:-3],
        payload + "}",
        payload.replace('"', "'"),
    ]
    return _maybe_edge_case(
        rng, payload, [*malformed, f" {payload}\r\n", payload[:-1] + ', "x": NaN}'], 0.2
    )


def _make_call(rng, number):
    return {
        "call_id": number,
        "ts": timestamp_at(rng.choice([-1, 0, 300, 599.999999, 600, 5_000])),
        "deployed_model_id": _maybe_edge_case(rng, rng.randint(-3, 32), [None, 999]),
        "instance": _make_instance(rng),
        "response": RESPONSES[number % len(RESPONSES)],
    }


def _make_explanation(rng, number):
    tied_values = [0.0, -0.0, 0.25, -0.25]
    attributions = {
        name: rng.choice([*tied_values, round(rng.gauss(), 4)]) for name in FEATURES
    }
    output = (
        7.4 + sum(attributions.values()) + rng.choice([0, 0, 0.005, -0.005, 0.0051])
    )
    attributions = {
        name: _maybe_edge_case(rng, value, NON_FINITE_VALUES, 0.04)
        for name, value in attributions.items()
    }
    return {
        "call_id": 3 * number,
        "ts": timestamp_at(rng.randint(0, 5_000)),
        "baseline_output_value": _maybe_edge_case(rng, 7.4, [*NON_FINITE_VALUES, -1.1]),
        "instance_output_value": _maybe_edge_case(rng, output, NON_FINITE_VALUES),
        "feature_attributions": _maybe_edge_case(rng, attributions, [None], 0.05),
    }


def _make_predictions(rng):
    """Generate runs of varying size. Run 5 has constant labels, and in run 6 the candidates tie."""
    rows = []
    for run_id, size in enumerate([1, 1, 2, 3, 8, 40, 40, 300]):
        for row_id in rng.sample(range(-10, 620), size):
            label = (
                7.1
                if run_id == 5
                else _maybe_edge_case(
                    rng, rng.gauss(7, 1.3), [*NON_FINITE_VALUES, 0.0, 5.5]
                )
            )
            base_row = {"run_id": run_id, "row_id": row_id, "weight_pounds": label}
            base_row["data_split"] = _maybe_edge_case(
                rng, rng.choice(["VALIDATE", "TEST"]), ["test"], 0.03
            )
            for model in ("combined", "automatic"):
                prediction = _maybe_edge_case(
                    rng, rng.gauss(7, 1), [*NON_FINITE_VALUES, -0.5, -2.0, 5.5, 8.5]
                )
                if run_id == 6:
                    rows.append(base_row | {"model": model, "prediction": 7.0})
                elif rng.random() < 0.9:
                    rows.append(base_row | {"model": model, "prediction": prediction})
    return rows


def _make_web_request(rng, number):
    window = rng.choice([0, 1, 2, 3, 5, 6, 7, 9])
    offset_seconds = window * 300 + rng.choice([0, 59.999999, 60, rng.uniform(0, 300)])
    latency_ms = rng.uniform(1_500, 3_000) if window != 6 else rng.uniform(0, 500)
    return {
        "request_id": number,
        "ts": timestamp_at(offset_seconds),
        "received_at": timestamp_at(
            offset_seconds + rng.choice([0, 1, 1, 600, 600.000001, 18_000])
        ),
        "service_name": _maybe_edge_case(
            rng, "predictor", ["Predictor"] * 12 + ["intake"] * 9 + [""], 0.45
        ),
        "revision": rng.choice(["r1", "r1", "r2", None]),
        "response_code_class": rng.choice(
            ["2xx", "2xx", "2xx", "4xx", "4xx", "4XX", "5xx", None]
        ),
        "latency_ms": _maybe_edge_case(
            rng, latency_ms, [*NON_FINITE_VALUES, 0.0, 2_000.0]
        ),
    }
