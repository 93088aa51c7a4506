"""Test exact and sampled Shapley values against a brute-force pass over all 720 permutations."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from heftcast.features import FEATURES
from heftcast.models.stored import WEIGHT_COLUMNS
from heftcast.operators import shapley
from heftcast.plans import explanation
from heftcast.plans.explanation import FORM_BASELINE
from heftcast.plans.requests_sql import VALID_FORMS
from heftcast.plans.scoring_sql import LATEST_MODEL_ID
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_as_dicts,
    make_input_df,
)

FEATURE_PERMUTATIONS = np.array(list(permutations(range(len(FEATURES)))))


def compute_marginal_contributions(predict, feature_values, baseline):
    """Return a matrix of marginal contributions: one row per permutation, one column per feature."""
    feature_bits = 1 << np.arange(len(FEATURES))
    predictions = predict(
        np.where(np.arange(64)[:, None] & feature_bits, feature_values, baseline)
    )
    coalition_masks = np.take_along_axis(
        np.cumsum(feature_bits[FEATURE_PERMUTATIONS], axis=1),
        np.argsort(FEATURE_PERMUTATIONS),
        axis=1,
    )
    return predictions[coalition_masks] - predictions[coalition_masks - feature_bits]


def test_exact_shapley_splits_interaction_effect_equally(spark):
    def score(df):
        weight_expr = """7.4 + 0.25 * (gestation_weeks - 39) - 0.6 * (plurality - 1)
            - 0.45 * cigarette_use - 0.15 * alcohol_use - 0.2 * cigarette_use * alcohol_use"""
        return df.withColumn("prediction", expr(weight_expr).cast("double"))

    feature_values = dict(zip(FEATURES, (0, 28, 2, 33, 1, 1), strict=True))
    instance_df = make_input_df(spark, "form_requests", [feature_values]).select(
        *FEATURES
    )
    result = shapley.exact_shapley(instance_df, score, FORM_BASELINE).first()
    assert (result.baseline_output, result.prediction) == pytest.approx((7.4, 4.5))
    assert tuple(result.attributions) == pytest.approx((0, 0, -0.6, -1.5, -0.55, -0.25))


def test_exact_shapley_rejects_too_many_features(spark):
    with pytest.raises(ValueError, match="sampled_shapley"):
        shapley.exact_shapley(
            spark.range(1), lambda df: df, {f"x{n}": 0 for n in range(20)}
        )


def test_sampled_shapley_is_additive_and_approximates_exact_values(spark, sample_dir):
    units = query_duckdb(
        sample_dir, f"FROM model_weights WHERE model_id = {LATEST_MODEL_ID}"
    )

    def predict(inputs):
        total = 0
        for unit in units:
            pre_activation = unit["bias"] + inputs @ [
                unit[column] for column in WEIGHT_COLUMNS
            ]
            total += unit["out_weight"] * (
                np.maximum(pre_activation, 0) if unit["rectified"] else pre_activation
            )
        return total

    rows = collect_as_dicts(explanation.sampled_shapley(spark, sample_dir))
    rows_by_key = {(row["request_id"], row["feature"]): row for row in rows}
    requests = query_duckdb(sample_dir, f"SELECT DISTINCT * FROM {VALID_FORMS}")
    assert len(rows) == len(rows_by_key) == len(FEATURES) * len(requests)

    baseline = np.array(list(FORM_BASELINE.values()))
    squared_error = variance = 0
    for request in requests:
        feature_values = np.array([request[feature] or 0 for feature in FEATURES])
        request_rows = [
            rows_by_key[request["request_id"], feature] for feature in FEATURES
        ]
        estimates = np.array([row["contribution"] for row in request_rows])
        contributions = compute_marginal_contributions(
            predict, feature_values, baseline
        )
        assert request_rows[0]["prediction"] == pytest.approx(
            predict(feature_values), abs=1e-9
        )
        assert request_rows[0]["baseline_output"] + estimates.sum() == pytest.approx(
            request_rows[0]["prediction"]
        )
        assert np.all(contributions.min(axis=0) - 1e-9 <= estimates)
        assert np.all(estimates <= contributions.max(axis=0) + 1e-9)
        squared_error += ((estimates - contributions.mean(axis=0)) ** 2).sum()
        variance += contributions.var(axis=0).sum()
    # Averaging ten independent permutations gives a tenth of the variance of a single one.
    assert squared_error / variance == pytest.approx(0.1, abs=0.04)


def test_sampled_shapley_is_deterministic_per_seed(spark, awkward_dir):
    first_run, same_seed_run, other_seed_run = (
        collect_as_dicts(explanation.sampled_shapley(spark, awkward_dir, seed=seed))
        for seed in (0, 0, 1)
    )
    assert_same_rows(same_seed_run, first_run, tolerance=0)
    with pytest.raises(AssertionError):
        assert_same_rows(other_seed_run, first_run)
