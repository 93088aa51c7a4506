"""Baseline for trained models: an ordinary least squares regression fitted with NumPy."""

import numpy as np

from heftcast.features import FEATURES
from heftcast.plans.preparation_sql import births_after
from tests.support import query_duckdb


def build_design_matrix(data_dir, *splits, after_year=2000):
    """Return the splits' features (intercept column first) and labels, ordered by `row_id`."""
    rows = query_duckdb(data_dir, f"FROM {births_after(after_year)} ORDER BY row_id")
    rows = [row for row in rows if row["data_split"] in splits]
    features = [[1, *(row[feature] or 0 for feature in FEATURES)] for row in rows]
    return np.array(features, float), np.array([row["weight_pounds"] for row in rows])


def linear_baseline_mae(data_dir, *splits, after_year=2000):
    """Fit a linear regression on the TRAIN split and return its MAE on the given splits."""
    coefficients = np.linalg.lstsq(
        *build_design_matrix(data_dir, "TRAIN", after_year=after_year)
    )[0]
    features, labels = build_design_matrix(data_dir, *splits, after_year=after_year)
    return np.abs(labels - features @ coefficients).mean()
