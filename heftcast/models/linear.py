"""Ordinary least squares baseline that every trained model must match or outperform."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from heftcast.features import FEATURES, FLAG_FEATURES, LABEL, TRAIN
from heftcast.functions.categories import FLAG_LABELS, numeric_features
from heftcast.models.training_set import SPLIT, TARGET, WEIGHT, TrainingSet

TERMS = ("intercept", *FEATURES)

# Singular values of the scaled Gram matrix below this relative cutoff are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """The coefficients for `TERMS` (all None for empty input) and the number of births fitted."""

    coefficients: dict[str, float | None]
    births: int


@dataclass(frozen=True)
class LeastSquares:
    """Estimator that builds the `fit_least_squares` regression as a model to save and serve."""

    kind: ClassVar[str] = "linear"

    def fit(self, training_set: TrainingSet) -> PipelineModel:
        """Fit on all births in the TRAIN split."""
        feature_exprs = {
            name: _numeric_feature_sql(name, training_set.generation.column(name))
            for name in FEATURES
        }
        profiles = training_set.profiles.filter(col(SPLIT) == TRAIN).selectExpr(
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
            f"{WEIGHT} AS births",
            f"{WEIGHT} * {TARGET} AS pounds",
        )
        coefficients = _solve_normal_equations(profiles).coefficients.items()
        prediction_expr = " + ".join(
            f"double('{coef}') * {feature_exprs.get(term, 1)}"
            for term, coef in coefficients
        )
        statement = f"SELECT *, {prediction_expr} AS prediction FROM __THIS__"
        return training_set.with_encoder([SQLTransformer(statement=statement)])


def fit_least_squares(births: DataFrame) -> LinearFit:
    """Regress birth weight on the six base features, exactly and in a single pass.

    Spark aggregates the normal equations, and only their 35 distinct entries are collected and
    solved on the driver. This gives an exact minimizer even with constant or collinear features,
    where MLlib would fall back to an iterative approximation.
    """
    profiles = births.withColumns(numeric_features()).groupBy(*FEATURES)
    return _solve_normal_equations(
        profiles.agg(count("*").alias("births"), F.sum(LABEL).alias("pounds"))
    )


def _numeric_feature_sql(feature: str, column: str) -> str:
    """Return a SQL expression that converts a training table column to a numeric feature."""
    if feature in FLAG_FEATURES:
        return f"int({column} <=> '{FLAG_LABELS[1]}')"
    return f"bigint(regexp_substr(string({column}), '[0-9]+'))"


def _solve_normal_equations(profiles: DataFrame) -> LinearFit:
    """Fit from pre-aggregated rows, each with a `births` count and a total weight in `pounds`."""
    profiles = profiles.withColumn("intercept", lit(1))
    term_pairs = combinations_with_replacement(TERMS, 2)
    num_births, gram_entries, xty = profiles.selectExpr(
        "sum(births)",
        f"array({', '.join(f'sum(double(births) * {left} * {right})' for left, right in term_pairs)})",
        f"array({', '.join(f'sum(pounds * {term})' for term in TERMS)})",
    ).first()
    if not num_births:
        return LinearFit(dict.fromkeys(TERMS), 0)

    gram = np.zeros((len(TERMS), len(TERMS)))
    upper_indices = np.triu_indices(len(TERMS))
    gram[upper_indices] = gram.T[upper_indices] = gram_entries
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    solution, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), xty / scale, _RANK_TOLERANCE
    )
    return LinearFit(
        dict(zip(TERMS, (solution / scale).tolist(), strict=True)), num_births
    )
