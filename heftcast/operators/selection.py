"""Select the better of a run's two candidate models and apply the quality gate for release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    first,
    least,
    lit,
    map_from_arrays,
    when,
)

from heftcast.features import AUTOMATIC, CANDIDATE_MODELS, COMBINED, TEST, VALIDATE
from heftcast.functions import strict_json
from heftcast.functions.categories import map_codes_to_labels
from heftcast.functions.numbers import comparable
from heftcast.operators import metrics
from heftcast.operators.metrics import MAE, MSE, R2, RMSE, STANDARD_METRICS

# Quality gate thresholds: upper bounds for errors (measured in pounds), a lower bound for R2.
DEFAULT_THRESHOLDS = {MAE: 0.9, MSE: 1.2, RMSE: 1.1, R2: 0.35}
LEGACY_THRESHOLDS = {MAE: 50.0}


def select_best_model(
    combined: Column, automatic: Column, metric: Column | str = MAE
) -> Column:
    """Return the better candidate's name. Ties go to the combined model, and nulls rank last."""
    return (
        when(_is_better(automatic, combined, metric), AUTOMATIC)
        .when(combined.isNotNull(), COMBINED)
        .when(automatic.isNotNull(), AUTOMATIC)
    )


def select_winner_value(winner: Column, combined: Column, automatic: Column) -> Column:
    """Return the value of the candidate named by `winner`."""
    return map_codes_to_labels(winner, {COMBINED: combined, AUTOMATIC: automatic})


def passes_quality_gate(
    value: Column, threshold: Column | float | None, metric: Column | str = MAE
) -> Column:
    """Return whether the value is strictly better than the threshold. A null value never passes.

    Without a threshold an error metric passes, whereas R2 fails.
    """
    threshold = lit(threshold).cast("double")
    passes_by_default = value.isNotNull() & (lit(metric) != R2)
    return coalesce(_is_better(value, threshold, metric), passes_by_default)


def decide_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Select and gate each training run's best model using the run's metric and thresholds.

    Adds `metric`, `best_model`, `best_value`, `threshold`, `deploy`, and a `metrics` map with
    all of the best model's metrics.

    Args:
        records: The standardized metric records of the runs' models.
    """
    metric_map = map_from_arrays(lit(list(STANDARD_METRICS)), array(*STANDARD_METRICS))
    pivoted = records.groupBy("run_id").agg(
        *(
            first(when(col("model") == name, metric_map), ignorenulls=True).alias(name)
            for name in CANDIDATE_MODELS
        )
    )

    requested_metric = col("comparison_metric")
    metric = col("metric")
    threshold = strict_json.evaluate_once(
        strict_json.parse_map(col("thresholds_json")),
        lambda run_thresholds: when(
            run_thresholds.isNull(), map_codes_to_labels(metric, DEFAULT_THRESHOLDS)
        ).otherwise(strict_json.parse_number(run_thresholds[metric])),
    )
    combined = col(COMBINED)
    automatic = col(AUTOMATIC)
    return (
        runs.join(pivoted, "run_id", "left")
        .withColumn(
            "metric",
            when(requested_metric.isin(*STANDARD_METRICS), requested_metric).otherwise(
                MAE
            ),
        )
        .withColumn(
            "best_model", select_best_model(combined[metric], automatic[metric], metric)
        )
        .withColumn(
            "metrics", select_winner_value(col("best_model"), combined, automatic)
        )
        .withColumns({"best_value": col("metrics")[metric], "threshold": threshold})
        .withColumn(
            "deploy", passes_quality_gate(col("best_value"), col("threshold"), metric)
        )
        .drop(*CANDIDATE_MODELS)
    )


def decide_runs_legacy(metric_log: DataFrame, threshold: float) -> DataFrame:
    """Apply the legacy rule: require both MAEs, and deploy only a winning automatic model."""
    combined = col("combined_mae")
    automatic = col("automatic_mae")
    winner = col("best_model")
    has_both_maes = combined.isNotNull() & automatic.isNotNull()
    return (
        metrics.get_last_logged_maes(metric_log, CANDIDATE_MODELS)
        .withColumn(
            "best_model", when(has_both_maes, select_best_model(combined, automatic))
        )
        .withColumn(
            "passes",
            passes_quality_gate(
                select_winner_value(winner, combined, automatic), threshold
            ),
        )
        .withColumn("deployed", col("passes") & winner.eqNullSafe(AUTOMATIC))
    )


def decide_on_holdout(
    records: DataFrame,
    by: Sequence[str],
    metric: str,
    threshold: float | None,
    *,
    fallback: str | None = None,
) -> DataFrame:
    """Select the best model on VALIDATE and gate it on TEST, so TEST never leaks into selection.

    Returns `best_model`, its `validate_value` and `test_value`, and `deploy` per group.

    Args:
        records: One row per group, `model` and `data_split`, with a column named after the metric.
        fallback: The candidate to select when neither has a value on VALIDATE.
    """

    def get_candidate_metrics(split: str) -> list[Column]:
        in_split = col("data_split") == split
        return [
            F.max(when(in_split & (col("model") == name), col(metric)))
            for name in CANDIDATE_MODELS
        ]

    winner = select_best_model(*get_candidate_metrics(VALIDATE), metric).otherwise(
        fallback
    )
    decisions = records.groupBy(*by).agg(
        winner.alias("best_model"),
        select_winner_value(winner, *get_candidate_metrics(VALIDATE)).alias(
            "validate_value"
        ),
        select_winner_value(winner, *get_candidate_metrics(TEST)).alias("test_value"),
    )
    return decisions.withColumn(
        "deploy", passes_quality_gate(col("test_value"), threshold, metric)
    )


def decide_by_segment(
    scored: DataFrame, births: DataFrame, segment: str, threshold: float
) -> DataFrame:
    """Select and gate by MAE per run and `segment` value, on births scored by both candidates."""
    abs_error = F.abs(metrics.prediction_error())
    paired_errors = (
        scored.filter(metrics.has_finite_label_and_prediction())
        .groupBy("run_id", "row_id")
        .agg(
            *(
                F.max(when(col("model") == name, abs_error)).alias(name)
                for name in CANDIDATE_MODELS
            )
        )
        .dropna(subset=CANDIDATE_MODELS)
    )
    combined = col("combined_mae")
    automatic = col("automatic_mae")
    return (
        paired_errors.join(births.select("row_id", segment), "row_id")
        .groupBy("run_id", segment)
        .agg(
            count("*").alias("births"),
            *(comparable(avg(name)).alias(f"{name}_mae") for name in CANDIDATE_MODELS),
        )
        .withColumn("best_model", select_best_model(combined, automatic))
        .withColumn(
            "passes", passes_quality_gate(least(combined, automatic), threshold)
        )
    )


def _is_better(value: Column, other: Column, metric: Column | str) -> Column:
    return when(lit(metric) == R2, value > other).otherwise(value < other)
