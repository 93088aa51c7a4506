"""Jobs that evaluate models on held-out births and select the best one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, row_number, zeroifnull

from heftcast.features import FEATURES, LABEL, TEST
from heftcast.functions import weights
from heftcast.functions.numbers import comparable, finite
from heftcast.models.registry import Registry
from heftcast.models.stored import evaluate_all_models
from heftcast.operators import births, metrics, selection
from heftcast.operators.joins import compute_on_distinct
from heftcast.operators.metrics import MAE
from heftcast.operators.selection import DEFAULT_THRESHOLDS, LEGACY_THRESHOLDS
from heftcast.plans.preparation import read_valid_births
from heftcast.session import create_empty_df
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace

_CANDIDATE_KEYS = ("run_id", "model")
_CANDIDATE_SPLIT_KEYS = (*_CANDIDATE_KEYS, "data_split")


def band_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each prediction's band, status, message, unit conversions and normal-range position.

    Rows with a non-finite prediction are kept, with nulls in the derived columns.
    """
    pounds, band = col("pounds"), col("band")
    return (
        _held_out(spark, data_dir)
        .withColumn("pounds", finite(col("prediction")))
        .withColumn("band", weights.prediction_band(pounds))
        .select(
            *_CANDIDATE_KEYS,
            "row_id",
            band,
            weights.band_status(band).alias("status"),
            weights.band_message(band).alias("message"),
            *weights.convert_units(pounds),
            weights.range_position(pounds).alias("range_position"),
        )
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, R2 and the exact median error per run, candidate and split.

    Rows whose label or prediction is not finite are counted as skipped.
    """
    return metrics.regression_metrics(_held_out(spark, data_dir), _CANDIDATE_SPLIT_KEYS)


def relative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage error and logarithmic error per run, candidate and split."""
    return metrics.relative_metrics(_held_out(spark, data_dir), _CANDIDATE_SPLIT_KEYS)


def approx_median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's median absolute error in one pass with bounded memory.

    The estimate is an observed error whose rank is within 0.1% of the median's.
    """
    return metrics.estimated_median_error(_held_out(spark, data_dir), _CANDIDATE_KEYS)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's error metrics for every value of every feature.

    Returns one row per run, candidate, feature and value. Missing values form their own segment.
    """
    natality = scan_table(spark, data_dir, "natality")
    return metrics.errors_by_segment(
        _held_out(spark, data_dir), natality, _CANDIDATE_KEYS
    )


def band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted weight bands.

    Returns one row per observed combination of run, candidate, actual band and predicted band.
    """
    return metrics.band_confusion(_held_out(spark, data_dir), _CANDIDATE_KEYS)


def evaluate_and_gate(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    threshold: float = DEFAULT_THRESHOLDS[MAE],
) -> DataFrame:
    """Evaluate each run from its raw predictions: select by MAE on VALIDATE, then gate on TEST.

    Writes `evaluation.holdout_decisions`, with one row per run.
    """
    mae = comparable(metrics.mae_agg(metrics.prediction_error()))
    records = (
        _held_out(spark, data_dir).groupBy(*_CANDIDATE_SPLIT_KEYS).agg(mae.alias(MAE))
    )
    decisions = selection.decide_on_holdout(records, ["run_id"], MAE, threshold)
    return Workspace.open(spark, output).replace_table(
        "evaluation.holdout_decisions",
        decisions.withColumnsRenamed(
            {"validate_value": "validate_mae", "test_value": "test_mae"}
        ),
    )


def best_model_per_state(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLDS[MAE]
) -> DataFrame:
    """Select and gate the better candidate per state, on births scored by both candidates."""
    natality = scan_table(spark, data_dir, "natality")
    return selection.decide_by_segment(
        _held_out(spark, data_dir), natality, "state", threshold
    )


def collect_eval_metrics(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Standardize trainer-specific metric names and string values into one row per run and model.

    Writes `evaluation.metric_records`. A metric that was never logged as a finite number is null.
    """
    records = metrics.standardize_metrics(scan_table(spark, data_dir, "metric_log"))
    return Workspace.open(spark, output).replace_table(
        "evaluation.metric_records", records
    )


def store_run_decisions(workspace: Workspace, data_dir: str) -> DataFrame:
    """Select and gate each run's best model from the metric log, and write runs with decisions."""
    spark = workspace.spark
    records = metrics.standardize_metrics(scan_table(spark, data_dir, "metric_log"))
    decisions = selection.decide_runs(
        scan_table(spark, data_dir, "training_runs"), records
    )
    return workspace.replace_table("evaluation.run_decisions", decisions)


def select_best_models(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Select and gate each run's better candidate using the run's metric and thresholds.

    Writes `evaluation.run_decisions`. A run falls back to MAE if it specifies no standard metric,
    and to the default thresholds if its own are not a JSON object.
    """
    decisions = store_run_decisions(Workspace.open(spark, output), data_dir)
    return decisions.select(
        "run_id", "metric", "best_model", "best_value", "threshold", "deploy"
    )


def select_best_models_legacy(
    spark: SparkSession, data_dir: str, *, threshold: float = LEGACY_THRESHOLDS[MAE]
) -> DataFrame:
    """Apply the legacy rule: last logged MAE, a lenient threshold, and only automatic models deploy."""
    return selection.decide_runs_legacy(
        scan_table(spark, data_dir, "metric_log"), threshold
    )


def evaluate_registered_models(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLDS[MAE],
    registry: str | None = None,
) -> DataFrame:
    """Evaluate and gate every registered version on the current TEST split.

    Returns one row per version. `is_best` marks the lowest MAE among the versions of each name.

    Args:
        registry: The output directory of a training run, to evaluate its versions instead.
    """
    test_births = read_valid_births(spark, data_dir).filter(births.data_split() == TEST)
    test_births = test_births.select(LABEL, *FEATURES)
    if registry:
        model_registry = Registry(Workspace(spark, registry))
        versions = model_registry.versions()
        errors = _evaluate_saved_models(test_births, model_registry)
    else:
        versions = scan_table(spark, data_dir, "model_versions")
        errors = evaluate_all_models(
            test_births, scan_table(spark, data_dir, "model_weights")
        )
    mae = col("mae")
    name_window = Window.partitionBy("name").orderBy(mae.asc_nulls_last(), "model_id")
    return (
        versions.join(errors, "model_id", "left")
        .select(
            "model_id",
            "name",
            "version",
            zeroifnull("births").alias("test_rows"),
            comparable(mae).alias("mae"),
            comparable(col("rmse")).alias("rmse"),
        )
        .withColumn("passes", selection.passes_quality_gate(mae, threshold))
        .withColumn("is_best", mae.isNotNull() & (row_number().over(name_window) == 1))
    )


def _evaluate_saved_models(test_births: DataFrame, registry: Registry) -> DataFrame:
    schema = "model_id string, births bigint, mae double, rmse double"
    results = create_empty_df(test_births.sparkSession, schema)
    error = metrics.prediction_error()
    for model in registry.load_models(registry.versions()):
        scored = compute_on_distinct(test_births, FEATURES, model.transform)
        metric_aggs = metrics.mae_agg(error), metrics.rmse_agg(error)
        results = results.union(
            scored.agg(model.id_column(), count(error), *metric_aggs)
        )
    return results


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "eval_predictions")
