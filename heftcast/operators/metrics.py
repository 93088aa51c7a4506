"""Regression metrics, computed from scored rows or extracted from the training metric log.

A *scored* table has a label, by default `weight_pounds`, and a `prediction`. A row is usable if
both are finite. A metric with no usable rows is null rather than 0, so it cannot rank as the best.
"""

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
    count_if,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from heftcast.features import FEATURES, LABEL
from heftcast.functions.categories import map_codes_to_labels
from heftcast.functions.numbers import is_finite, parse_decimal
from heftcast.functions.weights import WEIGHT_BANDS, prediction_band
from heftcast.operators.quantiles import aggregate_with_quantile, approx_quantile

MAE = "mean_absolute_error"
MSE = "mean_squared_error"
RMSE = "root_mean_squared_error"
R2 = "r2_score"
MEDIAN_ERROR = "median_absolute_error"
STANDARD_METRICS = (MAE, MSE, RMSE, R2, MEDIAN_ERROR)

# Alternative names that trainers use when logging the standard metrics.
METRIC_ALIASES = {
    "meanAbsoluteError": MAE,
    "mae": MAE,
    "MeanSquaredError": MSE,
    "mse": MSE,
    "rootMeanSquaredError": RMSE,
    "rSquared": R2,
    "medianAbsoluteError": MEDIAN_ERROR,
}


def has_finite_label_and_prediction(label: str = LABEL) -> Column:
    """Return whether a scored row's label and prediction are both finite."""
    return is_finite(label) & is_finite("prediction")


def prediction_error(label: str = LABEL) -> Column:
    """Return label minus prediction, or null unless both are finite."""
    return when(has_finite_label_and_prediction(label), col(label) - col("prediction"))


def mae_agg(error: Column) -> Column:
    """Return the aggregate expression for mean absolute error."""
    return avg(F.abs(error))


def rmse_agg(error: Column) -> Column:
    """Return the aggregate expression for root mean squared error."""
    return sqrt(avg(error * error))


def regression_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    *,
    relative: bool = False,
) -> DataFrame:
    """Compute row counts and the five standard metrics per group, using an exact median.

    Args:
        relative: Also compute the `relative_metrics` in the same aggregation.
    """
    usable_label = when(
        has_finite_label_and_prediction(label), col(label).cast("double")
    ).alias(label)
    abs_error_expr = F.abs(prediction_error(label))
    abs_error = col("miss")
    errors_df = scored_df.select(
        *by, usable_label, "prediction", abs_error_expr.alias("miss")
    )
    mse = avg(abs_error * abs_error)
    # The computed variance of constant labels may not be exactly 0, so compare min and max instead.
    r2 = when(F.min(label) < F.max(label), 1 - try_divide(mse, var_pop(label)))
    aggregates = [
        count(abs_error).alias("usable_rows"),
        count_if(abs_error.isNull()).alias("skipped_rows"),
        avg(abs_error).alias(MAE),
        mse.alias(MSE),
        sqrt(mse).alias(RMSE),
        r2.alias(R2),
        *(_relative_error_aggs(label) if relative else ()),
    ]
    return aggregate_with_quantile(
        errors_df, by, aggregates, value="miss", fraction=0.5, name=MEDIAN_ERROR
    )


def relative_metrics(
    scored_df: DataFrame, by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute percentage error (MAPE) and logarithmic error (RMSLE) per group.

    RMSLE is null if any usable row has a negative label or prediction. Dropping those rows
    would overstate the model's accuracy.
    """
    usable_count = count_if(has_finite_label_and_prediction(label)).alias("usable_rows")
    return scored_df.groupBy(*by).agg(usable_count, *_relative_error_aggs(label))


def estimated_median_error(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate the median absolute error per group in one pass, using a quantile sketch."""
    abs_error = F.abs(prediction_error())
    return scored_df.groupBy(*by).agg(
        count(abs_error).alias("usable_rows"),
        approx_quantile(abs_error, 0.5).alias(MEDIAN_ERROR),
    )


def errors_by_segment(
    scored_df: DataFrame, births_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute bias, MAE and RMSE of the scored births per group, feature and feature value."""
    errors_df = scored_df.filter(has_finite_label_and_prediction()).select(
        *by, "row_id", prediction_error().alias("error")
    )
    features_df = births_df.select(
        "row_id", *(col(name).cast("long") for name in FEATURES)
    )
    error = col("error")
    return (
        errors_df.join(features_df, "row_id")
        .unpivot([*by, "error"], list(FEATURES), "feature", "value")
        .groupBy(*by, "feature", "value")
        .agg(
            count("*").alias("births"),
            avg(error).alias("mean_error"),
            mae_agg(error).alias("mae"),
            rmse_agg(error).alias("rmse"),
        )
    )


def band_confusion(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted weight bands per group."""
    predicted_band = prediction_band(col("prediction"))
    cells = [
        struct(
            lit(band).alias("predicted_band"),
            count_if(predicted_band == band).alias("births"),
        )
        for band in WEIGHT_BANDS
    ]
    return (
        scored_df.filter(has_finite_label_and_prediction())
        .groupBy(*by, prediction_band(col(LABEL)).alias("actual_band"))
        .agg(array(*cells).alias("cells"), count("*").alias("total"))
        .select(*by, "actual_band", inline("cells"), "total")
        .filter(col("births") > 0)
        .withColumn("share_of_actual", col("births") / col("total"))
        .drop("total")
    )


def standardize_metrics(metric_log_df: DataFrame) -> DataFrame:
    """Pivot the log to one row per run and model, taking each standard metric's first valid value.

    A missing MSE or RMSE is derived from the other.
    """
    canonical_names = {metric: metric for metric in STANDARD_METRICS} | METRIC_ALIASES
    entries_df = _parse_metric_entries(metric_log_df).withColumn(
        "metric", map_codes_to_labels(col("name"), canonical_names)
    )
    metrics_df = entries_df.groupBy("run_id", "model").agg(
        *(
            min_by("number", when(col("metric") == metric, col("turn"))).alias(metric)
            for metric in STANDARD_METRICS
        )
    )
    mse, rmse = col(MSE), col(RMSE)
    return metrics_df.withColumns(
        {
            MSE: coalesce(mse, when(rmse >= 0, rmse * rmse)),
            RMSE: coalesce(rmse, when(mse >= 0, sqrt(mse))),
        }
    )


def get_last_logged_maes(metric_log_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return `<model>_mae` per run by the legacy rule: latest value of the top-priority alias."""
    entries_df = _parse_metric_entries(metric_log_df)

    def latest_value(model: str, name: str) -> Column:
        is_match = (col("model") == model) & (col("name") == name)
        return max_by("number", when(is_match, col("turn")))

    names_by_priority = ("mae", MAE, "meanAbsoluteError")
    return entries_df.groupBy("run_id").agg(
        *(
            coalesce(*(latest_value(model, name) for name in names_by_priority)).alias(
                f"{model}_mae"
            )
            for model in models
        )
    )


def _relative_error_aggs(label: str) -> list[Column]:
    actual = col(label)
    prediction = col("prediction")
    is_usable = has_finite_label_and_prediction(label)
    negative_count = count_if(is_usable & (least(actual, prediction) < 0))
    mape = 100 * mae_agg(try_divide(prediction_error(label), actual))
    rmsle = rmse_agg(when(is_usable, log1p(prediction) - log1p(actual)))
    return [
        negative_count.alias("negative_rows"),
        mape.alias("mean_absolute_percentage_error"),
        when(negative_count == 0, rmsle).alias("root_mean_squared_log_error"),
    ]


def _parse_metric_entries(metric_log_df: DataFrame) -> DataFrame:
    """Parse each entry's value as `number` and, if valid, add `turn`, a sort key for log order."""
    # Pack timestamp and ID into one decimal, which unlike a struct avoids sort-based aggregation.
    sort_key = expr(f"CAST(unix_micros(logged_at) AS DECIMAL(18)) * {2**64} + entry_id")
    parsed_df = metric_log_df.withColumn("number", parse_decimal(col("value")))
    return parsed_df.withColumn("turn", when(isnotnull("number"), sort_key))
