"""Jobs that report feature attributions, read from logged explanations or computed from a model.

`registry` has the same meaning as in `heftcast.plans.scoring`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from heftcast.features import FEATURES, LEGACY, TRAIN
from heftcast.functions.categories import numeric_features, decode_features
from heftcast.models.served import ServedModel, has_all_numeric_features
from heftcast.operators import attributions, births, forms, instances, shapley
from heftcast.operators.joins import compute_on_distinct
from heftcast.operators.quantiles import compute_lower_medians
from heftcast.plans.preparation import read_valid_births
from heftcast.plans.requests import quarantine_invalid_forms
from heftcast.plans.scoring import load_latest_model
from heftcast.session import materialize
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace

# Default Shapley baseline for requests: a female singleton born at 39 weeks to a 28-year-old
# mother with no cigarette or alcohol use.
FORM_BASELINE = dict(zip(FEATURES, (0, 28, 1, 39, 0, 0), strict=True))


def attribution_report(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    section: str | None = None,
) -> DataFrame:
    """Build reports from logged explanations: baseline, ranked features with values, prediction.

    Writes `explanation.call_reports`, with eight rows per call, and quarantines explanations with
    a missing or non-finite baseline or contribution.

    Args:
        section: Return only the `feature` or only the `summary` rows. Both are always written.
    """
    workspace = Workspace.open(spark, output)
    complete_df, incomplete_df = attributions.split_by_completeness(
        materialize(_read_logged_attributions(spark, data_dir))
    )
    workspace.replace_table("quarantine.explanations", incomplete_df)

    # Replace the logged output with baseline plus contributions, so the last row is their total.
    complete_df = complete_df.withColumn("prediction", attributions.attributed_total())
    calls_df = scan_table(spark, data_dir, "predict_calls")
    joined_df = attributions.with_inputs(
        attributions.join_call_column(complete_df, calls_df, "instance", "left")
    )
    report_df = workspace.replace_table(
        "explanation.call_reports",
        attributions.tag_contributions(
            attributions.attribution_report(joined_df, "call_id")
        ),
        partition_by=["section"],
    )
    return (
        report_df
        if section is None
        else attributions.filter_report_section(report_df, section)
    )


def rank_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each explained call's features by signed contribution, ascending and descending.

    Both rankings break ties by feature order. Non-finite contributions are not ranked.
    """
    return attributions.rank_attributions(
        _read_logged_attributions(spark, data_dir), "call_id"
    )


def attribution_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each explained call's running total, from the baseline to the prediction.

    Returns eight rows per complete explanation, each with its waterfall bar's start and end values.
    """
    complete_df, _ = attributions.split_by_completeness(
        _read_logged_attributions(spark, data_dir)
    )
    return attributions.attribution_waterfall(complete_df, "call_id")


def attribution_additivity_check(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = attributions.ADDITIVITY_TOLERANCE,
) -> DataFrame:
    """Check that each logged explanation's baseline and contributions sum to the model output.

    Returns one row per explained call, with the `gap` and a `status`.
    """
    return attributions.check_additivity(
        _read_logged_attributions(spark, data_dir), "call_id", tolerance
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features for each deployed model by mean absolute logged contribution.

    Returns one row per deployment and feature. Explanations with no matching call are grouped
    under a null `deployed_model_id`.
    """
    calls_df = scan_table(spark, data_dir, "predict_calls")
    joined_df = attributions.join_call_column(
        _read_logged_attributions(spark, data_dir),
        calls_df,
        "deployed_model_id",
        "left",
    )
    return attributions.feature_importance(joined_df, "deployed_model_id")


def attribution_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contributions by feature and input value across all explained calls.

    Values are grouped by their raw text, so `39` and `39.0` produce separate rows.
    """
    calls_df = scan_table(spark, data_dir, "predict_calls")
    joined_df = attributions.join_call_column(
        _read_logged_attributions(spark, data_dir), calls_df, "instance", "inner"
    )
    return attributions.contribution_by_value(attributions.with_inputs(joined_df))


def explain_form_requests(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    baseline: Mapping[str, int] = FORM_BASELINE,
    registry: str | None = None,
) -> DataFrame:
    """Explain each form request's prediction with exact Shapley values against the baseline.

    Writes `explanation.form_reports`, with eight rows per distinct request. Requests are validated
    against the legacy form's wider ranges, and those that fail are quarantined.
    """
    workspace = Workspace.open(spark, output)
    model = load_latest_model(spark, data_dir, registry)
    requests_df = scan_table(spark, data_dir, "form_requests")
    valid_df = quarantine_invalid_forms(
        workspace, requests_df, "explained_forms", LEGACY
    )
    report_df = _build_shapley_report(valid_df, "request_id", model, baseline)
    return workspace.replace_table("explanation.form_reports", report_df)


def explain_call_instances(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    baseline: Mapping[str, int] = FORM_BASELINE,
    registry: str | None = None,
) -> DataFrame:
    """Explain each call's JSON instance with the latest model, regardless of logged explanations.

    Writes `explanation.instance_reports`, with eight rows per call. Calls whose sex, mother's age,
    plurality or gestation weeks cannot be parsed are quarantined.
    """
    workspace = Workspace.open(spark, output)
    calls_df = scan_table(spark, data_dir, "predict_calls")
    normalized_df = materialize(instances.normalize_instances(calls_df))
    is_valid = isnotnull("is_male") & has_all_numeric_features()
    workspace.replace_table("quarantine.instances", normalized_df.filter(~is_valid))

    features_df = normalized_df.filter(is_valid).withColumns(decode_features())
    report_df = _build_shapley_report(
        features_df, "call_id", load_latest_model(spark, data_dir, registry), baseline
    )
    return workspace.replace_table("explanation.instance_reports", report_df)


def sampled_shapley(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: int = 10,
    seed: int = 0,
    baseline: Mapping[str, int] = FORM_BASELINE,
    registry: str | None = None,
) -> DataFrame:
    """Estimate Shapley values for each valid form request by sampling feature permutations.

    Returns one row per distinct request and feature. The baseline output and the estimates sum
    exactly to the prediction.
    """
    model = load_latest_model(spark, data_dir, registry)
    valid_df, _ = forms.split_by_validity(scan_table(spark, data_dir, "form_requests"))
    requests_df = (
        valid_df.select("request_id", *FEATURES).filter(lit(model.usable)).distinct()
    )
    shapley_df = shapley.sampled_shapley(
        requests_df, model.transform, baseline, key="request_id", paths=paths, seed=seed
    )
    output_columns = ["baseline_output", "prediction"]
    return attributions.explode_attributions(
        shapley_df, ["request_id", *output_columns]
    ).select("request_id", "feature", *output_columns, "contribution")


def explain_births(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Compute the latest model's global feature importance over all valid births.

    The baseline is each feature's median in the TRAIN split. Returns one row per feature, with the
    mean and mean absolute value of its exact Shapley values.
    """
    model = load_latest_model(spark, data_dir, registry)
    feature_counts_df = materialize(
        read_valid_births(spark, data_dir)
        .withColumns(numeric_features())
        .groupBy(*FEATURES)
        .agg(
            count("*").alias("births"),
            count_if(births.data_split() == TRAIN).alias("train_births"),
        )
    )
    baseline = compute_lower_medians(
        feature_counts_df.filter(col("train_births") > 0), FEATURES, "train_births"
    )
    if not (baseline and model.usable):
        feature_counts_df = feature_counts_df.limit(0)
        baseline = FORM_BASELINE

    shapley_df = shapley.exact_shapley(
        feature_counts_df.drop("train_births"), model.transform, baseline
    )
    return attributions.mean_contributions(shapley_df, "births").select(
        "feature",
        attributions.baseline_value(baseline),
        "mean_contribution",
        "mean_abs_contribution",
    )


def _build_shapley_report(
    df: DataFrame, key_column: str, model: ServedModel, baseline: Mapping[str, int]
) -> DataFrame:
    """Build an exact Shapley report per distinct key, or no rows if the model is unusable."""

    def explain(features_df: DataFrame) -> DataFrame:
        return attributions.format_for_display(
            shapley.exact_shapley(features_df, model.transform, baseline)
        )

    distinct_df = df.select(key_column, *FEATURES).filter(lit(model.usable)).distinct()
    return attributions.attribution_report(
        compute_on_distinct(distinct_df, FEATURES, explain), key_column
    )


def _read_logged_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    explanations_df = scan_table(spark, data_dir, "explanations")
    return attributions.deduplicate_explanations(
        attributions.normalize_logged_explanations(explanations_df)
    )
