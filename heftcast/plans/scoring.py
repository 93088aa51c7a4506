"""Jobs that route requests and score requests or births with the published models.

By default, models are loaded from the data location's `model_weights` table. For jobs that accept
`registry`, pass a training run's output directory to use that run's released models instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from heftcast.features import FEATURES, LABEL
from heftcast.functions.categories import decode_features
from heftcast.functions.weights import prediction_band
from heftcast.models.registry import Registry
from heftcast.models.served import ServedModel
from heftcast.models.stored import StoredModel, predict_each
from heftcast.operators import births, forms, instances, routing
from heftcast.operators.joins import lookup_join
from heftcast.plans.preparation import read_valid_births
from heftcast.plans.requests import quarantine_invalid_forms
from heftcast.session import materialize
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace


@dataclass(frozen=True)
class ServingContext:
    """The routing tables and prediction function needed to serve requests through endpoints.

    Attributes:
        predict_each: Adds a `prediction` column, scoring each row with the model identified in
            its `model_column`.
    """

    endpoints: DataFrame
    deployments: DataFrame
    splits: DataFrame
    predict_each: Callable[..., DataFrame]


def load_serving_context(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> ServingContext:
    """Load the serving context from the data location, or from a training run's registry."""
    if registry:
        model_registry = Registry(Workspace(spark, registry))
        predict = partial(_predict_with_saved_models, model_registry)
        return ServingContext(
            model_registry.endpoints(),
            model_registry.deployments(),
            model_registry.traffic_splits(),
            predict,
        )
    endpoints, deployments = read_serving_tables(spark, data_dir)

    def predict(rows: DataFrame, model_column: str = "model_id") -> DataFrame:
        return predict_each(
            rows, scan_table(spark, data_dir, "model_weights"), model_column
        )

    return ServingContext(
        endpoints, deployments, routing.traffic_splits(deployments), predict
    )


def load_latest_model(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> ServedModel:
    """Load the most recently registered model."""
    if registry:
        return Registry(Workspace(spark, registry)).load_model()
    return StoredModel.newest(
        scan_table(spark, data_dir, "model_versions"),
        scan_table(spark, data_dir, "model_weights"),
    )


def load_live_model(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str],
    registry: str | None = None,
) -> tuple[int | None, ServedModel]:
    """Return the ID and latest model of the latest endpoint whose name contains a keyword."""
    if registry:
        return Registry(Workspace(spark, registry)).load_live_model(keywords)
    endpoint_id, model_id = routing.find_live_model(
        *read_serving_tables(spark, data_dir), keywords
    )
    return endpoint_id, StoredModel.load(
        scan_table(spark, data_dir, "model_weights"), model_id
    )


def read_serving_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the `endpoints` and `deployments` tables."""
    return scan_table(spark, data_dir, "endpoints"), scan_table(
        spark, data_dir, "deployments"
    )


def predict_births(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Score every valid birth with the latest stored model.

    Writes `serving.scored_births`. Predictions are null if the model is unusable.
    """
    model = load_latest_model(spark, data_dir, registry)
    scored_df = model.transform(read_valid_births(spark, data_dir))
    return Workspace.open(spark, output).replace_table(
        "serving.scored_births",
        scored_df.select("row_id", model.id_column(), LABEL, "prediction"),
    )


def score_form_requests(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    requests: str = "form_requests",
    keywords: Sequence[str] = routing.ENDPOINT_KEYWORDS,
    registry: str | None = None,
) -> DataFrame:
    """Score valid forms as the app does: weight in each unit, band, range position and risk count.

    Writes `serving.scored_forms`, with one row per valid form, and quarantines invalid forms with
    their rejection reasons. Weights are null if there is no endpoint, deployment or usable model.

    Args:
        requests: Name of the table of submitted forms.
        keywords: Forms are scored with the latest model of the latest endpoint whose name contains
            one of these keywords.
    """
    workspace = Workspace.open(spark, output)
    endpoint_id, model = load_live_model(spark, data_dir, keywords, registry)
    requests_df = scan_table(spark, data_dir, "form_requests", stored_as=requests)
    scored_df = model.transform(
        quarantine_invalid_forms(workspace, requests_df, "scored_forms")
    ).select(
        "request_id",
        lit(endpoint_id).cast("long").alias("endpoint_id"),
        model.id_column(),
        *forms.result_columns(),
    )
    return workspace.replace_table("serving.scored_forms", scored_df)


def score_holdout_batch(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Export the TEST births as unlabelled JSON Lines, then score the exported files.

    This exercises the same serialization round trip as a client's batch request. Writes
    `serving.holdout_instances` and `serving.holdout_predictions`.
    """
    workspace = Workspace.open(spark, output)
    holdout_df = births.holdout_requests(
        births.build_training_table(read_valid_births(spark, data_dir))
    )
    exported_df = workspace.replace_table(
        "serving.holdout_instances", holdout_df, file_format="json"
    )
    decoded_df = exported_df.withColumn("instance", struct("*")).withColumns(
        decode_features()
    )
    model = load_latest_model(spark, data_dir, registry)
    scored_df = model.transform(decoded_df).select("instance.*", "prediction")
    return workspace.replace_table("serving.holdout_predictions", scored_df)


def validate_serving(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Replay every client instance against the latest model and report the reason for any failure.

    Writes `serving.probe_report`, with one row per distinct instance payload. Its `status` is
    `malformed`, `wrong_schema`, `bad_value`, `no_model` or `ok`.
    """
    instance_counts_df = instances.count_calls_per_instance(
        scan_table(spark, data_dir, "predict_calls")
    )
    model = load_latest_model(spark, data_dir, registry)
    report_df = model.transform(
        instances.validate_instances(instance_counts_df)
    ).select(
        "instance",
        "calls",
        coalesce("problem", lit("ok" if model.usable else "no_model")).alias("status"),
        when(isnull("problem"), col("prediction")).alias("prediction"),
    )
    return Workspace.open(spark, output).replace_table(
        "serving.probe_report", report_df
    )


def attach_deployments(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Resolve each request's endpoint name to the latest matching endpoint and its latest model.

    No request is dropped or duplicated. An unknown name yields nulls, as does a latest endpoint
    with no deployments: there is no fallback to an older endpoint.
    """
    requests_df = scan_table(spark, data_dir, "form_requests").select(
        "request_id", "endpoint_name"
    )
    serving = load_serving_context(spark, data_dir, registry)
    return routing.attach_deployment(
        requests_df, serving.endpoints, serving.deployments
    )


def route_requests(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Distribute each endpoint's requests across its deployments according to the traffic split.

    Returns one row per distinct request. Routing is deterministic across runs.
    """
    requests_df = scan_table(spark, data_dir, "form_requests").select(
        "request_id", "endpoint_name"
    )
    serving = load_serving_context(spark, data_dir, registry)
    routed_df = routing.route_traffic(requests_df, serving.endpoints, serving.splits)
    return routed_df.select("request_id", "endpoint_id", "deployed_model_id").distinct()


def score_routed_requests(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Score each valid request with the model it is routed to, as in a gradual rollout.

    Writes `serving.routed_forms`, with one row per distinct request, and quarantines invalid ones.
    The prediction is null if there is no endpoint, deployment or usable model.
    """
    workspace = Workspace.open(spark, output)
    valid_df = quarantine_invalid_forms(
        workspace, scan_table(spark, data_dir, "form_requests"), "routed_forms"
    )
    requests_df = valid_df.select("request_id", "endpoint_name", *FEATURES).distinct()
    serving = load_serving_context(spark, data_dir, registry)
    routed_df = routing.route_traffic(requests_df, serving.endpoints, serving.splits)
    scored_df = serving.predict_each(routed_df).select(
        "request_id",
        "endpoint_id",
        "deployed_model_id",
        "model_id",
        "prediction",
        prediction_band(col("prediction")).alias("band"),
    )
    return workspace.replace_table("serving.routed_forms", scored_df)


def compare_rollout_models(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Compare the predictions of each endpoint's latest and previous models.

    Both models score all valid requests to the endpoint, showing the impact of a traffic shift or
    rollback. Returns one row per endpoint that has requests and at least two deployments.
    """
    valid_df, _ = forms.split_by_validity(scan_table(spark, data_dir, "form_requests"))
    group_columns = ["endpoint_id", "new_model_id", "old_model_id"]
    # Identical features yield identical predictions, so score each combination once per endpoint.
    feature_counts_df = valid_df.groupBy("endpoint_name", *FEATURES).agg(
        count_distinct("request_id").alias("requests")
    )
    serving = load_serving_context(spark, data_dir, registry)
    scored_df = routing.attach_rollout_models(
        feature_counts_df, serving.endpoints, serving.deployments
    )
    for variant in ("new", "old"):
        scored_df = serving.predict_each(scored_df, f"{variant}_model_id")
        scored_df = scored_df.withColumnRenamed("prediction", variant)

    request_count = col("requests")
    delta = col("new") - col("old")
    band_changed = prediction_band(col("new")) != prediction_band(col("old"))
    return scored_df.groupBy(*group_columns).agg(
        F.sum(request_count).alias("requests"),
        (F.sum(delta * request_count) / F.sum(request_count)).alias("mean_change"),
        F.max(F.abs(delta)).alias("max_abs_change"),
        F.sum(band_changed.cast("long") * request_count).alias("band_changes"),
    )


def _predict_with_saved_models(
    registry: Registry, rows: DataFrame, model_column: str = "model_id"
) -> DataFrame:
    """Score each distinct model and feature combination once. Unsaved models yield null."""
    join_keys = [model_column, *FEATURES]
    inputs_df = materialize(rows.select(*join_keys).distinct())
    predictions_df = inputs_df.limit(0).withColumn(
        "prediction", lit(None).cast("double")
    )
    for model in registry.load_models(inputs_df, model_column):
        predictions_df = predictions_df.union(
            model.transform(inputs_df.filter(col(model_column) == model.model_id))
        )
    return lookup_join(rows, predictions_df, join_keys)
