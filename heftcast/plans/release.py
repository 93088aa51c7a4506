"""Jobs that register models, deploy them to endpoints, and audit traffic and usage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, zeroifnull

from heftcast.models.registry import Registry
from heftcast.operators import releases, routing, usage
from heftcast.operators.joins import lookup_join
from heftcast.plans.evaluation import store_run_decisions
from heftcast.session import materialize, create_local_df
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace


def register_model_versions(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Register every training run's model as a version. The job is idempotent.

    No quality gate is applied. Returns all of `registry.model_versions`, where `added`
    distinguishes new versions from those imported from the source data.
    """
    registry = Registry(Workspace.open(spark, output), start_from=data_dir)
    registry.register(
        releases.add_registration_metadata(scan_table(spark, data_dir, "training_runs"))
    )
    aliases = concat_ws(",", "aliases").alias("aliases")
    return registry.versions().select(
        "name", "version", "run_id", aliases, "created_at", "added"
    )


def get_or_create_endpoints(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Resolve each run's endpoint name to the latest matching endpoint, creating one if missing.

    Each missing endpoint is created once and merged into `registry.endpoints`, so ids are stable
    across reruns. Returns one row per run; `is_new_endpoint` flags the earliest run for each
    endpoint that had to be created.
    """
    runs_df = scan_table(spark, data_dir, "training_runs")
    registry = Registry(Workspace.open(spark, output), start_from=data_dir)
    registry.ensure_endpoints(runs_df)

    endpoints_df = (
        releases.get_first_run_per_endpoint(runs_df)
        .select("endpoint_name", col("run_id").alias("first_run_id"))
        .join(routing.get_latest_endpoints(registry.endpoints()), "endpoint_name")
    )
    endpoints_df = _add_existing_endpoint_id(
        endpoints_df, scan_table(spark, data_dir, "endpoints")
    )
    is_new_endpoint = isnull("existing_endpoint_id") & (
        col("run_id") == col("first_run_id")
    )
    return lookup_join(
        runs_df.select("run_id", "endpoint_name"), endpoints_df, ["endpoint_name"]
    ).select(
        "run_id",
        "endpoint_name",
        "endpoint_id",
        "existing_endpoint_id",
        "endpoint_created_at",
        is_new_endpoint.alias("is_new_endpoint"),
    )


def update_traffic_splits(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Recompute each endpoint's traffic split.

    The latest deployment gets its requested percentage and the others split the remainder evenly.
    Overwrites `registry.traffic_splits`, with one row per deployment.
    """
    registry = Registry(Workspace.open(spark, output), start_from=data_dir)
    registry.update_traffic()
    return registry.traffic_splits().drop("in_force_since")


def shift_traffic(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    targets: Mapping[int, int] | None = None,
    percent: float = routing.FULL_TRAFFIC_PERCENT,
) -> DataFrame:
    """Route a percentage of endpoint traffic to the target deployments, e.g. for a rollback.

    The other deployments on these endpoints split the remainder evenly. An invalid target or
    percent is rejected without making any changes. Returns all of `registry.traffic_splits`.

    Args:
        targets: Mapping from each `endpoint_id` to update to its target `deployed_model_id`.
    """
    if not targets:
        raise ValueError("name at least one endpoint and its target")
    registry = Registry(Workspace.open(spark, output), start_from=data_dir)
    target_rows = [
        (int(endpoint_id), int(target)) for endpoint_id, target in targets.items()
    ]
    targets_df = create_local_df(
        spark, target_rows, "endpoint_id bigint, deployed_model_id bigint"
    )
    registry.shift_traffic(targets_df, percent)
    return registry.traffic_splits().drop("in_force_since")


def roll_back_traffic(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    percents: Sequence[float] = (70, routing.FULL_TRAFFIC_PERCENT),
) -> DataFrame:
    """Roll back every endpoint to its previous deployment in stages, and count routed requests.

    Stage 0 is the split requested by the deployments, and each value in `percents` adds a stage.
    Every stage is written to `registry.traffic_splits`, read back, and used to route all distinct
    requests. Returns one row per stage and deployment.
    """
    registry = Registry(Workspace.open(spark, output), start_from=data_dir)
    targets_df = routing.get_previous_deployments(registry.deployments())
    raw_requests_df = scan_table(spark, data_dir, "form_requests")
    requests_df = materialize(
        raw_requests_df.select("request_id", "endpoint_name").distinct()
    )

    def count_routed_requests(stage: int) -> DataFrame:
        splits_df = registry.traffic_splits()
        routed_df = routing.route_traffic(requests_df, registry.endpoints(), splits_df)
        counts_df = routed_df.groupBy("deployed_model_id").count()
        return splits_df.join(counts_df, "deployed_model_id", "left").withColumn(
            "stage", lit(stage)
        )

    registry.update_traffic()
    stage_dfs = [count_routed_requests(0)]
    for percent in percents:
        registry.shift_traffic(targets_df, percent)
        stage_dfs.append(count_routed_requests(len(stage_dfs)))
    target_flags_df = targets_df.select("deployed_model_id", lit(True).alias("marked"))
    return (
        reduce(DataFrame.union, stage_dfs)
        .join(target_flags_df, "deployed_model_id", "left")
        .select(
            "stage",
            "deployed_model_id",
            "endpoint_id",
            isnotnull("marked").alias("is_rollback_target"),
            "traffic_percent",
            zeroifnull("count").alias("requests"),
        )
    )


def release_selected_models(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Release each run's best model if it passes the quality gate, and report the live releases.

    Each passing run is registered as a version and deployed to its endpoint, which is created if
    missing. An endpoint's latest release gets all its traffic. The job is idempotent: rerunning or
    restarting it never releases a run twice.
    """
    workspace = Workspace.open(spark, output)
    registry = Registry(workspace, start_from=data_dir)
    passing_runs_df = store_run_decisions(workspace, data_dir).filter("deploy")
    registry.register(
        releases.add_registration_metadata(passing_runs_df).withColumns(
            {"framework": col("best_model"), "released_to": col("endpoint_name")}
        )
    )
    registry.deploy_releases()

    live_releases_df = releases.summarize_live_releases(
        registry.releases(), registry.traffic_splits()
    )
    return _add_existing_endpoint_id(
        live_releases_df, scan_table(spark, data_dir, "endpoints")
    ).select(
        "endpoint_name",
        "existing_endpoint_id",
        "releases",
        "live_run_id",
        "live_name",
        "live_model",
        "live_version",
        "idle_deployments",
    )


def traffic_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and observed traffic percentages to verify that updates took effect.

    Returns one row per deployment. Only calls since the endpoint's latest deployment are counted.
    """
    return usage.compute_observed_traffic(
        scan_table(spark, data_dir, "deployments"),
        scan_table(spark, data_dir, "predict_calls"),
    )


def model_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's previous version and its deployment, endpoint and call counts."""
    return usage.summarize_version_usage(
        scan_table(spark, data_dir, "model_versions"),
        scan_table(spark, data_dir, "deployments"),
        scan_table(spark, data_dir, "predict_calls"),
    )


def list_serving_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = routing.ENDPOINT_KEYWORDS,
) -> DataFrame:
    """List endpoints available to the app, newest first, with their live model and call count."""
    deployments_df = scan_table(spark, data_dir, "deployments")
    calls_df = scan_table(spark, data_dir, "predict_calls")
    usage_df = usage.summarize_endpoint_usage(
        scan_table(spark, data_dir, "endpoints"), deployments_df, calls_df
    )
    return routing.find_matching_endpoints(usage_df, deployments_df, keywords)


def _add_existing_endpoint_id(
    df: DataFrame, existing_endpoints_df: DataFrame
) -> DataFrame:
    """Add `existing_endpoint_id`: the `endpoint_id`, or null if the endpoint had to be created."""
    existing_ids_df = existing_endpoints_df.select(
        col("endpoint_id").alias("existing_endpoint_id")
    )
    return df.join(
        existing_ids_df, col("endpoint_id") == col("existing_endpoint_id"), "left"
    )
