"""Aggregate logged calls into usage statistics per endpoint, deployment and model version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    try_divide,
    zeroifnull,
)

from heftcast.operators.joins import lookup_join
from heftcast.operators.routing import (
    FULL_TRAFFIC_PERCENT,
    extract_model_id,
    traffic_splits,
)


def compute_observed_traffic(deployments: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each deployment's planned and observed traffic share since its split took effect."""
    planned_splits = traffic_splits(deployments)
    effective_from = col("in_force_since")
    recent_calls = lookup_join(
        calls.select("call_id", "deployed_model_id", "ts"),
        planned_splits.select("deployed_model_id", "in_force_since"),
        ["deployed_model_id"],
        "left_semi",
        where=effective_from.isNull() | (col("ts") >= effective_from),
    )
    per_deployment = recent_calls.groupBy("deployed_model_id").agg(
        count_distinct("call_id").alias("calls")
    )
    call_count = zeroifnull("calls")
    endpoint_total = F.sum(call_count).over(Window.partitionBy("endpoint_id"))
    return planned_splits.join(per_deployment, "deployed_model_id", "left").select(
        "deployed_model_id",
        "endpoint_id",
        col("traffic_percent").alias("planned_percent"),
        call_count.alias("calls"),
        try_divide(FULL_TRAFFIC_PERCENT * call_count, endpoint_total).alias(
            "observed_percent"
        ),
    )


def summarize_version_usage(
    versions: DataFrame, deployments: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each registered version with its previous version and deployment and call statistics."""
    per_model = (
        _join_call_stats(deployments, calls)
        .groupBy(extract_model_id())
        .agg(
            count("*").alias("deployment_count"),
            count_distinct("endpoint_id").alias("endpoint_count"),
            *_call_total_aggs(),
        )
    )
    name_window = Window.partitionBy("name").orderBy("created_at", "model_id")
    lineage = versions.select(
        "model_id",
        "name",
        "version",
        lag("version").over(name_window).alias("previous_version"),
    )
    return lineage.join(per_model, "model_id", "left").fillna(
        0, ["deployment_count", "endpoint_count", "calls"]
    )


def summarize_endpoint_usage(
    endpoints: DataFrame, deployments: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return each endpoint with its deployment count and call statistics."""
    per_endpoint = (
        _join_call_stats(deployments, calls)
        .groupBy("endpoint_id")
        .agg(count("*").alias("deployment_count"), *_call_total_aggs())
    )
    usage = endpoints.join(per_endpoint, "endpoint_id", "left")
    return usage.fillna(0, ["deployment_count", "calls"])


def _join_call_stats(deployments: DataFrame, calls: DataFrame) -> DataFrame:
    per_deployment = calls.groupBy("deployed_model_id").agg(
        count_distinct("call_id").alias("calls"),
        F.min("ts").alias("first_call"),
        F.max("ts").alias("last_call"),
    )
    return deployments.join(per_deployment, "deployed_model_id", "left")


def _call_total_aggs() -> list[Column]:
    return [
        F.sum("calls").alias("calls"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    ]
