"""Route requests to models using endpoints, their deployments and their traffic splits.

*Latest* always means the greatest timestamp, with nulls last and ties broken by the smallest id.
Routing rules are computed on the small serving tables. Requests then need only a single lookup
join, so the busiest endpoint does not become a hot key.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    bitwise_not,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    floor,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    struct,
    substring_index,
    try_divide,
    when,
)

from heftcast.functions.hashing import sampling_hash
from heftcast.functions.numbers import clamp
from heftcast.operators.joins import join_with_aggregate, lookup_join

# The app identifies its endpoints by these keywords in their names.
ENDPOINT_KEYWORDS = ("weight", "natality")

FULL_TRAFFIC_PERCENT = 100
_BUCKETS_PER_PERCENT = 10_000
_RANGE_COLUMNS = ("_from", "_until")


def extract_model_id() -> Column:
    """Extract a deployment's `model_id` from the last segment of its `model_path`."""
    return substring_index("model_path", "/", -1).alias("model_id")


def get_latest_endpoints(endpoints: DataFrame) -> DataFrame:
    """Return the latest endpoint's `endpoint_id` and `endpoint_created_at` per `endpoint_name`."""
    name_window = Window.partitionBy("display_name").orderBy(_latest_endpoint_order())
    return (
        endpoints.withColumn("recency", row_number().over(name_window))
        .filter(col("recency") == 1)
        .select(
            col("display_name").alias("endpoint_name"),
            "endpoint_id",
            col("created_at").alias("endpoint_created_at"),
        )
    )


def get_latest_deployments(deployments: DataFrame, count: int = 1) -> DataFrame:
    """Return each endpoint's latest `count` deployments, with `model_id` and 1-based `recency`."""
    latest_first = [desc_nulls_last("deployed_at"), asc("deployed_model_id")]
    endpoint_window = Window.partitionBy("endpoint_id").orderBy(latest_first)
    ranked = deployments.select(
        "*", extract_model_id(), row_number().over(endpoint_window).alias("recency")
    )
    return ranked.filter(col("recency") <= count)


def find_matching_endpoints(
    endpoints: DataFrame, deployments: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return endpoints whose name contains a keyword, latest first, with their latest `model_id`."""
    if isinstance(keywords, str) or not keywords:
        raise ValueError("keywords must be a list with at least one word")
    name = lower("display_name")
    has_keyword = reduce(
        operator.or_, (name.contains(keyword.lower()) for keyword in keywords)
    )
    live_models = get_latest_deployments(deployments).select("endpoint_id", "model_id")
    with_model = endpoints.filter(has_keyword).join(live_models, "endpoint_id", "left")
    return with_model.orderBy(_latest_endpoint_order())


def find_live_model(
    endpoints: DataFrame, deployments: DataFrame, keywords: Sequence[str]
) -> tuple[int | None, str | None]:
    """Return the ids of the latest endpoint whose name contains a keyword and of its latest model."""
    row = find_matching_endpoints(endpoints, deployments, keywords).first()
    return (row.endpoint_id, row.model_id) if row else (None, None)


def traffic_splits(
    deployments: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Compute each deployment's `traffic_percent` and its endpoint's latest deployment time.

    An endpoint's target deployment gets its requested share, and the others split the remainder
    evenly. An endpoint's only deployment gets all traffic, so that shares always sum to 100.

    Args:
        targets: `endpoint_id`, `target_id` and `asked` (the requested percent) for the endpoints
            to split. By default, every endpoint's target is its latest deployment.
    """
    # The bitwise complement makes the max struct break timestamp ties by the smallest id.
    latest = F.max(
        struct(
            "deployed_at",
            bitwise_not("deployed_model_id").alias("tie_breaker"),
            "deployed_model_id",
            _requested_traffic_percent(),
        )
    )
    per_endpoint = deployments.groupBy("endpoint_id").agg(
        latest["deployed_model_id"].alias("target_id"),
        latest["asked"].alias("asked"),
        latest["deployed_at"].alias("in_force_since"),
        (F.count("*") - 1).alias("others"),
    )
    if targets is not None:
        per_endpoint = per_endpoint.drop("target_id", "asked").join(
            targets, "endpoint_id"
        )
    is_target = col("deployed_model_id") == col("target_id")
    percent = (
        when(col("others") == 0, FULL_TRAFFIC_PERCENT)
        .when(is_target, col("asked"))
        .otherwise((FULL_TRAFFIC_PERCENT - col("asked")) / col("others"))
    )
    return join_with_aggregate(deployments, per_endpoint, "endpoint_id").select(
        "deployed_model_id",
        "endpoint_id",
        extract_model_id(),
        is_target.alias("is_target"),
        percent.alias("traffic_percent"),
        "in_force_since",
    )


def get_previous_deployments(deployments: DataFrame) -> DataFrame:
    """Return `endpoint_id` and `deployed_model_id` of each endpoint's second-latest deployment."""
    previous = get_latest_deployments(deployments, 2).filter(col("recency") == 2)
    return previous.select("endpoint_id", "deployed_model_id")


def attach_deployment(
    requests: DataFrame, endpoints: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Add the latest endpoint for each request's `endpoint_name`, and its latest deployment."""
    latest = get_latest_deployments(deployments).select(
        "endpoint_id", "deployed_model_id", "model_id"
    )
    return lookup_join(
        requests, _key_by_endpoint_name(endpoints, latest), ["endpoint_name"]
    )


def attach_deployment_as_of(
    requests: DataFrame, endpoints: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Like `attach_deployment`, but use the latest deployment as of the request's `ts`.

    A deployment with a null timestamp is treated as having always existed.
    """
    # Every endpoint starts with a placeholder row, which a null-timestamp deployment replaces.
    with_placeholders = deployments.unionByName(
        endpoints.select("endpoint_id"), allowMissingColumns=True
    )
    period_starts = with_placeholders.groupBy(
        "endpoint_id", col("deployed_at").alias("_from")
    ).agg(
        F.min("deployed_model_id").alias("deployed_model_id"),
        min_by(extract_model_id(), "deployed_model_id").alias("model_id"),
    )
    periods = period_starts.withColumn(
        "_until", lead("_from").over(Window.partitionBy("endpoint_id").orderBy("_from"))
    )
    return _range_join(requests, _key_by_endpoint_name(endpoints, periods), "ts")


def attach_rollout_models(
    requests: DataFrame, endpoints: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Keep requests to endpoints with two or more deployments and add the latest two model ids."""
    recency = col("recency")
    model_pairs = (
        get_latest_deployments(deployments, 2)
        .groupBy("endpoint_id")
        .agg(
            min_by("model_id", recency).alias("new_model_id"),
            max_by("model_id", recency).alias("old_model_id"),
            F.count("*").alias("found"),
        )
        .filter(col("found") == 2)
        .drop("found")
    )
    return lookup_join(
        requests,
        _key_by_endpoint_name(endpoints, model_pairs, "inner"),
        ["endpoint_name"],
        "inner",
    )


def route_traffic(
    requests: DataFrame, endpoints: DataFrame, splits: DataFrame
) -> DataFrame:
    """Add each request's endpoint and the deployment selected by that endpoint's traffic split.

    Each deployment gets a range of buckets proportional to its share. A request's bucket is a
    hash of its id, so routing is deterministic and independent of other requests.
    """
    endpoint_window = Window.partitionBy("endpoint_id").orderBy(
        desc("is_target"), "deployed_model_id"
    )
    cumulative_buckets = F.round(
        F.sum("traffic_percent").over(endpoint_window) * _BUCKETS_PER_PERCENT
    )
    ranges = (
        splits.filter(col("traffic_percent") > 0)
        .withColumn("_until", cumulative_buckets)
        .withColumn("_from", lag("_until").over(endpoint_window))
        .drop("is_target", "in_force_since")
    )
    routed = _range_join(
        _add_routing_bucket(requests),
        _key_by_endpoint_name(endpoints, ranges),
        "_ticket",
    )
    return routed.drop("_ticket")


def route_traffic_as_of(
    requests: DataFrame, endpoints: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Route each request using the endpoints and deployments that existed at its `ts`.

    Adds `endpoint_id`, `release_id` (the latest deployment at that time), `deployed_model_id` and
    `model_id`. Rows with a null timestamp are treated as having always existed. The deployments
    visible to a request are its endpoint's oldest n, so its bucket selects one by row number and
    historical splits never have to be materialized.
    """
    endpoint_periods = _add_validity_periods(
        endpoints, "display_name", "created_at", "endpoint_id"
    ).filter("ever_newest")
    endpoint_periods = endpoint_periods.select(
        col("display_name").alias("endpoint_name"), "endpoint_id", *_RANGE_COLUMNS
    )
    history = _add_validity_periods(
        deployments, "endpoint_id", "deployed_at", "deployed_model_id"
    )
    release_id = col("deployed_model_id").alias("release_id")
    releases = history.filter("ever_newest")
    releases = releases.select(
        "endpoint_id",
        release_id,
        "number",
        _requested_traffic_percent(),
        *_RANGE_COLUMNS,
    )
    with_release = _range_join(
        _range_join(requests, endpoint_periods, "ts"), releases, "ts", "endpoint_id"
    )

    older_count = col("number") - 1
    target_buckets = col("asked") * _BUCKETS_PER_PERCENT
    fraction = try_divide(
        col("_ticket") - target_buckets,
        FULL_TRAFFIC_PERCENT * _BUCKETS_PER_PERCENT - target_buckets,
    )
    older_number = when(
        (older_count > 0) & (fraction >= 0), floor(fraction * older_count) + 1
    )
    routed = _add_routing_bucket(with_release).withColumn(
        "number", coalesce(older_number, "number")
    )
    numbered = history.select(
        "endpoint_id", "number", "deployed_model_id", extract_model_id()
    )
    return lookup_join(routed, numbered, ["endpoint_id", "number"]).drop(
        "number", "asked", "_ticket"
    )


def _add_validity_periods(
    df: DataFrame, group_column: str, time_column: str, id_column: str
) -> DataFrame:
    """Add each row's `number` in its group, oldest first, and the period when it was the latest."""
    window = Window.partitionBy(group_column).orderBy(
        asc_nulls_first(time_column), desc(id_column)
    )
    valid_until = lead(time_column).over(window)
    is_last = lead(id_column).over(window).isNull()
    return df.withColumns(
        {
            "number": row_number().over(window).cast("long"),
            "_from": col(time_column),
            "_until": valid_until,
            "ever_newest": is_last | ~valid_until.eqNullSafe(col(time_column)),
        }
    )


def _requested_traffic_percent() -> Column:
    requested = coalesce("traffic_percentage", lit(FULL_TRAFFIC_PERCENT))
    return clamp(requested, 0, FULL_TRAFFIC_PERCENT).alias("asked")


def _add_routing_bucket(requests: DataFrame) -> DataFrame:
    bucket = sampling_hash("route", col("request_id")) % (
        FULL_TRAFFIC_PERCENT * _BUCKETS_PER_PERCENT
    )
    return requests.withColumn("_ticket", bucket)


def _key_by_endpoint_name(
    endpoints: DataFrame, per_endpoint: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each name's latest endpoint to per-endpoint rows, to key them by `endpoint_name`."""
    latest_endpoints = get_latest_endpoints(endpoints).drop("endpoint_created_at")
    return latest_endpoints.join(per_endpoint, "endpoint_id", how)


def _range_join(
    requests: DataFrame,
    ranges: DataFrame,
    point_column: str,
    join_key: str = "endpoint_name",
) -> DataFrame:
    """Join each request to its endpoint's range containing `point_column`. Null bounds are open-ended."""
    start, end = map(col, _RANGE_COLUMNS)
    in_range = (start.isNull() | (start <= col(point_column))) & (
        end.isNull() | (col(point_column) < end)
    )
    return lookup_join(requests, ranges, [join_key], where=in_range).drop(
        *_RANGE_COLUMNS
    )


def _latest_endpoint_order() -> list[Column]:
    return [desc_nulls_last("created_at"), asc("endpoint_id")]
