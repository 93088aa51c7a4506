"""DuckDB SQL equivalents of the release jobs."""

from heftcast.plans.evaluation_sql import RUN_DECISIONS
from heftcast.plans.scoring_sql import (
    LATEST_ENDPOINTS,
    RANKED_DEPLOYMENTS,
    with_routing,
)


def unregistered_runs_with_version(runs_table: str) -> str:
    """Return a subquery that selects unregistered runs and assigns each a `version`."""
    return f"""(
    SELECT *, if(
        model_name NOT IN (SELECT name FROM model_versions)
            AND row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) = 1,
        '1', strftime(make_timestamp(epoch_us(started_at)), '%Y%m%d%H%M%S')) AS version
    FROM {runs_table} ANTI JOIN model_versions USING (run_id)
)"""


def rollback_stage(stage: int, percent: int | None) -> str:
    """Return a query for the traffic splits and request counts of one rollback stage.

    Each endpoint's previous deployment gets `percent` of the traffic. None keeps the initial split.
    """
    percent_expr = f"""CASE WHEN rest = 0 THEN 100 WHEN recency = 2 THEN {percent}
        ELSE (100 - {percent}) / rest END"""
    shifted_splits = f"(SELECT * REPLACE ({percent_expr} AS traffic_percent) FROM {RANKED_DEPLOYMENTS})"
    splits, target_rank = (
        (RANKED_DEPLOYMENTS, 1) if percent is None else (shifted_splits, 2)
    )
    return f"""
    SELECT {stage} AS stage, deployed_model_id, s.endpoint_id, recency = 2 AS is_rollback_target,
        traffic_percent, count(request_id) AS requests
    FROM {splits} s LEFT JOIN {with_routing('form_requests', splits, target_rank)} USING (deployed_model_id)
    GROUP BY ALL"""


ROLLBACK_STAGES = " UNION ALL ".join(map(rollback_stage, range(3), (None, 70, 100)))

REGISTERED_VERSIONS = f"""
SELECT name, version, run_id, coalesce(list_aggregate(aliases, 'string_agg', ','), '') AS aliases,
    created_at, false AS added
FROM model_versions
UNION ALL
SELECT model_name, version, run_id,
    trim(regexp_replace(coalesce(version_aliases, 'v1'), ' *, *', ',', 'g'), ' '), started_at, true
FROM {unregistered_runs_with_version('training_runs')}
"""

TRAFFIC_SPLITS = f"""
SELECT deployed_model_id, endpoint_id, model_id, recency = 1 AS is_target, traffic_percent
FROM {RANKED_DEPLOYMENTS}
"""

LIVE_RELEASES = f"""
WITH passed AS (
    FROM training_runs JOIN ({RUN_DECISIONS}) USING (run_id) WHERE deploy
), live AS (
    SELECT *, count(*) OVER (PARTITION BY endpoint_name) AS releases
    FROM {unregistered_runs_with_version('passed')}
    QUALIFY row_number() OVER (PARTITION BY endpoint_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT endpoint_name, e.endpoint_id AS existing_endpoint_id, releases, run_id AS live_run_id,
    model_name AS live_name, best_model AS live_model, version AS live_version,
    (SELECT count(*) FROM deployments d WHERE d.endpoint_id = e.endpoint_id) + releases - 1
        AS idle_deployments
FROM live LEFT JOIN {LATEST_ENDPOINTS} e USING (endpoint_name)
"""

OBSERVED_TRAFFIC = f"""
SELECT *, 100 * calls / nullif(sum(calls) OVER (PARTITION BY endpoint_id), 0) AS observed_percent
FROM (
    SELECT deployed_model_id, endpoint_id, traffic_percent AS planned_percent,
        count(DISTINCT call_id) FILTER (in_force_since IS NULL OR ts >= in_force_since) AS calls
    FROM {RANKED_DEPLOYMENTS} LEFT JOIN predict_calls USING (deployed_model_id)
    GROUP BY ALL
)
"""

VERSION_USAGE = f"""
SELECT model_id, name, version,
    lag(version) OVER (PARTITION BY name ORDER BY created_at, model_id) AS previous_version,
    count(DISTINCT deployed_model_id) AS deployment_count,
    count(DISTINCT endpoint_id) AS endpoint_count, count(DISTINCT call_id) AS calls,
    min(ts) AS first_call, max(ts) AS last_call
FROM model_versions
LEFT JOIN {RANKED_DEPLOYMENTS} USING (model_id)
LEFT JOIN predict_calls USING (deployed_model_id)
GROUP BY model_id, name, version, created_at
"""

SERVING_ENDPOINTS = f"""
SELECT endpoint_id, display_name, created_at, count(DISTINCT deployed_model_id) AS deployment_count,
    count(DISTINCT call_id) AS calls, min(ts) AS first_call, max(ts) AS last_call,
    max(model_id) FILTER (recency = 1) AS model_id
FROM endpoints
LEFT JOIN {RANKED_DEPLOYMENTS} USING (endpoint_id)
LEFT JOIN predict_calls USING (deployed_model_id)
WHERE lower(display_name) LIKE '%weight%' OR lower(display_name) LIKE '%natality%'
GROUP BY endpoint_id, display_name, created_at
"""
