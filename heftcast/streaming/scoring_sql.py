"""DuckDB reference SQL for the streaming scoring jobs' output once all input is processed."""

from heftcast.plans.explanation_sql import CONTRIBUTIONS_WITH_CALLS
from heftcast.plans.preparation_sql import md5_hash_int
from heftcast.plans.requests_sql import VALID_FORMS
from heftcast.plans.scoring_sql import (
    LATEST_ENDPOINTS,
    RANKED_DEPLOYMENTS,
    RESULT_COLUMNS,
    with_prediction,
    with_latest_model_prediction,
)

SCORED_FORMS = f"""
SELECT request_id, ts, model_id, {RESULT_COLUMNS} FROM {with_latest_model_prediction(VALID_FORMS)}
"""

SCORED_AS_OF_REQUEST_TIME = f"""
WITH placed AS (
    SELECT r.*, e.endpoint_id, d.deployed_model_id, d.model_id
    FROM {VALID_FORMS} r
    LEFT JOIN {LATEST_ENDPOINTS} e USING (endpoint_name)
    LEFT JOIN {RANKED_DEPLOYMENTS} d
        ON d.endpoint_id = e.endpoint_id AND coalesce(d.deployed_at <= r.ts, true)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recency) = 1
)
SELECT request_id, endpoint_id, deployed_model_id, model_id, prediction FROM {with_prediction('placed')}
"""

SCORED_BY_TRAFFIC_SPLIT = f"""
WITH placed AS (
    SELECT r.*, e.endpoint_id, {md5_hash_int("'route:' || request_id")} % 1000000 AS ticket
    FROM {VALID_FORMS} r
    LEFT JOIN endpoints e ON display_name = endpoint_name AND coalesce(created_at <= ts, true)
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY created_at DESC NULLS LAST, endpoint_id) = 1
), seen AS (
    SELECT p.*, d.deployed_model_id, d.model_id,
        first_value(deployed_model_id) OVER newest_first AS release_id,
        10000 * least(greatest(coalesce(first_value(traffic_percentage) OVER newest_first, 100), 0),
            100) AS own,
        count(*) OVER (PARTITION BY request_id) - 1 AS older,
        older + 1 - row_number() OVER newest_first AS age
    FROM placed p
    LEFT JOIN {RANKED_DEPLOYMENTS} d
        ON d.endpoint_id = p.endpoint_id AND coalesce(deployed_at <= ts, true)
    WINDOW newest_first AS (PARTITION BY request_id ORDER BY recency)
), chosen AS (
    FROM seen WHERE age = if(
        older = 0 OR ticket < own, older, floor((ticket - own) / (1000000 - own) * older))
)
SELECT request_id, endpoint_id, release_id, deployed_model_id, model_id, prediction
FROM {with_prediction('chosen')}
"""

ATTRIBUTION_VALUES = f"""
SELECT call_id, feature, call_ts, value, contribution
FROM {CONTRIBUTIONS_WITH_CALLS} WHERE call_ts IS NOT NULL
"""
