"""DuckDB SQL equivalents of the scoring jobs, and SQL fragments shared with other modules."""

from heftcast.plans.preparation_sql import BIRTHS, PREPARED_BIRTHS, md5_hash_int
from heftcast.plans.requests_sql import (
    VALID_FORMS,
    strict_object,
    first_string_for_keys,
)

USABLE_MODELS = """(
    SELECT model_id, list(w ORDER BY unit_id) AS units
    FROM model_weights w
    GROUP BY model_id
    HAVING bool_and(isfinite(out_weight) AND isfinite(bias) AND isfinite(w_male)
        AND isfinite(w_age) AND isfinite(w_plurality) AND isfinite(w_weeks)
        AND isfinite(w_cigarette) AND isfinite(w_alcohol))
)"""

# Computes a prediction from a model's `units` and the six raw feature columns.
PREDICTION = """list_sum(list_transform(units, lambda u: u.out_weight * greatest(
    if(u.rectified, 0, '-infinity'::DOUBLE),
    u.bias + u.w_male * if(is_male::INT = 1, 1, 0) + u.w_age * mother_age
        + u.w_plurality * plurality + u.w_weeks * gestation_weeks
        + u.w_cigarette * if(cigarette_use::INT = 1, 1, 0)
        + u.w_alcohol * if(alcohol_use::INT = 1, 1, 0))))"""

BAND = """CASE WHEN prediction < 5.5 THEN 'Low' WHEN prediction > 8.5 THEN 'High'
    WHEN prediction IS NOT NULL THEN 'Normal' END"""

RANGE_POSITION = """CASE WHEN prediction IS NOT NULL
    THEN least(greatest((prediction - 5.5) / 3, 0), 1) END"""

RESULT_COLUMNS = f"""prediction AS weight_lb, prediction * 0.453592 AS weight_kg,
    prediction * 16 AS weight_oz, {BAND} AS band, {RANGE_POSITION} AS range_position,
    if(cigarette_use = 1, 1, 0) + if(alcohol_use = 1, 1, 0) + if(gestation_weeks < 37, 1, 0)
        + if(plurality > 1, 1, 0) AS risk_count"""

LATEST_MODEL_ID = (
    "(SELECT model_id FROM model_versions ORDER BY created_at DESC, model_id LIMIT 1)"
)

LATEST_ENDPOINTS = """(
    SELECT display_name AS endpoint_name, endpoint_id, created_at
    FROM endpoints
    QUALIFY row_number() OVER (
        PARTITION BY display_name ORDER BY created_at DESC NULLS LAST, endpoint_id) = 1
)"""

RANKED_DEPLOYMENTS = """(
    SELECT *, string_split(model_path, '/')[-1] AS model_id,
        row_number() OVER newest_first AS recency,
        first_value(deployed_at) OVER newest_first AS in_force_since,
        least(greatest(coalesce(first_value(traffic_percentage) OVER newest_first, 100), 0), 100)
            AS asked,
        count(*) OVER (PARTITION BY endpoint_id) - 1 AS rest,
        CASE WHEN rest = 0 THEN 100 WHEN recency = 1 THEN asked ELSE (100 - asked) / rest END
            AS traffic_percent
    FROM deployments
    WINDOW newest_first AS (
        PARTITION BY endpoint_id ORDER BY deployed_at DESC NULLS LAST, deployed_model_id)
)"""


def with_prediction(relation: str) -> str:
    """Build a subquery that adds `prediction` to a relation with the features and a `model_id`."""
    return f"""(SELECT * EXCLUDE (units), {PREDICTION} AS prediction
        FROM {relation} LEFT JOIN {USABLE_MODELS} USING (model_id))"""


def with_latest_model_prediction(relation: str) -> str:
    """Build a subquery that adds the latest model's `model_id` and `prediction`."""
    return with_prediction(f"(SELECT *, {LATEST_MODEL_ID} AS model_id FROM {relation})")


def with_routing(
    requests: str, traffic_splits: str = RANKED_DEPLOYMENTS, target_rank: int = 1
) -> str:
    """Build a subquery that assigns an endpoint and a deployment to each distinct request.

    Args:
        target_rank: The `recency` rank of the deployment that is assigned the lowest hash buckets.
    """
    return f"""(
    SELECT r.*, e.endpoint_id, d.deployed_model_id, d.model_id
    FROM (SELECT DISTINCT * FROM {requests}) r
    LEFT JOIN {LATEST_ENDPOINTS} e USING (endpoint_name)
    LEFT JOIN (
        SELECT *, round(10000 * sum(traffic_percent) OVER (
            PARTITION BY endpoint_id ORDER BY recency <> {target_rank}, deployed_model_id
        )) AS tickets_so_far
        FROM {traffic_splits} WHERE traffic_percent > 0
    ) d ON d.endpoint_id = e.endpoint_id
        AND {md5_hash_int("'route:' || request_id")} % 1000000 < tickets_so_far
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tickets_so_far) = 1
)"""


SCORED_BIRTHS = f"""
SELECT row_id, model_id, weight_pounds, prediction FROM {with_latest_model_prediction(BIRTHS)}
"""

SCORED_FORMS = f"""
WITH live AS (
    SELECT endpoint_id, model_id
    FROM endpoints LEFT JOIN (FROM {RANKED_DEPLOYMENTS} WHERE recency = 1) USING (endpoint_id)
    WHERE lower(display_name) LIKE '%weight%' OR lower(display_name) LIKE '%natality%'
    ORDER BY created_at DESC NULLS LAST, endpoint_id
    LIMIT 1
), requests AS (
    SELECT *, (SELECT endpoint_id FROM live) AS endpoint_id, (SELECT model_id FROM live) AS model_id
    FROM {VALID_FORMS}
)
SELECT request_id, endpoint_id, model_id, {RESULT_COLUMNS} FROM {with_prediction('requests')}
"""

SCORED_HOLDOUT = f"""
SELECT row_id, p.is_male, p.mother_age::VARCHAR AS mother_age, plurality_category,
    p.gestation_weeks::VARCHAR AS gestation_weeks, cigarette_use_str, alcohol_use_str, prediction
FROM ({PREPARED_BIRTHS}) p JOIN {with_latest_model_prediction(BIRTHS)} USING (row_id)
WHERE p.data_split = 'TEST'
"""

PROBE_REPORT = rf"""
WITH texts AS (
    SELECT instance, count(DISTINCT call_id) AS calls, {strict_object('instance')} AS doc
    FROM predict_calls WHERE instance IS NOT NULL GROUP BY instance
), sent AS (
    SELECT *, {first_string_for_keys('is_male')} AS male, {first_string_for_keys('mother_age')} AS age,
        {first_string_for_keys('plurality', 'plurality_category')} AS children,
        {first_string_for_keys('gestation_weeks')} AS term,
        {first_string_for_keys('cigarette_use', 'cigarette_use_str')} AS smokes,
        {first_string_for_keys('alcohol_use', 'alcohol_use_str')} AS drinks
    FROM texts
), numbers AS (
    SELECT *, CASE male WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS is_male,
        TRY_CAST(regexp_extract(age, '^(\d{{1,3}})(\.0)?$', 1) AS INT) AS mother_age,
        list_position(['Single(1)', 'Twins(2)', 'Triplets(3)', 'Quadruplets(4)', 'Quintuplets(5)'],
            children) AS plurality,
        TRY_CAST(regexp_extract(term, '^(\d{{1,3}})(\.0)?$', 1) AS INT) AS gestation_weeks,
        CASE smokes WHEN 'true' THEN 1 WHEN 'false' THEN 0 WHEN 'Unknown' THEN 0 END
            AS cigarette_use,
        CASE drinks WHEN 'true' THEN 1 WHEN 'false' THEN 0 WHEN 'Unknown' THEN 0 END AS alcohol_use
    FROM sent
)
SELECT instance, calls,
    CASE WHEN doc IS NULL THEN 'malformed'
        WHEN (male || age || children || term || smokes || drinks) IS NULL THEN 'wrong_schema'
        WHEN is_male + mother_age + plurality + gestation_weeks + cigarette_use + alcohol_use
            IS NULL THEN 'bad_value'
        WHEN prediction IS NULL THEN 'no_model' ELSE 'ok' END AS status,
    if(status = 'ok', prediction, NULL) AS prediction
FROM {with_latest_model_prediction('numbers')}
"""

ATTACHED_DEPLOYMENTS = f"""
SELECT request_id, endpoint_name, endpoint_id, deployed_model_id, model_id
FROM form_requests
LEFT JOIN {LATEST_ENDPOINTS} USING (endpoint_name)
LEFT JOIN (FROM {RANKED_DEPLOYMENTS} WHERE recency = 1) USING (endpoint_id)
"""

ROUTED_REQUESTS = f"""
SELECT request_id, endpoint_id, deployed_model_id FROM {with_routing('form_requests')}
"""

SCORED_ROUTED_REQUESTS = f"""
SELECT request_id, endpoint_id, deployed_model_id, model_id, prediction, {BAND} AS band
FROM {with_prediction(with_routing(VALID_FORMS))}
"""

ROLLOUT_CHANGES = f"""
WITH both_models AS (
    FROM (SELECT DISTINCT * FROM {VALID_FORMS})
    JOIN {LATEST_ENDPOINTS} USING (endpoint_name)
    JOIN {RANKED_DEPLOYMENTS} USING (endpoint_id)
    WHERE recency <= 2
), answers AS (
    SELECT *, {BAND} AS band FROM {with_prediction('both_models')}
)
SELECT a.endpoint_id, a.model_id AS new_model_id, b.model_id AS old_model_id, count(*) AS requests,
    avg(a.prediction - b.prediction) AS mean_change,
    max(abs(a.prediction - b.prediction)) AS max_abs_change,
    sum((a.band <> b.band)::INT)::BIGINT AS band_changes
FROM answers a JOIN answers b USING (request_id)
WHERE a.recency = 1 AND b.recency = 2
GROUP BY ALL
"""
