"""DuckDB SQL equivalents of the explanation jobs."""

from heftcast.features import FEATURES
from heftcast.plans.preparation_sql import BIRTHS
from heftcast.plans.requests_sql import (
    NORMALIZED_INSTANCES,
    PARSED_CALLS,
    json_member,
    json_string_value,
)
from heftcast.plans.scoring_sql import with_latest_model_prediction

_FEATURE_NAMES = str(list(FEATURES))

# One row per logged explanation and feature. `place` is the feature's 1-based index in FEATURES.
_CONTRIBUTIONS = f"""(
    SELECT * REPLACE (if(isfinite(contribution), contribution, NULL) AS contribution)
    FROM (
        SELECT call_id,
            if(isfinite(baseline_output_value), baseline_output_value, NULL) AS baseline_output,
            if(isfinite(instance_output_value), instance_output_value, NULL) AS output,
            unnest(range(1, 7)) AS place, unnest({_FEATURE_NAMES}) AS feature,
            unnest([{', '.join(f'feature_attributions.{name}' for name in FEATURES)}])
                AS contribution
        FROM (SELECT DISTINCT * FROM explanations)
    )
)"""

CONTRIBUTIONS_WITH_CALLS = f"""(
    SELECT e.*, c.ts AS call_ts, deployed_model_id, {json_string_value(json_member('doc', 'feature'))} AS value
    FROM {_CONTRIBUTIONS} e LEFT JOIN (SELECT DISTINCT * FROM {PARSED_CALLS}) c USING (call_id)
)"""


def shapley_ctes(relation: str) -> str:
    """Return CTEs that compute exact Shapley values, the last of which is named `shapley`.

    `relation` must have the list columns `answers` (the feature values) and `baseline`.
    """
    coalition_columns = ", ".join(
        f"if((coalition >> {bit}) & 1 = 1, answers[{bit + 1}], baseline[{bit + 1}]) AS {name}"
        for bit, name in enumerate(FEATURES)
    )
    return f"""mixtures AS (
    SELECT *, {coalition_columns}
    FROM (SELECT *, unnest(range(64)) AS coalition
        FROM (SELECT DISTINCT answers, baseline FROM {relation}))
), scores AS (
    SELECT answers, baseline, coalition, prediction FROM {with_latest_model_prediction('mixtures')}
    WHERE prediction IS NOT NULL
), shapley AS (
    SELECT answers, place, {_FEATURE_NAMES}[place] AS feature, any_value(a.baseline[place]) AS absent,
        max(a.prediction) FILTER (a.coalition = 0) AS baseline_output,
        max(b.prediction) FILTER (b.coalition = 63) AS output,
        sum((b.prediction - a.prediction) * factorial(bit_count(a.coalition))
            * factorial(5 - bit_count(a.coalition)) / 720) AS contribution
    FROM (SELECT *, unnest(range(1, 7)) AS place FROM scores) a JOIN scores b USING (answers)
    WHERE b.coalition = (a.coalition | (1 << (place - 1))) AND b.coalition <> a.coalition
    GROUP BY answers, place
)"""


def shapley_reports(key_column: str, instances_query: str) -> str:
    """Return a query that produces the eight Shapley report rows for each distinct key.

    `instances_query` must select `key_column` and the feature values as the list column `answers`.
    """
    return f"""
WITH requests AS (
    SELECT DISTINCT *, [0, 28, 1, 39, 0, 0] AS baseline FROM ({instances_query})
), {shapley_ctes('requests')}, lines AS (
    SELECT answers, row_number() OVER (PARTITION BY answers
            ORDER BY round(contribution, 9) DESC, place)::INT AS position,
        feature, coalesce(answers[place]::VARCHAR, 'Unknown') AS value, contribution
    FROM shapley
    UNION ALL
    SELECT answers, 0, 'Baseline_Score', '--', baseline_output FROM shapley WHERE place = 1
    UNION ALL
    SELECT answers, 7, 'Final_Prediction', '--', output FROM shapley WHERE place = 1
)
SELECT {key_column}, position, feature, value, round(contribution, 9) AS contribution
FROM requests JOIN lines USING (answers)
"""


CALL_REPORTS = f"""
WITH complete AS (
    FROM {CONTRIBUTIONS_WITH_CALLS}
    QUALIFY count(contribution + baseline_output) OVER (PARTITION BY call_id) = 6
), lines AS (
    SELECT call_id,
        row_number() OVER (PARTITION BY call_id ORDER BY contribution DESC, place)::INT AS position,
        feature, value, contribution
    FROM complete
    UNION ALL
    SELECT DISTINCT call_id, 0, 'Baseline_Score', '--', baseline_output FROM complete
    UNION ALL
    SELECT call_id, 7, 'Final_Prediction', '--', baseline_output + sum(contribution)
    FROM complete GROUP BY call_id, baseline_output
)
SELECT *, if(contribution < 0, 'Negative Contribution', 'Positive Contribution') AS direction,
    if(position IN (0, 7), 'summary', 'feature') AS section
FROM lines
"""

ATTRIBUTION_RANKS = f"""
SELECT call_id, feature, contribution,
    row_number() OVER (PARTITION BY call_id ORDER BY contribution DESC, place)::INT AS rank_desc,
    row_number() OVER (PARTITION BY call_id ORDER BY contribution, place)::INT AS rank_asc
FROM {_CONTRIBUTIONS} WHERE contribution IS NOT NULL
"""

WATERFALLS = f"""
SELECT call_id, position, feature, if(position = 7, 'total', 'relative') AS measure, contribution,
    if(position IN (0, 7), 0, sum(contribution) OVER (PARTITION BY call_id ORDER BY position
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS start_value,
    start_value + contribution AS end_value
FROM ({CALL_REPORTS})
"""

ADDITIVITY_GAPS = f"""
SELECT call_id, total, round(total - output, 9) AS gap,
    CASE WHEN gap IS NULL THEN 'incomplete' WHEN abs(gap) <= 0.005 THEN 'ok' ELSE 'mismatch' END
        AS status
FROM (
    SELECT call_id, output,
        if(count(contribution) = 6, baseline_output + sum(contribution), NULL) AS total
    FROM {_CONTRIBUTIONS} GROUP BY call_id, baseline_output, output
)
"""

FEATURE_IMPORTANCE = f"""
SELECT deployed_model_id, feature, count(*) AS calls,
    count(*) FILTER (contribution < 0) AS negative_calls, avg(contribution) AS mean_contribution,
    round(avg(abs(contribution)), 9) AS mean_abs_contribution,
    row_number() OVER (PARTITION BY deployed_model_id
        ORDER BY round(avg(abs(contribution)), 9) DESC, place)::INT AS importance_rank
FROM {CONTRIBUTIONS_WITH_CALLS} WHERE contribution IS NOT NULL
GROUP BY deployed_model_id, feature, place
"""

CONTRIBUTION_BY_VALUE = f"""
SELECT feature, value, count(*) AS calls, avg(contribution) AS mean_contribution,
    min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM {CONTRIBUTIONS_WITH_CALLS} WHERE contribution IS NOT NULL AND call_ts IS NOT NULL
GROUP BY ALL
"""

FORM_REPORTS = shapley_reports(
    "request_id",
    f"""SELECT request_id, [{', '.join(FEATURES)}] AS answers
    FROM form_requests
    WHERE is_male IN (0, 1) AND mother_age BETWEEN 10 AND 100 AND plurality BETWEEN 1 AND 4
        AND gestation_weeks BETWEEN 10 AND 50
        AND coalesce(cigarette_use, 0) IN (0, 1) AND coalesce(alcohol_use, 0) IN (0, 1)""",
)

INSTANCE_REPORTS = shapley_reports(
    "call_id",
    f"""SELECT call_id, [is_male::BOOLEAN::INT, mother_age, plurality, gestation_weeks,
        TRY_CAST(cigarette_use_str AS BOOLEAN)::INT,
        TRY_CAST(alcohol_use_str AS BOOLEAN)::INT] AS answers
    FROM ({NORMALIZED_INSTANCES})
    WHERE is_male IS NOT NULL AND mother_age + plurality + gestation_weeks IS NOT NULL""",
)

MEAN_BIRTH_CONTRIBUTIONS = f"""
WITH counted AS (
    SELECT data_split, [if(is_male, 1, 0), mother_age, plurality, gestation_weeks,
        if(cigarette_use, 1, 0), if(alcohol_use, 1, 0)] AS answers
    FROM {BIRTHS}
), typical AS (
    SELECT [{', '.join(f'quantile_disc(answers[{index}], 0.5)' for index in range(1, 7))}]
    FROM counted WHERE data_split = 'TRAIN'
), compared AS (
    FROM (SELECT answers, (FROM typical) AS baseline FROM counted) WHERE baseline[1] IS NOT NULL
), {shapley_ctes('compared')}
SELECT feature, absent AS baseline_value, avg(contribution) AS mean_contribution,
    avg(abs(contribution)) AS mean_abs_contribution
FROM counted JOIN shapley USING (answers)
GROUP BY ALL
"""
