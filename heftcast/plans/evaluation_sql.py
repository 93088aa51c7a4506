"""DuckDB SQL equivalents of the evaluation jobs."""

from heftcast.plans.preparation_sql import BIRTHS
from heftcast.plans.requests_sql import (
    parse_decimal,
    is_json_number,
    json_member,
    strict_object,
)
from heftcast.plans.scoring_sql import BAND, RANGE_POSITION, with_prediction

# Holdout predictions with the residual `e`, which is null unless label and prediction are finite.
_PREDICTION_ERRORS = """(
    SELECT *, if(isfinite(weight_pounds) AND isfinite(prediction), weight_pounds - prediction, NULL)
        AS e
    FROM eval_predictions
)"""

BANDED_PREDICTIONS = f"""
SELECT run_id, model, row_id, {BAND} AS band,
    CASE WHEN band = 'Normal' THEN 'success' WHEN band IS NOT NULL THEN 'warning' END AS status,
    'This weight is ' || CASE band WHEN 'Low' THEN 'below' WHEN 'High' THEN 'above'
        WHEN 'Normal' THEN 'within' END || ' the normal range (5.5-8.5 lbs).' AS message,
    prediction * 0.453592 AS weight_kg, prediction * 16 AS weight_oz,
    {RANGE_POSITION} AS range_position
FROM (SELECT * REPLACE (if(isfinite(prediction), prediction, NULL) AS prediction)
    FROM eval_predictions)
"""

REGRESSION_METRICS = f"""
SELECT run_id, model, data_split, count(e) AS usable_rows, count(*) - count(e) AS skipped_rows,
    avg(abs(e)) AS mean_absolute_error, avg(e * e) AS mean_squared_error,
    sqrt(avg(e * e)) AS root_mean_squared_error,
    if(count(DISTINCT y) > 1, 1 - avg(e * e) / var_pop(y), NULL) AS r2_score,
    median(abs(e)) AS median_absolute_error
FROM (SELECT *, if(e IS NULL, NULL, weight_pounds) AS y FROM {_PREDICTION_ERRORS})
GROUP BY ALL
"""

RELATIVE_METRICS = f"""
SELECT run_id, model, data_split, count(e) AS usable_rows,
    count(e) FILTER (negative) AS negative_rows,
    100 * avg(abs(e / nullif(weight_pounds, 0))) AS mean_absolute_percentage_error,
    if(negative_rows = 0, sqrt(avg(CASE WHEN e IS NOT NULL AND NOT negative
        THEN pow(ln(1 + prediction) - ln(1 + weight_pounds), 2) END)), NULL)
        AS root_mean_squared_log_error
FROM (SELECT *, weight_pounds < 0 OR prediction < 0 AS negative FROM {_PREDICTION_ERRORS})
GROUP BY run_id, model, data_split
"""

SEGMENT_ERRORS = f"""
SELECT run_id, model, feature, value, count(*) AS births, avg(e) AS mean_error,
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (
    SELECT run_id, model, e,
        unnest(['is_male', 'mother_age', 'plurality', 'gestation_weeks', 'cigarette_use',
            'alcohol_use']) AS feature,
        unnest([is_male::BIGINT, mother_age, plurality, gestation_weeks, cigarette_use::BIGINT,
            alcohol_use::BIGINT]) AS value
    FROM {_PREDICTION_ERRORS} JOIN natality USING (row_id)
    WHERE e IS NOT NULL
)
GROUP BY ALL
"""

BAND_CONFUSION = f"""
SELECT *, births / sum(births) OVER (PARTITION BY run_id, model, actual_band) AS share_of_actual
FROM (
    SELECT run_id, model,
        CASE WHEN weight_pounds < 5.5 THEN 'Low' WHEN weight_pounds > 8.5 THEN 'High'
            ELSE 'Normal' END AS actual_band,
        {BAND} AS predicted_band, count(*) AS births
    FROM {_PREDICTION_ERRORS} WHERE e IS NOT NULL
    GROUP BY ALL
)
"""

HOLDOUT_DECISIONS = f"""
WITH maes AS (
    SELECT run_id, model AS best_model,
        round(avg(abs(e)) FILTER (data_split = 'VALIDATE'), 9) AS validate_mae,
        round(avg(abs(e)) FILTER (data_split = 'TEST'), 9) AS test_mae
    FROM {_PREDICTION_ERRORS} WHERE model IN ('combined', 'automatic')
    GROUP BY ALL
), winners AS (
    FROM maes WHERE validate_mae IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY validate_mae, best_model DESC) = 1
)
SELECT *, coalesce(test_mae < 0.9, false) AS deploy
FROM (SELECT DISTINCT run_id FROM eval_predictions) LEFT JOIN winners USING (run_id)
"""

DECISIONS_BY_STATE = f"""
SELECT *, if(automatic_mae < combined_mae, 'automatic', 'combined') AS best_model,
    least(combined_mae, automatic_mae) < 0.9 AS passes
FROM (
    SELECT run_id, state, count(*) AS births, round(avg(abs(c.e)), 9) AS combined_mae,
        round(avg(abs(a.e)), 9) AS automatic_mae
    FROM {_PREDICTION_ERRORS} c JOIN {_PREDICTION_ERRORS} a USING (run_id, row_id) JOIN natality USING (row_id)
    WHERE c.model = 'combined' AND a.model = 'automatic' AND c.e IS NOT NULL AND a.e IS NOT NULL
    GROUP BY ALL
)
"""

METRIC_RECORDS = f"""
WITH firsts AS (
    SELECT run_id, model,
        any_value(x ORDER BY logged_at, entry_id)
            FILTER (name IN ('mean_absolute_error', 'meanAbsoluteError', 'mae')) AS mae,
        any_value(x ORDER BY logged_at, entry_id)
            FILTER (name IN ('mean_squared_error', 'MeanSquaredError', 'mse')) AS mse,
        any_value(x ORDER BY logged_at, entry_id)
            FILTER (name IN ('root_mean_squared_error', 'rootMeanSquaredError')) AS rmse,
        any_value(x ORDER BY logged_at, entry_id) FILTER (name IN ('r2_score', 'rSquared')) AS r2,
        any_value(x ORDER BY logged_at, entry_id)
            FILTER (name IN ('median_absolute_error', 'medianAbsoluteError')) AS middle
    FROM (SELECT *, {parse_decimal('value')} AS x FROM metric_log)
    GROUP BY ALL
)
SELECT run_id, model, mae AS mean_absolute_error,
    coalesce(mse, CASE WHEN rmse >= 0 THEN rmse * rmse END) AS mean_squared_error,
    coalesce(rmse, CASE WHEN mse >= 0 THEN sqrt(mse) END) AS root_mean_squared_error,
    r2 AS r2_score, middle AS median_absolute_error
FROM firsts
"""

RUN_DECISIONS = f"""
WITH runs AS (
    SELECT run_id, {strict_object('thresholds_json')} AS doc,
        if(comparison_metric IN ('mean_squared_error', 'root_mean_squared_error', 'r2_score',
            'median_absolute_error'), comparison_metric, 'mean_absolute_error') AS metric,
        {json_member('doc', 'metric')} AS own
    FROM training_runs
), winners AS (
    SELECT run_id, metric, model AS best_model, best_value
    FROM (UNPIVOT ({METRIC_RECORDS}) ON COLUMNS(* EXCLUDE (run_id, model))
        INTO NAME metric VALUE best_value)
    WHERE model IN ('combined', 'automatic')
    QUALIFY row_number() OVER (PARTITION BY run_id, metric
        ORDER BY if(metric = 'r2_score', -best_value, best_value), model DESC) = 1
)
SELECT run_id, metric, best_model, best_value,
    CASE WHEN doc IS NULL THEN CASE metric WHEN 'mean_absolute_error' THEN 0.9
            WHEN 'mean_squared_error' THEN 1.2 WHEN 'root_mean_squared_error' THEN 1.1
            WHEN 'r2_score' THEN 0.35 END::DOUBLE
        WHEN {is_json_number('own')} THEN own::VARCHAR::DOUBLE END AS threshold,
    CASE WHEN best_value IS NULL THEN false
        WHEN metric = 'r2_score' THEN coalesce(best_value > threshold, false)
        ELSE coalesce(best_value < threshold, true) END AS deploy
FROM runs LEFT JOIN winners USING (run_id, metric)
"""

RUN_DECISIONS_LEGACY = f"""
SELECT *,
    CASE WHEN combined_mae <= automatic_mae THEN 'combined'
        WHEN combined_mae > automatic_mae THEN 'automatic' END AS best_model,
    best_model IS NOT NULL AND least(combined_mae, automatic_mae) < 50 AS passes,
    passes AND best_model = 'automatic' AS deployed
FROM (
    SELECT run_id,
        any_value(x ORDER BY trust, logged_at DESC, entry_id DESC)
            FILTER (model = 'combined' AND trust > 0) AS combined_mae,
        any_value(x ORDER BY trust, logged_at DESC, entry_id DESC)
            FILTER (model = 'automatic' AND trust > 0) AS automatic_mae
    FROM (
        SELECT *, {parse_decimal('value')} AS x,
            list_position(['mae', 'mean_absolute_error', 'meanAbsoluteError'], name) AS trust
        FROM metric_log
    )
    GROUP BY run_id
)
"""

REGISTERED_MODEL_ERRORS = f"""
WITH trials AS (
    SELECT *, unnest((SELECT list(model_id) FROM model_versions)) AS model_id
    FROM {BIRTHS} WHERE data_split = 'TEST'
), errors AS (
    SELECT model_id, name, version, count(prediction) AS test_rows,
        round(avg(abs(weight_pounds - prediction)), 9) AS mae,
        round(sqrt(avg(pow(weight_pounds - prediction, 2))), 9) AS rmse
    FROM model_versions LEFT JOIN {with_prediction('trials')} USING (model_id)
    GROUP BY ALL
)
SELECT *, coalesce(mae < 0.9, false) AS passes,
    mae IS NOT NULL AND row_number() OVER (PARTITION BY name ORDER BY mae NULLS LAST, model_id) = 1
        AS is_best
FROM errors
"""
