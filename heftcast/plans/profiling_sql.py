"""DuckDB SQL equivalents of the profiling reports."""

from heftcast.plans.preparation_sql import BIRTHS, PREPARED_BIRTHS
from heftcast.plans.requests_sql import FORM_VALIDATION_RESULTS

SPLIT_PLURALITY_SUMMARY = f"""
SELECT data_split, plurality_category, count(*) AS births, avg(weight_pounds) AS mean_weight
FROM ({PREPARED_BIRTHS})
GROUP BY ALL
"""

REJECTIONS_BY_YEAR = """
SELECT year, count(*) AS source_rows,
    count(*) FILTER (year_ok AND weight_ok AND age_ok AND plurality_ok AND weeks_ok) AS kept_rows,
    count(*) FILTER (year_ok IS NOT TRUE) AS bad_year,
    count(*) FILTER (weight_ok IS NOT TRUE) AS bad_weight,
    count(*) FILTER (age_ok IS NOT TRUE) AS bad_age,
    count(*) FILTER (plurality_ok IS NOT TRUE) AS bad_plurality,
    count(*) FILTER (weeks_ok IS NOT TRUE) AS bad_gestation
FROM (
    SELECT year, year > 2000 AS year_ok,
        weight_pounds > 0 AND isfinite(weight_pounds) AS weight_ok, mother_age > 0 AS age_ok,
        plurality > 0 AS plurality_ok, gestation_weeks > 19 AS weeks_ok
    FROM natality
)
GROUP BY year
"""

SPLIT_BALANCE = f"""
SELECT data_split, count(*) AS births, count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT split_key) AS distinct_keys, max(key_births) AS largest_key_births,
    count(*) FILTER (split_key IS NULL) AS keyless_births
FROM (SELECT *, count(split_key) OVER (PARTITION BY split_key) AS key_births FROM {BIRTHS})
GROUP BY data_split
"""

FEATURE_DISTRIBUTION = f"""
WITH feature_values AS (
    SELECT data_split, weight_pounds,
        unnest(['is_male', 'mother_age', 'plurality', 'gestation_weeks', 'cigarette_use',
            'alcohol_use']) AS feature,
        unnest([is_male::VARCHAR, mother_age::VARCHAR, plurality::VARCHAR, gestation_weeks::VARCHAR,
            coalesce(cigarette_use::VARCHAR, 'Unknown'),
            coalesce(alcohol_use::VARCHAR, 'Unknown')]) AS value
    FROM {BIRTHS}
)
SELECT data_split, feature, value, count(*) AS births,
    count(*) / sum(count(*)) OVER (PARTITION BY data_split, feature) AS share,
    avg(weight_pounds) AS mean_weight
FROM feature_values
GROUP BY data_split, feature, value
"""

BANDS_BY_RISK = f"""
SELECT cigarette_use IS TRUE AS smoking, alcohol_use IS TRUE AS drinking,
    gestation_weeks < 37 AS premature, plurality > 1 AS multiple,
    count(*) AS births, avg(weight_pounds) AS mean_weight,
    count(*) FILTER (weight_pounds < 5.5) AS low_births,
    count(*) FILTER (weight_pounds BETWEEN 5.5 AND 8.5) AS normal_births,
    count(*) FILTER (weight_pounds > 8.5) AS high_births,
    count(*) FILTER (weight_pounds < 5.5) / count(*) AS low_share
FROM {BIRTHS}
GROUP BY ALL
"""

_UNNESTED_FEATURE_VALUES = """
    unnest(['is_male', 'mother_age', 'plurality', 'gestation_weeks', 'cigarette_use',
        'alcohol_use']) AS feature,
    unnest([is_male::BIGINT, mother_age, plurality, gestation_weeks, cigarette_use::BIGINT,
        alcohol_use::BIGINT]) AS value"""

REQUEST_DRIFT = f"""
WITH asked AS (
    SELECT endpoint_name, date_trunc('day', ts) AS window_start, {_UNNESTED_FEATURE_VALUES}
    FROM (SELECT DISTINCT * FROM form_requests)
    SEMI JOIN (FROM ({FORM_VALIDATION_RESULTS}) WHERE is_valid) USING (request_id)
), learnt AS (
    SELECT feature, value, count(*) AS births
    FROM (SELECT {_UNNESTED_FEATURE_VALUES} FROM {BIRTHS} WHERE data_split = 'TRAIN') GROUP BY ALL
), either AS (
    SELECT endpoint_name, window_start, feature, value, sum(asks) AS asks, sum(births) AS births
    FROM (
        SELECT *, 1 AS asks, 0 AS births FROM asked
        UNION ALL
        SELECT endpoint_name, window_start, feature, value, 0, births
        FROM (SELECT DISTINCT * EXCLUDE (value) FROM asked) JOIN learnt USING (feature)
    ) GROUP BY ALL
), gaps AS (
    SELECT *, abs(asks / sum(asks) OVER own - births / nullif(sum(births) OVER own, 0)) AS gap
    FROM either WINDOW own AS (PARTITION BY endpoint_name, window_start, feature)
)
SELECT endpoint_name, window_start, feature, sum(asks)::BIGINT AS requests,
    sum(if(births = 0, asks, 0))::BIGINT AS unseen_requests, sum(gap) / 2 AS distance
FROM gaps GROUP BY ALL
"""
