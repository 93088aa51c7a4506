"""DuckDB SQL equivalents of the training jobs whose results do not depend on a fitted regressor."""

from heftcast.plans.preparation_sql import PREPARED_BIRTHS, births_after

ENCODED_FEATURES = f"""
WITH prepared AS ({PREPARED_BIRTHS}), categories AS (
    SELECT row_id, data_split, mother_age, gestation_weeks, unnest([1, 2, 3, 4]) AS feature,
        unnest([is_male, plurality_category, cigarette_use_str, alcohol_use_str]) AS category
    FROM prepared
), learnt AS (
    SELECT feature, list(DISTINCT category ORDER BY category) AS known
    FROM categories WHERE data_split = 'TRAIN' AND category IS NOT NULL
    GROUP BY feature
), coded AS (
    SELECT *, list_position(known, category) IS NULL AS unseen,
        coalesce(list_position(known, category) - 1, len(known), 0)::INT AS code
    FROM categories LEFT JOIN learnt USING (feature)
)
SELECT row_id, data_split, mother_age::DOUBLE AS mother_age,
    gestation_weeks::DOUBLE AS gestation_weeks,
    max(code) FILTER (feature = 1) AS is_male_code,
    max(code) FILTER (feature = 2) AS plurality_code,
    max(code) FILTER (feature = 3) AS cigarette_use_code,
    max(code) FILTER (feature = 4) AS alcohol_use_code,
    (count(*) FILTER (unseen))::INT AS unseen_count
FROM coded
GROUP BY ALL
"""

RESUMED_STEPS = f"""
SELECT attempt, step, reused,
    (SELECT count(*) FROM {births_after(2000)}
        WHERE (attempt < 4 OR year > 2003) AND (step <> 'train' OR data_split = 'TRAIN'))
        AS row_count
FROM (VALUES
    (1, 'extract', false), (1, 'prepare', false),
    (2, 'extract', true), (2, 'prepare', true), (2, 'train', false),
    (3, 'extract', true), (3, 'prepare', true), (3, 'train', true),
    (4, 'extract', false), (4, 'prepare', false), (4, 'train', false)
) AS steps(attempt, step, reused)
"""
