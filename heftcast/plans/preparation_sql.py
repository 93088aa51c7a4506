"""DuckDB SQL equivalents of the preparation jobs, plus shared SQL fragments."""


def md5_hash_int(text_expr: str) -> str:
    """Return an expression that casts the first 15 hex digits of a string's MD5 hash to BIGINT."""
    return f"CAST('0x' || substr(md5({text_expr}), 1, 15) AS BIGINT)"


def plurality_label(count_expr: str, default_expr: str | None = None) -> str:
    """Return an expression that maps a plurality count to its training category label."""
    return f"""CASE {count_expr} WHEN 1 THEN 'Single(1)' WHEN 2 THEN 'Twins(2)'
        WHEN 3 THEN 'Triplets(3)' WHEN 4 THEN 'Quadruplets(4)' WHEN 5 THEN 'Quintuplets(5)'
        ELSE {default_expr or f'CAST({count_expr} AS VARCHAR)'} END"""


def births_after(year: int) -> str:
    """Return a subquery of valid births after `year`, with their `split_key` and `data_split`."""
    return f"""(
    SELECT *,
        CAST(year AS VARCHAR) || CAST(month AS VARCHAR) || CAST(coalesce(wday, 0) AS VARCHAR)
            || coalesce(state, 'Unknown') || coalesce(mother_birth_state, 'Unknown') AS split_key,
        CASE WHEN {md5_hash_int('split_key')} % 10 < 8 THEN 'TRAIN'
             WHEN {md5_hash_int('split_key')} % 10 = 8 THEN 'VALIDATE' ELSE 'TEST' END AS data_split
    FROM natality
    WHERE year > {year} AND weight_pounds > 0 AND isfinite(weight_pounds)
        AND mother_age > 0 AND plurality > 0 AND gestation_weeks > 19
)"""


BIRTHS = births_after(2000)

EXTRACTED_BIRTHS = f"""
SELECT row_id, weight_pounds, is_male, mother_age, plurality, gestation_weeks, cigarette_use,
    alcohol_use, year, month, wday, state, mother_birth_state
FROM {BIRTHS}
"""

PREPARED_BIRTHS = f"""
SELECT row_id, weight_pounds, CAST(is_male AS VARCHAR) AS is_male, mother_age,
    {plurality_label('plurality')} AS plurality_category, gestation_weeks,
    coalesce(CAST(cigarette_use AS VARCHAR), 'Unknown') AS cigarette_use_str,
    coalesce(CAST(alcohol_use AS VARCHAR), 'Unknown') AS alcohol_use_str, data_split
FROM {BIRTHS}
"""

PREPARED_BIRTHS_LEGACY = f"""
SELECT row_id, weight_pounds, CAST(is_male AS VARCHAR) AS is_male, mother_age,
    {plurality_label('plurality', 'NULL')} AS plurality, gestation_weeks,
    coalesce(CAST(cigarette_use AS VARCHAR), 'Unknown') AS cigarette_use,
    coalesce(CAST(alcohol_use AS VARCHAR), 'Unknown') AS alcohol_use, data_split AS splits
FROM {births_after(2003)}
"""

STAGING_TABLE_COUNTS = f"""
SELECT 'extracted' AS table_name, true AS table_exists, count(*) AS row_count FROM {BIRTHS}
UNION ALL SELECT 'prepared', true, count(*) FROM {BIRTHS}
UNION ALL SELECT 'prepared_legacy', false, NULL
"""

CAPPED_BIRTHS = f"""
SELECT row_id, year, weight_pounds, data_split
FROM {BIRTHS}
ORDER BY {md5_hash_int("'cap:' || row_id")}, row_id
LIMIT 100000
"""

TRAINING_VIEW = f"""
SELECT * EXCLUDE (data_split), if(data_split = 'VALIDATE', 'EVAL', data_split) AS custom_splits
FROM ({PREPARED_BIRTHS})
"""
