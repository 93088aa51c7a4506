"""DuckDB SQL equivalents of the request jobs, plus SQL fragments shared with other modules."""

from heftcast.plans.preparation_sql import PREPARED_BIRTHS, plurality_label


def strict_json(text_expr: str) -> str:
    """Return SQL that parses text as strict JSON, yielding null if it is invalid.

    DuckDB's own cast would also accept NaN, Infinity and trailing commas.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')
        THEN TRY_CAST({text_expr} AS JSON) END"""


def strict_object(text_expr: str) -> str:
    """Return SQL that parses text as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type({strict_json(text_expr)}) = 'OBJECT' THEN {strict_json(text_expr)} END"


def json_member(json_expr: str, key: str) -> str:
    """Return SQL that looks up a key in a JSON object, taking the last value for duplicate keys."""
    position_from_end = f"list_position(list_reverse(json_keys({json_expr})), {key})"
    return f"json_extract({json_expr}, '$.*')[-{position_from_end}]"


def json_string_value(json_expr: str) -> str:
    """Return SQL that extracts a JSON string's content, yielding null for other JSON types."""
    return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN json_extract_string({json_expr}, '$') END"


def is_json_number(json_expr: str) -> str:
    """Return a SQL predicate that checks whether a JSON value is a number."""
    return f"json_type({json_expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"


def first_string_for_keys(*keys: str) -> str:
    """Return SQL that coalesces the string values of `keys` in the JSON column `doc`."""
    return f"coalesce({', '.join(json_string_value(json_member('doc', repr(key))) for key in keys)})"


def parse_decimal(text_expr: str) -> str:
    """Return SQL that parses text as a finite decimal number, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({text_expr} AS DOUBLE)) THEN TRY_CAST({text_expr} AS DOUBLE) END"""


VALID_FORMS = """(
    SELECT * FROM form_requests
    WHERE is_male IN (0, 1) AND mother_age BETWEEN 12 AND 60 AND plurality BETWEEN 1 AND 5
        AND gestation_weeks BETWEEN 20 AND 45
        AND coalesce(cigarette_use, 0) IN (0, 1) AND coalesce(alcohol_use, 0) IN (0, 1)
)"""

PARSED_CALLS = f"(SELECT *, {strict_object('instance')} AS doc FROM predict_calls)"

FORM_VALIDATION_RESULTS = """
SELECT request_id, limits, reasons = '' AS is_valid, reasons
FROM (
    SELECT request_id, if(old, 'legacy', 'current') AS limits,
        concat_ws(',',
            if(is_male IN (0, 1), NULL, 'is_male'),
            if(mother_age BETWEEN if(old, 10, 12) AND if(old, 100, 60), NULL, 'mother_age'),
            if(plurality BETWEEN 1 AND if(old, 4, 5), NULL, 'plurality'),
            if(gestation_weeks BETWEEN if(old, 10, 20) AND if(old, 50, 45),
                NULL, 'gestation_weeks'),
            if(coalesce(cigarette_use, 0) IN (0, 1), NULL, 'cigarette_use'),
            if(coalesce(alcohol_use, 0) IN (0, 1), NULL, 'alcohol_use')) AS reasons
    FROM (SELECT *, app = 'legacy' AS old FROM form_requests)
)
"""

ENCODED_FORMS = f"""
SELECT *, '{{' || concat_ws(',',
        '"is_male":"' || is_male || '"',
        '"mother_age":"' || mother_age || '"',
        '"plurality_category":"' || plurality_category || '"',
        '"gestation_weeks":"' || gestation_weeks || '"',
        '"cigarette_use_str":"' || cigarette_use_str || '"',
        '"alcohol_use_str":"' || alcohol_use_str || '"') || '}}' AS instance
FROM (
    SELECT request_id, CASE is_male WHEN 1 THEN 'true' WHEN 0 THEN 'false' END AS is_male,
        mother_age::VARCHAR AS mother_age, {plurality_label('plurality')} AS plurality_category,
        gestation_weeks::VARCHAR AS gestation_weeks,
        CASE cigarette_use WHEN 1 THEN 'true' WHEN 0 THEN 'false' ELSE 'Unknown' END
            AS cigarette_use_str,
        CASE alcohol_use WHEN 1 THEN 'true' WHEN 0 THEN 'false' ELSE 'Unknown' END
            AS alcohol_use_str
    FROM form_requests
)
"""

DISPLAY_LABELS = f"""
SELECT request_id, CASE is_male WHEN 1 THEN 'BOY' WHEN 0 THEN 'GIRL' END AS gender,
    mother_age::VARCHAR AS age, upper({plurality_label('plurality', 'NULL')}) AS plurality,
    gestation_weeks::VARCHAR AS gestation,
    CASE WHEN cigarette_use = 1 THEN 'SMOKING' WHEN cigarette_use = 0 THEN 'NO SMOKING'
        WHEN cigarette_use IS NULL THEN 'UNKNOWN' END AS smoking,
    CASE WHEN alcohol_use = 1 THEN 'DRINKING' WHEN alcohol_use = 0 THEN 'NO DRINKING'
        WHEN alcohol_use IS NULL THEN 'UNKNOWN' END AS drinking
FROM form_requests WHERE app = 'legacy'
UNION ALL
SELECT request_id, CASE is_male WHEN 1 THEN 'Male' WHEN 0 THEN 'Female' END,
    mother_age || ' years',
    CASE plurality WHEN 1 THEN 'Single' WHEN 2 THEN 'Twins' WHEN 3 THEN 'Triplets'
        WHEN 4 THEN 'Quadruplets' WHEN 5 THEN 'Quintuplets' END,
    gestation_weeks || ' weeks',
    CASE WHEN cigarette_use = 1 THEN 'Yes' WHEN cigarette_use = 0 THEN 'No'
        WHEN cigarette_use IS NULL THEN 'Unknown' END,
    CASE WHEN alcohol_use = 1 THEN 'Yes' WHEN alcohol_use = 0 THEN 'No'
        WHEN alcohol_use IS NULL THEN 'Unknown' END
FROM form_requests WHERE app IS DISTINCT FROM 'legacy'
"""

RISK_FACTORS = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rule)::INT AS position,
    risk_factor
FROM (
    SELECT request_id, 1 AS rule, 'Cigarette use during pregnancy' AS risk_factor
    FROM form_requests WHERE cigarette_use = 1
    UNION
    SELECT request_id, 2, 'Alcohol use during pregnancy' FROM form_requests WHERE alcohol_use = 1
    UNION
    SELECT request_id, 3, 'Premature birth (< 37 weeks)'
    FROM form_requests WHERE gestation_weeks < 37
    UNION
    SELECT request_id, 4, 'Multiple birth (' || CASE plurality WHEN 2 THEN 'Twins'
        WHEN 3 THEN 'Triplets' WHEN 4 THEN 'Quadruplets' WHEN 5 THEN 'Quintuplets'
        ELSE plurality::VARCHAR END || ')'
    FROM form_requests WHERE plurality > 1
)
"""

NORMALIZED_INSTANCES = rf"""
WITH sent AS (
    SELECT call_id, doc IS NOT NULL AS parsed,
        {first_string_for_keys('is_male')} AS said_male, {first_string_for_keys('mother_age')} AS said_age,
        {first_string_for_keys('plurality', 'plurality_category')} AS said_children,
        {first_string_for_keys('gestation_weeks')} AS said_weeks,
        {first_string_for_keys('cigarette_use', 'cigarette_use_str')} AS said_smokes,
        {first_string_for_keys('alcohol_use', 'alcohol_use_str')} AS said_drinks
    FROM {PARSED_CALLS}
), folded AS (
    SELECT call_id, parsed, translate(trim(COLUMNS('said_.*'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM sent
)
SELECT call_id, parsed,
    CASE WHEN said_male IN ('true', '1', 'male', 'boy') THEN 'true'
        WHEN said_male IN ('false', '0', 'female', 'girl') THEN 'false' END AS is_male,
    TRY_CAST(regexp_extract(said_age, '^(\d{{1,3}})(\.0)?$', 1) AS BIGINT) AS mother_age,
    coalesce(
        TRY_CAST(regexp_extract(said_children, '^(\d{{1,3}})(\.0)?$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(said_children, '^[a-z]+\((\d)\)$', 1) AS BIGINT),
        list_position(['single', 'twins', 'triplets', 'quadruplets', 'quintuplets'], said_children)
    ) AS plurality,
    {plurality_label('plurality')} AS plurality_category,
    TRY_CAST(regexp_extract(said_weeks, '^(\d{{1,3}})(\.0)?$', 1) AS BIGINT) AS gestation_weeks,
    CASE WHEN said_smokes IN ('true', '1', 'yes') THEN 'true'
        WHEN said_smokes IN ('false', '0', 'no') THEN 'false' ELSE 'Unknown' END
        AS cigarette_use_str,
    CASE WHEN said_drinks IN ('true', '1', 'yes') THEN 'true'
        WHEN said_drinks IN ('false', '0', 'no') THEN 'false' ELSE 'Unknown' END AS alcohol_use_str
FROM folded
"""

VOCABULARY_GAPS = f"""
WITH sent AS (
    UNPIVOT (
        SELECT DISTINCT call_id, {first_string_for_keys('is_male')} AS is_male,
            {first_string_for_keys('plurality_category', 'plurality')} AS plurality_category,
            {first_string_for_keys('cigarette_use_str', 'cigarette_use')} AS cigarette_use_str,
            {first_string_for_keys('alcohol_use_str', 'alcohol_use')} AS alcohol_use_str
        FROM {PARSED_CALLS}
    ) ON COLUMNS(* EXCLUDE (call_id)) INTO NAME feature VALUE value
), trained AS (
    UNPIVOT ({PREPARED_BIRTHS})
    ON is_male, plurality_category, cigarette_use_str, alcohol_use_str
    INTO NAME feature VALUE value
)
SELECT feature, value, calls, coalesce(births, 0) AS births, births IS NULL AS unseen
FROM (SELECT feature, value, count(*) AS calls FROM sent GROUP BY ALL)
LEFT JOIN (SELECT feature, value, count(*) AS births FROM trained GROUP BY ALL)
    USING (feature, value)
"""

DECODED_CALLS = rf"""(
    WITH parsed AS (
        SELECT *, {strict_json('response')} AS doc, json_keys(doc) AS names,
            list_filter(['value', 'prediction', 'result', 'weight', 'output'],
                lambda name: list_contains(names, name))[1] AS trusted
        FROM predict_calls
    ), chosen AS (
        SELECT *, CASE
            WHEN {is_json_number('doc')} THEN doc
            WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[0]')
            WHEN list_unique(names) = 1 THEN {json_member('doc', 'names[1]')}
            WHEN trusted IS NOT NULL THEN {json_member('doc', 'trusted')}
            ELSE list_filter(
                list_transform(names, lambda name: {json_member('doc', 'name')}),
                lambda item: {is_json_number('item')}
                    OR regexp_full_match({json_string_value('item')}, '\d+\.?\d*|\.\d+'))[1]
            END AS picked, json_extract_string(picked, '$') AS written
        FROM parsed
    )
    SELECT call_id, ts, deployed_model_id, {parse_decimal('written')} AS prediction FROM chosen
)"""

DECODED_RESPONSES = (
    f"SELECT call_id, prediction, prediction IS NULL AS failed FROM {DECODED_CALLS}"
)
