"""Parse, normalize and validate the JSON instances that clients send to a model."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from heftcast.features import CURRENT, FEATURES, SUBSTANCE_USE_FEATURES
from heftcast.functions import strict_json
from heftcast.functions.categories import (
    FLAG_LABELS,
    PLURALITY_LABELS,
    PLURALITY_NAMES,
    UNKNOWN,
    fill_unknown,
    plurality_label,
    decode_numeric_feature,
)

CATEGORICAL_FEATURES = ("is_male", "plurality", *SUBSTANCE_USE_FEATURES)

# Value formats used by the different clients, matched ignoring case and surrounding spaces.
_MALE = "true|1|male|boy"
_FEMALE = "false|0|female|girl"
_YES, _NO = "true|1|yes", "false|0|no"
_NUMBER_PATTERN = r"(\d{1,3})(?:\.0)?"
_WORD_WITH_COUNT_PATTERN = r"[a-z]+\((\d)\)"


def parse_instances(calls_df: DataFrame, *, other_keys: str = "fallback") -> DataFrame:
    """Parse the `instance` JSON into one string column per feature and add a `parsed` flag.

    `parsed` is true if the instance is a strict JSON object. Non-string values are treated as
    missing.

    Args:
        other_keys: How to handle JSON keys named after the training table's columns, such as
            `plurality_category`: use them as a `fallback`, `prefer` them or `ignore` them.
    """
    keys = list(dict.fromkeys([*FEATURES, *CURRENT.feature_columns]))
    tokens = col("_tokens")

    def extract_feature(feature: str) -> Column:
        primary, alias = feature, CURRENT.column(feature)
        key_order = {
            "fallback": (primary, alias),
            "prefer": (alias, primary),
            "ignore": (primary,),
        }[other_keys]
        return coalesce(
            *(strict_json.string_of(tokens[key]) for key in dict.fromkeys(key_order))
        )

    return (
        calls_df.withColumn("_tokens", strict_json.parse_fields(col("instance"), keys))
        .withColumns(
            {"parsed": tokens.isNotNull()}
            | {name: extract_feature(name) for name in FEATURES}
        )
        .drop("_tokens")
    )


def normalize_instances(calls_df: DataFrame) -> DataFrame:
    """Normalize each call's features from client-specific formats to the training vocabulary."""
    parsed_df = parse_instances(calls_df).withColumns(
        {
            "mother_age": _extract_number("mother_age", _NUMBER_PATTERN),
            "plurality": _parse_plurality("plurality"),
            "gestation_weeks": _extract_number("gestation_weeks", _NUMBER_PATTERN),
        }
    )
    return parsed_df.select(
        "call_id",
        "parsed",
        _normalize_flag("is_male", _MALE, _FEMALE).alias("is_male"),
        "mother_age",
        "plurality",
        plurality_label(col("plurality")).alias(CURRENT.column("plurality")),
        "gestation_weeks",
        *(
            fill_unknown(_normalize_flag(name, _YES, _NO)).alias(CURRENT.column(name))
            for name in SUBSTANCE_USE_FEATURES
        ),
    )


def count_calls_per_instance(calls_df: DataFrame) -> DataFrame:
    """Count distinct `calls` per instance string, so each string only needs to be parsed once."""
    return (
        calls_df.select("call_id", "instance")
        .filter(isnotnull("instance"))
        .distinct()
        .groupBy("instance")
        .agg(F.count("*").alias("calls"))
    )


def validate_instances(instances_df: DataFrame) -> DataFrame:
    """Validate each `instance` against the exact training vocabulary, as a served model does.

    Adds the six features as numeric columns, and `problem`: null for an instance that can be
    scored, otherwise `malformed`, `wrong_schema` or `bad_value`.
    """
    flag_labels = list(FLAG_LABELS.values())
    vocabulary_checks = [
        col("is_male").isin(flag_labels),
        col("plurality").isin(list(PLURALITY_LABELS.values())),
        *(
            col(name).rlike(rf"\A{_NUMBER_PATTERN}\z")
            for name in ("mother_age", "gestation_weeks")
        ),
        *(col(name).isin([*flag_labels, UNKNOWN]) for name in SUBSTANCE_USE_FEATURES),
    ]
    validation_error = (
        when(~col("parsed"), "malformed")
        .when(reduce(operator.or_, map(isnull, FEATURES)), "wrong_schema")
        .when(~reduce(operator.and_, vocabulary_checks), "bad_value")
    )
    numeric_features = {
        feature: decode_numeric_feature(feature, col(feature)) for feature in FEATURES
    }
    return parse_instances(instances_df).withColumns(
        {"problem": validation_error} | numeric_features
    )


def find_vocabulary_gaps(calls_df: DataFrame, prepared_df: DataFrame) -> DataFrame:
    """Count calls and exactly matching training births for each raw categorical value sent."""
    columns = [CURRENT.column(feature) for feature in CATEGORICAL_FEATURES]
    serving_counts_df = (
        parse_instances(count_calls_per_instance(calls_df), other_keys="prefer")
        .withColumnsRenamed(dict(CURRENT.renamed))
        .select(*columns, "calls", lit(0).alias("births"))
    )
    training_counts_df = prepared_df.groupBy(*columns).agg(
        lit(0).alias("calls"), F.count("*").alias("births")
    )
    return (
        serving_counts_df.unionByName(training_counts_df)
        .unpivot(["calls", "births"], columns, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("calls").alias("calls"), F.sum("births").alias("births"))
        .filter(isnotnull("value") & (col("calls") > 0))
        .withColumn("unseen", col("births") == 0)
    )


def _lenient_pattern(pattern: str) -> str:
    """Anchor the pattern to the whole string, ignoring surrounding spaces and ASCII case."""
    return rf"(?i)\A *(?:{pattern}) *\z"


def _normalize_flag(column: str, true_pattern: str, false_pattern: str) -> Column:
    raw_value = col(column)
    return when(raw_value.rlike(_lenient_pattern(true_pattern)), FLAG_LABELS[1]).when(
        raw_value.rlike(_lenient_pattern(false_pattern)), FLAG_LABELS[0]
    )


def _extract_number(column: str, pattern: str) -> Column:
    digits = regexp_extract(column, _lenient_pattern(pattern), 1)
    return nullif(digits, lit("")).cast("long")


def _parse_plurality(column: str) -> Column:
    raw_value = col(column)
    return coalesce(
        _extract_number(column, _WORD_WITH_COUNT_PATTERN),
        _extract_number(column, _NUMBER_PATTERN),
        *(
            when(raw_value.rlike(_lenient_pattern(name)), count)
            for count, name in PLURALITY_NAMES.items()
        ),
    )
