"""Validation, encoding and display formatting for submitted prediction forms."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from heftcast.features import (
    CURRENT,
    FEATURES,
    LEGACY,
    SUBSTANCE_USE_FEATURES,
    ServiceGeneration,
)
from heftcast.functions.categories import (
    PLURALITY_LABELS,
    PLURALITY_NAMES,
    UNKNOWN,
    map_codes_to_labels,
    encode_features,
)
from heftcast.functions.risks import risk_count, risk_messages
from heftcast.functions.weights import convert_units, prediction_band, range_position


def answer_checks(generation: ServiceGeneration) -> dict[str, Column]:
    """Return the form's validation rule for each feature. A null result counts as a failure."""
    checks = {"is_male": col("is_male").between(0, 1)}
    checks |= {
        name: col(name).between(*bounds)
        for name, bounds in generation.form_limits.items()
    }
    checks |= {
        name: isnull(name) | col(name).between(0, 1) for name in SUBSTANCE_USE_FEATURES
    }
    return {feature: checks[feature] for feature in FEATURES}


def rejection_reasons(generation: ServiceGeneration) -> Column:
    """Return the comma-separated names of the features that fail validation; empty if all pass."""
    failures = [
        when(~check.eqNullSafe(True), name)
        for name, check in answer_checks(generation).items()
    ]
    return concat_ws(",", *failures)


def split_by_validity(
    requests: DataFrame, generation: ServiceGeneration = CURRENT
) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid and rejected rows by one form's rules. Rejects get `reasons`."""
    is_valid = reduce(operator.and_, answer_checks(generation).values())
    rejected_df = requests.filter(~is_valid.eqNullSafe(True))
    return requests.filter(is_valid), rejected_df.withColumn(
        "reasons", rejection_reasons(generation)
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request by the rules of its `app`, adding `limits`, `reasons` and `is_valid`."""
    is_legacy = col("app") == LEGACY.name
    return requests.withColumns(
        {
            "limits": when(is_legacy, LEGACY.name).otherwise(CURRENT.name),
            "reasons": when(is_legacy, rejection_reasons(LEGACY)).otherwise(
                rejection_reasons(CURRENT)
            ),
        }
    ).withColumn("is_valid", col("reasons") == "")


def encode_requests(
    requests: DataFrame, generation: ServiceGeneration = CURRENT
) -> DataFrame:
    """Encode each request as six strings in the training vocabulary and as a JSON `instance`."""
    encoded_df = requests.select(
        "request_id",
        *(
            value.cast("string").alias(name)
            for name, value in encode_features(generation).items()
        ),
    )
    instance = to_json(
        struct(*generation.feature_columns), {"ignoreNullFields": "true"}
    )
    return encoded_df.withColumn("instance", instance)


def display_labels(requests: DataFrame) -> DataFrame:
    """Format each request's feature values as the labels its app displays with the result."""
    is_legacy = col("app") == LEGACY.name
    current_labels = _current_labels()
    return requests.select(
        "request_id",
        *(
            when(is_legacy, legacy_label).otherwise(current_labels[name]).alias(name)
            for name, legacy_label in _legacy_labels().items()
        ),
    )


def explode_risk_factors(requests: DataFrame) -> DataFrame:
    """Explode each distinct request to one row per risk factor, with a 1-based `position`."""
    risk_inputs_df = requests.select(
        "request_id", "plurality", "gestation_weeks", *SUBSTANCE_USE_FEATURES
    )
    return (
        risk_inputs_df.filter(risk_count() > 0)
        .distinct()
        .select(
            "request_id", posexplode(risk_messages()).alias("position", "risk_factor")
        )
        .withColumn("position", col("position") + 1)
    )


def result_columns() -> list[Column]:
    """Return the columns the app displays for a request with a `prediction` in pounds."""
    pounds = col("prediction")
    return [
        pounds.alias("weight_lb"),
        *convert_units(pounds),
        prediction_band(pounds).alias("band"),
        range_position(pounds).alias("range_position"),
        risk_count().alias("risk_count"),
    ]


def _current_labels() -> dict[str, Column]:
    return {
        "gender": map_codes_to_labels(col("is_male"), {1: "Male", 0: "Female"}),
        "age": concat(col("mother_age").cast("string"), lit(" years")),
        "plurality": map_codes_to_labels(col("plurality"), PLURALITY_NAMES),
        "gestation": concat(col("gestation_weeks").cast("string"), lit(" weeks")),
        "smoking": _substance_use_label("cigarette_use", "Yes", "No", UNKNOWN),
        "drinking": _substance_use_label("alcohol_use", "Yes", "No", UNKNOWN),
    }


def _legacy_labels() -> dict[str, Column]:
    plurality_labels = {
        count: label.upper() for count, label in PLURALITY_LABELS.items()
    }
    return {
        "gender": map_codes_to_labels(col("is_male"), {1: "BOY", 0: "GIRL"}),
        "age": col("mother_age").cast("string"),
        "plurality": map_codes_to_labels(col("plurality"), plurality_labels),
        "gestation": col("gestation_weeks").cast("string"),
        "smoking": _substance_use_label(
            "cigarette_use", "SMOKING", "NO SMOKING", UNKNOWN.upper()
        ),
        "drinking": _substance_use_label(
            "alcohol_use", "DRINKING", "NO DRINKING", UNKNOWN.upper()
        ),
    }


def _substance_use_label(
    column_name: str, yes_label: str, no_label: str, unknown_label: str
) -> Column:
    return map_codes_to_labels(col(column_name), {1: yes_label, 0: no_label}).when(
        isnull(column_name), unknown_label
    )
