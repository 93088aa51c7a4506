"""Parse the JSON responses of hosted models, whose schema depends on how the model was trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    contains,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    size,
    when,
)

from heftcast.functions import strict_json
from heftcast.functions.numbers import parse_decimal

# The keys under which models return their prediction, in priority order.
PREDICTION_KEYS = ["value", "prediction", "result", "weight", "output"]

_UNSIGNED_DECIMAL_PATTERN = r"\A(\d++\.?\d*+|\.\d++)\z"


def decode_responses(calls: DataFrame, column: str = "response") -> DataFrame:
    """Extract a finite `prediction` from each response, and set `failed` if there is none.

    A response may be a number, an array that starts with the prediction, or an object. Inside an
    array or an object, the prediction may also be encoded as a string.
    """
    response = col(column)
    first_char = strict_json.first_non_whitespace_char(response)
    prediction_token = (
        when(
            first_char == "{",
            strict_json.evaluate_once(
                strict_json.parse_map(response), _select_prediction_token
            ),
        )
        .when(first_char == "[", get(strict_json.items(response), 0))
        .when(
            contains(lit("-0123456789"), first_char), strict_json.parse_scalar(response)
        )
    )
    token = col("_token")
    return (
        calls.withColumn("_token", prediction_token)
        .withColumn(
            "prediction", parse_decimal(coalesce(strict_json.string_of(token), token))
        )
        .withColumn("failed", isnull("prediction"))
        .drop("_token")
    )


def _select_prediction_token(members: Column) -> Column:
    """Return an object's only token, else its highest-priority key's, else its first numeric one."""
    tokens = map_values(members)
    preferred_key = get(array_intersect(lit(PREDICTION_KEYS), map_keys(members)), 0)
    return (
        when(size(tokens) == 1, get(tokens, 0))
        .when(preferred_key.isNotNull(), members[preferred_key])
        .otherwise(get(F.filter(tokens, _looks_numeric), 0))
    )


def _looks_numeric(token: Column) -> Column:
    is_number = strict_json.parse_number(token).isNotNull()
    return is_number | strict_json.string_of(token).rlike(_UNSIGNED_DECIMAL_PATTERN)
