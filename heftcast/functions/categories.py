"""Categorical feature encoding shared by training tables and requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_substr, when

from heftcast.features import (
    CURRENT,
    FEATURES,
    FLAG_FEATURES,
    SUBSTANCE_USE_FEATURES,
    ServiceGeneration,
)

# Category labels that the models are trained on.
UNKNOWN = "Unknown"
FLAG_LABELS = {1: "true", 0: "false"}
PLURALITY_NAMES = {
    1: "Single",
    2: "Twins",
    3: "Triplets",
    4: "Quadruplets",
    5: "Quintuplets",
}
PLURALITY_LABELS = {
    count: f"{name}({count})" for count, name in PLURALITY_NAMES.items()
}


def map_codes_to_labels(
    code: Column, labels: Mapping, *, keep_unmatched: bool = False
) -> Column:
    """Map codes to labels. Unmatched codes become null, or strings if `keep_unmatched` is set."""
    (first_code, first_label), *remaining = labels.items()
    label = when(code == first_code, first_label)
    for next_code, next_label in remaining:
        label = label.when(code == next_code, next_label)
    return label.otherwise(code.cast("string")) if keep_unmatched else label


def is_set(flag: Column) -> Column:
    """Return whether a boolean or numeric flag is true (1), treating null as false."""
    return flag.cast("long").eqNullSafe(1)


def stringify_flag(flag: Column) -> Column:
    """Convert a boolean or 1/0 flag to the string `true` or `false`. Other values become null."""
    return map_codes_to_labels(flag.cast("long"), FLAG_LABELS)


def fill_unknown(text: Column) -> Column:
    """Replace nulls with `Unknown`."""
    return coalesce(text, lit(UNKNOWN))


def plurality_label(plurality: Column, *, keep_rare: bool = True) -> Column:
    """`Single(1)` to `Quintuplets(5)`; any other number as its digits, or as null if not kept."""
    return map_codes_to_labels(plurality, PLURALITY_LABELS, keep_unmatched=keep_rare)


def encode_features(generation: ServiceGeneration = CURRENT) -> dict[str, Column]:
    """Encode the six raw features of a birth record or form request as training table columns."""
    encoded = {feature: col(feature) for feature in FEATURES}
    encoded["is_male"] = stringify_flag(encoded["is_male"])
    encoded["plurality"] = plurality_label(
        encoded["plurality"], keep_rare=generation.keeps_rare_pluralities
    )
    for flag_name in SUBSTANCE_USE_FEATURES:
        encoded[flag_name] = fill_unknown(stringify_flag(encoded[flag_name]))
    return {generation.column(feature): column for feature, column in encoded.items()}


def decode_numeric_feature(feature: str, encoded: Column) -> Column:
    """Decode a feature from its training table encoding to an integer."""
    if feature in FLAG_FEATURES:
        return map_codes_to_labels(
            encoded, {label: code for code, label in FLAG_LABELS.items()}
        ).cast("long")
    return regexp_substr(encoded.cast("string"), lit(r"\d+")).try_cast("long")


def decode_features() -> dict[str, Column]:
    """Decode training table columns to the six raw features. Unknown flags become null."""
    return {
        feature: decode_numeric_feature(feature, col(CURRENT.column(feature)))
        for feature in FEATURES
    }


def numeric_features() -> dict[str, Column]:
    """Return the six raw features as integers, with flags encoded as 1 if set and 0 otherwise."""
    return {
        feature: (
            is_set(col(feature)).cast("long")
            if feature in FLAG_FEATURES
            else col(feature)
        )
        for feature in FEATURES
    }
