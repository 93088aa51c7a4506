"""Display fields for a weight in pounds: band, message, unit conversions and range position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count_if, when

from heftcast.functions.categories import map_codes_to_labels
from heftcast.functions.numbers import clamp

# Normal birth weight range in pounds. Both bounds are inclusive.
NORMAL_FROM, NORMAL_TO = 5.5, 8.5
KILOGRAMS_PER_POUND = 0.453592
OUNCES_PER_POUND = 16

LOW, NORMAL, HIGH = "Low", "Normal", "High"
WEIGHT_BANDS = (LOW, NORMAL, HIGH)

# Display text that the app uses for each band.
_BAND_STATUSES = {LOW: "warning", NORMAL: "success", HIGH: "warning"}
_BAND_POSITIONS = {LOW: "below", NORMAL: "within", HIGH: "above"}
_BAND_MESSAGE_TEMPLATE = "This weight is {side} the normal range ({low}-{high} lbs)."


def prediction_band(
    pounds: Column, low: float = NORMAL_FROM, high: float = NORMAL_TO
) -> Column:
    """Classify a weight as `Low`, `Normal` or `High`, preserving nulls."""
    return (
        when(pounds < low, LOW).when(pounds <= high, NORMAL).when(pounds > high, HIGH)
    )


def band_status(band: Column) -> Column:
    """Map a weight band to its display status, `success` or `warning`."""
    return map_codes_to_labels(band, _BAND_STATUSES)


def band_message(
    band: Column, low: float = NORMAL_FROM, high: float = NORMAL_TO
) -> Column:
    """Return the display message for a weight band."""
    return map_codes_to_labels(
        band,
        {
            name: _BAND_MESSAGE_TEMPLATE.format(side=position, low=low, high=high)
            for name, position in _BAND_POSITIONS.items()
        },
    )


def band_counts(pounds: Column, suffix: str) -> list[Column]:
    """Return per-band count aggregates `low_<suffix>`, `normal_<suffix>` and `high_<suffix>`."""
    band = prediction_band(pounds)
    return [
        count_if(band == name).alias(f"{name.lower()}_{suffix}")
        for name in WEIGHT_BANDS
    ]


def convert_units(pounds: Column) -> list[Column]:
    """Convert pounds to unrounded `weight_kg` and `weight_oz` columns."""
    return [
        (pounds * KILOGRAMS_PER_POUND).alias("weight_kg"),
        (pounds * OUNCES_PER_POUND).alias("weight_oz"),
    ]


def range_position(
    pounds: Column, low: float = NORMAL_FROM, high: float = NORMAL_TO
) -> Column:
    """Min-max scale a weight over the normal range and clamp it to `[0, 1]`, preserving nulls."""
    return clamp((pounds - low) / (high - low), 0.0, 1.0)
