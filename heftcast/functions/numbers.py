"""Helpers for numeric values that may be null, NaN, infinite or stored as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Round values before comparing them so that summation order cannot affect the outcome.
COMPARISON_DECIMALS = 9

_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null if it is null.

    NaN returns false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null, which aggregates ignore and comparisons never match."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal string as a double, returning null if it is invalid.

    Allows an optional sign, exponent and surrounding spaces. A plain cast would also accept `nan`,
    `0.75f` and hexadecimal numbers.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to `[low, high]`. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def comparable(value: Column) -> Column:
    """Round the value so that floating-point error cannot break ties nondeterministically."""
    return F.round(value, COMPARISON_DECIMALS)
