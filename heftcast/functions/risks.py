"""The four risk factors shown in the app, derived from the raw feature columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, concat, lit, when

from heftcast.functions.categories import PLURALITY_NAMES, is_set, map_codes_to_labels

FULL_TERM_WEEKS = 37


def risk_flags() -> dict[str, Column]:
    """Return a boolean column per risk factor, in display order. Null inputs evaluate to false."""
    return {
        "smoking": is_set(col("cigarette_use")),
        "drinking": is_set(col("alcohol_use")),
        "premature": is_set(col("gestation_weeks") < FULL_TERM_WEEKS),
        "multiple": is_set(col("plurality") > 1),
    }


def risk_count() -> Column:
    """Count the risk factors that apply to each row."""
    first, *remaining = (flag.cast("int") for flag in risk_flags().values())
    return sum(remaining, first)


def risk_messages() -> Column:
    """Return an array of display messages for the risk factors that apply."""
    plurality_name = map_codes_to_labels(
        col("plurality"), PLURALITY_NAMES, keep_unmatched=True
    )
    messages = {
        "smoking": "Cigarette use during pregnancy",
        "drinking": "Alcohol use during pregnancy",
        "premature": f"Premature birth (< {FULL_TERM_WEEKS} weeks)",
        "multiple": concat(lit("Multiple birth ("), plurality_name, lit(")")),
    }
    message_cols = [when(flag, messages[risk]) for risk, flag in risk_flags().items()]
    return array_compact(array(*message_cols))
