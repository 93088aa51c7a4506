"""Training data from birth records: filtering, feature encoding and a deterministic split.

All transformations are row-level, so they need no shuffle and also work on streams.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, get, lit, when

from heftcast.features import (
    CURRENT,
    FEATURES,
    LABEL,
    TEST,
    TRAIN,
    VALIDATE,
    ServiceGeneration,
)
from heftcast.functions.categories import fill_unknown, encode_features
from heftcast.functions.fingerprint import farm_fingerprint
from heftcast.functions.hashing import md5_draw

SPLIT_KEY_COLUMNS = ("year", "month", "wday", "state", "mother_birth_state")
EXTRACTED_COLUMNS = ("row_id", LABEL, *FEATURES, *SPLIT_KEY_COLUMNS)

SPLIT_HASHES: dict[str, Callable[[Column], Column]] = {
    "md5": md5_draw,
    "fingerprint": farm_fingerprint,
}

# Maps the last decimal digit of a key's hash to a split.
_SPLIT_BY_DIGIT = [TRAIN] * 8 + [VALIDATE, TEST]


def extraction_rules(after_year: int) -> dict[str, Column]:
    """Return the filters a usable birth must pass. Each supports Parquet predicate pushdown."""
    return {
        "year": col("year") > after_year,
        "weight": (col(LABEL) > 0) & (col(LABEL) < math.inf),
        "age": col("mother_age") > 0,
        "plurality": col("plurality") > 0,
        "gestation": col("gestation_weeks") > 19,
    }


def is_usable(after_year: int) -> Column:
    """Return whether a source row meets all extraction rules."""
    return reduce(operator.and_, extraction_rules(after_year).values())


def extract_usable_births(
    source_df: DataFrame, after_year: int = CURRENT.after_year
) -> DataFrame:
    """Filter to usable births and select `row_id`, the label, features and split key columns."""
    return source_df.filter(is_usable(after_year)).select(*EXTRACTED_COLUMNS)


def split_key() -> Column:
    """Build a string key from a birth's date and location fields; null if the month is missing.

    Splitting by this key rather than by row keeps duplicate birth records in the same split.
    """
    return concat(
        col("year").cast("string"),
        col("month").cast("string"),
        coalesce("wday", lit(0)).cast("string"),
        fill_unknown(col("state")),
        fill_unknown(col("mother_birth_state")),
    )


def assign_split(key_hash: Column) -> Column:
    """Map a signed hash to TRAIN, VALIDATE or TEST in an 80/10/10 ratio. Null maps to TEST."""
    # Take the remainder first, because abs() overflows on the minimum long value.
    digit = F.abs(key_hash % len(_SPLIT_BY_DIGIT)).cast("int")
    return coalesce(get(lit(_SPLIT_BY_DIGIT), digit), lit(TEST))


def data_split(split_hash: str = "md5") -> Column:
    """Compute an extracted birth's split using one of the `SPLIT_HASHES`."""
    if split_hash not in SPLIT_HASHES:
        raise ValueError(
            f"split_hash must be one of {sorted(SPLIT_HASHES)}, not {split_hash!r}"
        )
    return assign_split(SPLIT_HASHES[split_hash](split_key()))


def with_split(births: DataFrame) -> DataFrame:
    """Add the `data_split` column to extracted births."""
    return births.withColumn("data_split", data_split())


def build_training_table(
    births: DataFrame, generation: ServiceGeneration = CURRENT, split_hash: str = "md5"
) -> DataFrame:
    """Build the training table: `row_id`, the label, the six encoded features and the split."""
    return births.select(
        "row_id",
        LABEL,
        *(column.alias(name) for name, column in encode_features(generation).items()),
        data_split(split_hash).alias(generation.split_column),
    )


def training_view(
    training_df: DataFrame, generation: ServiceGeneration = CURRENT
) -> DataFrame:
    """Adapt the training table for trainers that expect `custom_splits` and EVAL for validation."""
    split = col(generation.split_column)
    custom_split = when(split == VALIDATE, "EVAL").otherwise(split)
    return training_df.withColumn("custom_splits", custom_split).drop(
        generation.split_column
    )


def holdout_requests(
    training_df: DataFrame, generation: ServiceGeneration = CURRENT
) -> DataFrame:
    """Format the TEST births as client requests: six string features, without label or split."""
    return training_df.filter(col(generation.split_column) == TEST).select(
        "row_id", *(col(name).cast("string") for name in generation.feature_columns)
    )
