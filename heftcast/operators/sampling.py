"""Deterministic sampling to an exact maximum row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from heftcast.functions.hashing import SAMPLING_HASH_RANGE, sampling_hash
from heftcast.session import materialize

# Oversample by this many standard deviations, so that the first pass rarely yields too few rows.
_SAFETY_MARGIN = 6


def sample_up_to(rows: DataFrame, cap: int, id_column: str = "row_id") -> DataFrame:
    """Return up to `cap` rows with the smallest hashes, breaking ties by id. Ids must be unique.

    Sorting with a limit would send `cap` rows from every partition to one task. Because hashes
    are uniform, a filter can instead keep just over `cap` rows in total. Only the excess rows,
    a few times the square root of `cap`, are ranked in a single task.
    """
    if cap < 1:
        raise ValueError(f"the cap must be at least 1, not {cap}")
    total_rows = rows.count()
    if total_rows <= cap:
        return rows

    hashed = rows.withColumn("_draw", sampling_hash("cap", col(id_column)))
    target_count = cap + math.ceil(_SAFETY_MARGIN * math.sqrt(cap))
    candidate_count = 0
    while candidate_count < cap:
        threshold = min(
            SAMPLING_HASH_RANGE, SAMPLING_HASH_RANGE * target_count // total_rows
        )
        candidates = materialize(hashed.filter(col("_draw") < threshold))
        target_count = 2 * target_count
        candidate_count = candidates.count()

    sort_columns = ["_draw", id_column]
    tail = (
        candidates.select(sort_columns)
        .orderBy(sort_columns, ascending=False)
        .limit(candidate_count - cap + 1)
    )
    cutoff_hash, cutoff_id = tail.agg(F.min(struct(sort_columns))).first()[0]
    is_included_tie = (col("_draw") == cutoff_hash) & (col(id_column) <= cutoff_id)
    return candidates.filter((col("_draw") < cutoff_hash) | is_included_tie).drop(
        "_draw"
    )
