"""Compute Shapley values against a baseline for any model that can score a DataFrame.

Both methods explode each instance into coalition rows that mix its feature values with the
baseline's, score them like ordinary rows and aggregate the predictions. An instance's coalition
rows are generated in one partition, so they are summed within the task and never shuffled. The
output follows the schema described in `heftcast.operators.attributions`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    col,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

# Adds `prediction` to rows that have the feature columns, and keeps all other columns.
Scorer = Callable[[DataFrame], DataFrame]

MAX_EXACT_FEATURES = 12


def exact_shapley(
    instances: DataFrame, scorer: Scorer, baseline: Mapping[str, int]
) -> DataFrame:
    """Compute exact Shapley values for distinct rows by scoring all 2**n feature coalitions.

    Args:
        instances: Rows with a column for each feature of the baseline. Other columns are kept.
        baseline: The value that each feature takes when it is absent from a coalition.
    """
    num_features = len(baseline)
    if num_features > MAX_EXACT_FEATURES:
        raise ValueError(
            f"{num_features} features are too many for exact values; use sampled_shapley"
        )
    coalition = col("_coalition")
    prediction = col("prediction")
    mask = {name: getbit(coalition, lit(bit)) == 1 for bit, name in enumerate(baseline)}

    # A coalition's prediction is added for each member, weighted by the probability that it joins
    # last, and subtracted for each non-member, weighted by the probability that it joins next.
    shapley_weights = [
        1 / (num_features * math.comb(num_features - 1, k)) for k in range(num_features)
    ]
    coalition_size = bit_count(coalition)
    weighted_predictions = {
        "_for_member": prediction * lit([0.0, *shapley_weights])[coalition_size],
        "_for_outsider": -prediction * lit([*shapley_weights, 0.0])[coalition_size],
    }

    def compute_attribution(name: str) -> Column:
        total = F.sum(
            when(mask[name], col("_for_member")).otherwise(col("_for_outsider"))
        )
        return (
            when(col(_instance_column_name(name)) == baseline[name], 0.0)
            .otherwise(total)
            .alias(name)
        )

    # Each instance explodes into many rows, so Spark must not size partitions by input bytes.
    num_partitions = instances.sparkSession.sparkContext.defaultParallelism
    stashed = _stash_feature_columns(instances, baseline)
    full_coalition = 2**num_features - 1
    coalitions = stashed.repartition(num_partitions, *stashed.columns).withColumn(
        "_coalition", explode(sequence(lit(0), lit(full_coalition)))
    )
    explained = (
        scorer(_apply_coalition_mask(coalitions, baseline, mask))
        .withColumns(weighted_predictions)
        .groupBy(*stashed.columns)
        .agg(
            F.max(when(coalition == 0, prediction)).alias("baseline_output"),
            F.max(when(coalition == full_coalition, prediction)).alias("prediction"),
            struct(*map(compute_attribution, baseline)).alias("attributions"),
        )
    )
    return _restore_feature_columns(explained, baseline)


def sampled_shapley(
    instances: DataFrame,
    scorer: Scorer,
    baseline: Mapping[str, int],
    *,
    key: str,
    paths: int,
    seed: int = 0,
) -> DataFrame:
    """Estimate Shapley values by adding features one at a time in random permutations.

    The cost per instance grows with `paths` times the number of features, not exponentially
    (Strumbelj and Kononenko, 2014). Permutations are derived from a hash of the instance's `key`,
    so results are deterministic across reruns and task retries.

    Args:
        instances: Distinct rows with the key and a column for each feature of the baseline.
    """
    if paths < 1:
        raise ValueError(f"paths must be at least 1, not {paths}")
    step = col("_step")
    prediction = col("prediction")
    # Store the feature's index in the low bits of its sort key, so that sort keys never tie.
    index_bits = len(baseline).bit_length()
    sort_keys = [
        shiftleft(xxhash64(key, "_path", lit(index), lit(seed)), index_bits) + index
        for index in range(len(baseline))
    ]
    positions = {
        _permutation_column_name(name): array_position("_order", col("_lots")[index])
        for index, name in enumerate(baseline)
    }

    def compute_attribution(name: str) -> Column:
        position = col(_permutation_column_name(name))
        signed_prediction = when(step == position, prediction).when(
            step == position - 1, -prediction
        )
        return (F.sum(signed_prediction) / paths).alias(name)

    stashed = _stash_feature_columns(instances, baseline)
    steps = (
        stashed.withColumn("_path", explode(sequence(lit(1), lit(paths))))
        .withColumn("_lots", array(*sort_keys))
        .withColumn("_order", sort_array("_lots"))
        .withColumns(positions)
        .withColumn("_step", explode(sequence(lit(0), lit(len(baseline)))))
    )
    explained = (
        scorer(
            _apply_coalition_mask(
                steps,
                baseline,
                {
                    name: col(_permutation_column_name(name)) <= step
                    for name in baseline
                },
            )
        )
        .groupBy(*stashed.columns)
        .agg(
            F.max(when(step == 0, prediction)).alias("baseline_output"),
            F.max(when(step == len(baseline), prediction)).alias("prediction"),
            struct(*map(compute_attribution, baseline)).alias("attributions"),
        )
    )
    return _restore_feature_columns(explained, baseline)


def _instance_column_name(feature: str) -> str:
    return f"_own_{feature}"


def _permutation_column_name(feature: str) -> str:
    return f"_turn_{feature}"


def _stash_feature_columns(df: DataFrame, baseline: Mapping[str, int]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: _instance_column_name(name) for name in baseline}
    )


def _restore_feature_columns(df: DataFrame, baseline: Mapping[str, int]) -> DataFrame:
    return df.withColumnsRenamed(
        {_instance_column_name(name): name for name in baseline}
    )


def _apply_coalition_mask(
    df: DataFrame, baseline: Mapping[str, int], mask: Mapping[str, Column]
) -> DataFrame:
    """Set each feature to the instance's value where its mask is true, else the baseline value."""
    return df.withColumns(
        {
            name: when(mask[name], col(_instance_column_name(name))).otherwise(
                baseline_value
            )
            for name, baseline_value in baseline.items()
        }
    )
