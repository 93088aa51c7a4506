"""Exact and approximate per-group quantiles that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    floor,
    get,
    lit,
    log,
    percentile_approx,
    signum,
    size,
    sort_array,
    when,
)

from heftcast.operators.joins import can_broadcast, lookup_join
from heftcast.session import materialize

# Groups of up to this many rows are sorted in memory. Larger groups use histogram refinement.
SORTED_GROUP_LIMIT = 250_000

# The rank error of an approximate quantile is at most the group size divided by this value.
SKETCH_ACCURACY = 4_000

# The natural log of any positive double lies between -745 and 710. With these bucket counts per
# log unit, a group has at most 2**22 coarse buckets, a coarse bucket at most 2**22 fine buckets,
# and a fine bucket about 2**21 distinct doubles. This bounds the size of every window partition.
_LOGARITHM_SHIFT = 746
_COARSE_STEPS = 2**10
_FINE_STEPS = 2**32


def approx_quantile(value: Column | str, fraction: float) -> Column:
    """Return a bounded-memory aggregate that approximates the quantile with an observed value."""
    return percentile_approx(value, fraction, SKETCH_ACCURACY)


def aggregate_with_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    value: str,
    fraction: float,
    name: str,
    distinct: bool = False,
    total: str | None = None,
) -> DataFrame:
    """Compute `rows.groupBy(keys).agg(*aggregates)` plus an exact, linearly interpolated quantile.

    Spark's `percentile` buffers all of a group's values in one task. To avoid that, an initial job
    computes group sizes. Groups within `SORTED_GROUP_LIMIT` need a single shuffle. Larger groups
    stay distributed: successively finer histograms locate the two values bracketing the quantile.

    Args:
        value: Name of a column of finite doubles or nulls. The quantile ignores nulls.
        fraction: The quantile to compute, from 0 to 1.
        name: Name of the output quantile column.
        distinct: Deduplicate rows on all columns before aggregating.
        total: Key column holding the group's full value count, for when `rows` contains only its
            top values. The quantile is null if it falls below those values.
    """

    def quantile_rank(count: Column) -> Column:
        """Return the quantile's zero-based fractional rank among `count` sorted values."""
        if total is None:
            return (count - 1) * float(fraction)
        rank = (col(total) - 1) * float(fraction) - (col(total) - count)
        return when(rank >= 0, rank)

    group_sizes_df = rows.groupBy(*keys).count()
    hot_keys_df = materialize(
        group_sizes_df.filter(col("count") > SORTED_GROUP_LIMIT).drop("count")
    )
    if hot_keys_df.isEmpty():
        return _quantile_by_sorting(
            rows, keys, aggregates, value, quantile_rank, name, distinct
        )

    small = can_broadcast(hot_keys_df)
    non_skewed_df = lookup_join(rows, hot_keys_df, keys, "left_anti", small=small)
    skewed_df = lookup_join(rows, hot_keys_df, keys, "left_semi", small=small)
    if distinct:
        skewed_df = skewed_df.distinct()
    quantiles_df = _quantile_by_histograms(
        skewed_df, keys, value, quantile_rank, name, small
    )
    aggregated_df = (
        skewed_df.groupBy(*keys).agg(*aggregates) if aggregates else hot_keys_df
    )
    return _quantile_by_sorting(
        non_skewed_df, keys, aggregates, value, quantile_rank, name, distinct
    ).unionByName(lookup_join(aggregated_df, quantiles_df, keys, small=small))


def compute_lower_medians(
    counts_df: DataFrame, columns: Sequence[str], weight: str
) -> dict[str, int]:
    """Return the weighted lower median of each integer column, or an empty dict for empty input.

    Args:
        counts_df: Pre-aggregated rows, with each row's frequency in the `weight` column.
    """
    value_counts_df = (
        counts_df.unpivot(weight, list(columns), "_column", "_value")
        .groupBy("_column", "_value")
        .agg(F.sum(weight).alias("_size"))
    )
    column_window = Window.partitionBy("_column")
    reaches_median = 2 * F.sum("_size").over(column_window.orderBy("_value")) >= F.sum(
        "_size"
    ).over(column_window)
    upper_half_df = value_counts_df.withColumn("_reached", reaches_median).filter(
        "_reached"
    )
    medians = dict(upper_half_df.groupBy("_column").agg(F.min("_value")).collect())
    return {name: medians[name] for name in columns if name in medians}


def _quantile_by_sorting(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    value: str,
    rank_fn: Callable[[Column], Column],
    name: str,
    distinct: bool,
) -> DataFrame:
    if distinct:
        # Duplicates share their group keys, so one shuffle serves deduplication and aggregation.
        rows = rows.repartition(*keys).distinct()
    grouped_df = rows.groupBy(*keys).agg(
        *aggregates, sort_array(collect_list(value)).alias("_all")
    )
    rank = rank_fn(size("_all"))
    lower = get("_all", floor(rank).cast("int"))
    upper = get("_all", ceil(rank).cast("int"))
    return grouped_df.withColumn(name, _interpolate(lower, upper, rank)).drop("_all")


def _quantile_by_histograms(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    rank_fn: Callable[[Column], Column],
    name: str,
    small: bool,
) -> DataFrame:
    """Find each group's quantile by narrowing to at most two coarse buckets, fine buckets, then values."""
    rows = rows.select(
        *keys, value, _bucket_index(value, _COARSE_STEPS).alias("_coarse")
    )
    histogram_df = rows.groupBy(*keys, "_coarse").agg(F.count(value).alias("_size"))
    group_size = F.sum("_size").over(Window.partitionBy(*keys))
    initial_cols = {"_position": rank_fn(group_size), "_before": lit(0)}
    coarse_buckets_df = _filter_quantile_buckets(
        histogram_df.withColumns(initial_cols), keys, "_coarse"
    )

    value_counts_df = (
        lookup_join(rows, coarse_buckets_df, [*keys, "_coarse"], "inner", small=small)
        .groupBy(*keys, "_position", "_before", value)
        .agg(F.count(value).alias("_size"))
        .withColumn("_fine", _bucket_index(value, _FINE_STEPS))
    )
    histogram_df = value_counts_df.groupBy(*keys, "_position", "_before", "_fine").agg(
        F.sum("_size").alias("_size")
    )
    fine_buckets_df = _filter_quantile_buckets(histogram_df, keys, "_fine")

    candidates_df = lookup_join(
        value_counts_df.drop("_position", "_before"),
        fine_buckets_df,
        [*keys, "_fine"],
        "inner",
        small=small,
    )
    quantile = _interpolate(F.min(value), F.max(value), first("_position"))
    return (
        _filter_quantile_buckets(candidates_df, keys, value)
        .groupBy(*keys)
        .agg(quantile.alias(name))
    )


def _filter_quantile_buckets(
    histogram_df: DataFrame, keys: Sequence[str], bucket_col: str
) -> DataFrame:
    """Keep the buckets that contain the floor or ceiling of the target rank `_position`.

    On input, `_before` is the number of values in the group that precede the parent bucket. On
    output, it is the number that precede the retained bucket.
    """
    parent_window = Window.partitionBy(*keys, "_before").orderBy(bucket_col)
    offset = col("_before")
    bucket_size = col("_size")
    rank = col("_position")
    return (
        histogram_df.filter(bucket_size > 0)
        .withColumn(
            "_before", offset + F.sum(bucket_size).over(parent_window) - bucket_size
        )
        .filter((offset <= ceil(rank)) & (offset + bucket_size > floor(rank)))
        .select(*keys, bucket_col, "_position", "_before")
    )


def _bucket_index(value: str, buckets_per_log_unit: int) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Zero and null map to bucket 0."""
    magnitude = floor((log(F.abs(value)) + _LOGARITHM_SHIFT) * buckets_per_log_unit)
    return coalesce(signum(value).cast("long") * magnitude, lit(0))


def _interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    return lower + (upper - lower) * (rank - floor(rank))
