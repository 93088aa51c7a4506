"""Lookup joins that handle skewed join keys with broadcasting or salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import AtomicType

from heftcast.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 64
MAX_HOT_KEYS = 1_000

_BYTES_PER_FIELD = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the in-memory size by running one Spark job over the data."""
    text_bytes = octet_length(struct("*").cast("string"))
    return (
        df.agg(F.sum(text_bytes + _BYTES_PER_FIELD * len(df.columns))).first()[0] or 0
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def split_for_broadcast(df: DataFrame, key: str) -> list[DataFrame]:
    """Hash-partition the DataFrame by `key` into enough chunks to bring each to broadcast size."""
    num_chunks = estimate_size_bytes(df) // BROADCAST_LIMIT_BYTES + 1
    return [
        df.filter(pmod(F.hash(key), lit(num_chunks)) == chunk_id)
        for chunk_id in range(num_chunks)
    ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join batch or streaming `rows` to a static lookup table using null-safe key equality.

    A small lookup table is broadcast to avoid shuffling `rows`. Otherwise, each hot key is salted
    across `NUM_SALT_BUCKETS` buckets, and its lookup rows are replicated to every bucket.

    Args:
        on: Join key columns present on both sides. All other column names must be distinct.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        where: An additional join condition, such as a range predicate.
        small: The result of `can_broadcast(lookup_df)`, if the caller already has it.
    """
    key_aliases = {key: f"_table_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    if where is not None:
        join_conditions.append(where)
    if small is None:
        lookup_df = materialize(lookup_df)
        small = can_broadcast(lookup_df)
    if small:
        lookup_df = broadcast(lookup_df)
    else:
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, on)
        join_conditions.append(col("_salt") == col("_table_salt"))
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    )
    return joined_df.drop("_salt", "_table_salt", *key_aliases.values())


def join_with_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys while allowing AQE skew join optimization.

    Spark only splits skewed partitions if both join sides come directly from a shuffle. Without
    the rebalance hint, the aggregation would run in the join's stage and prevent that.
    """
    return rows.join(aggregate_df.hint("rebalance"), on, how)


def compute_on_distinct(
    rows: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct values of `columns` and join the derived columns back.

    Useful when `transform` is expensive and the inputs have low cardinality, as form responses
    do: its cost then depends on the number of distinct combinations rather than the row count.
    """
    return lookup_join(
        rows, transform(rows.select(*columns).distinct()), columns, "inner"
    )


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the most frequent join keys, or all keys for a stream, where they cannot be counted."""
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    if rows.isStreaming:
        num_salts = lit(NUM_SALT_BUCKETS)
    else:
        key_counts_df = rows.groupBy(*on).agg(count("*").alias("_hot"))
        hot_keys_df = materialize(
            key_counts_df.orderBy(desc("_hot")).limit(MAX_HOT_KEYS)
        )
        rows, lookup_df = (
            lookup_join(df, hot_keys_df, on, small=True) for df in (rows, lookup_df)
        )
        num_salts = when(isnull("_hot"), 1).otherwise(NUM_SALT_BUCKETS)
    replicated_df = lookup_df.withColumn(
        "_table_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # The partition ID spreads exact duplicates across salts and is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    return salted_df.drop("_hot"), replicated_df.drop("_hot").hint("merge")
