"""Global cumulative sums that avoid shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from heftcast.session import materialize


def with_cumulative_offset(
    df: DataFrame, order_cols: Sequence[str], size: Column
) -> DataFrame:
    """Add `position`, the sum of `size` over all preceding rows. `order_cols` must have no ties.

    Rows are range-partitioned and summed within each partition. Only the partition totals pass
    through a single task, which computes the partition offsets that are then broadcast.
    """
    partitioned_df = df.repartitionByRange(*order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = partitioned_df.groupBy("_range").agg(F.sum(size).alias("_size"))
    offsets_df = totals_df.select(
        "_range", F.sum("_size").over(preceding_rows.orderBy("_range")).alias("_start")
    )
    local_offset = F.sum(size).over(
        preceding_rows.partitionBy("_range").orderBy(*order_cols)
    )
    global_offset = zeroifnull("_start") + zeroifnull(local_offset)
    result_df = partitioned_df.join(broadcast(offsets_df), "_range").withColumn(
        "position", global_offset
    )
    return result_df.drop("_range", "_start")
