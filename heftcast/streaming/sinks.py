"""Idempotent streaming sinks: a batch that is retried after a failure is never applied twice.

Other applications can read either table type by name with `Workspace.read_table`.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from heftcast.functions.times import HOUR, MINUTE, window_index
from heftcast.session import create_empty_df, run_in_parallel, materialize
from heftcast.sources.workspace import (
    Workspace,
    changelog_to_snapshot,
    build_changelog_schema,
)
from heftcast.streaming.runtime import BatchHandler, StreamJob

_ROWS_PER_FILE = 2_000_000
_PARTITIONS_PER_TASK = 8


class AppendOnlyTable:
    """A Parquet table to which a job appends every row of a stream exactly once."""

    def __init__(
        self,
        job: StreamJob,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._workspace = job.workspace
        self._name = name
        writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
        job.add(
            name, writer.option("path", job.workspace.growing_table(name, rows.schema))
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._workspace.read_table(self._name)


@dataclass(frozen=True)
class PartitionSpec:
    """Changelog partitioning: each row maps to a `slot`, and adjacent slots share a partition."""

    slot: Column
    slots_per_folder: int

    @classmethod
    def by_time(cls, column: str, period: int = 5 * MINUTE) -> PartitionSpec:
        """Use one slot per time window and roughly one partition per hour."""
        return cls(window_index(column, period), max(1, HOUR // period))

    @classmethod
    def by_id(cls, column: str) -> PartitionSpec:
        """Co-locate adjacent ids, keeping the number of slots bounded for any id range."""
        return cls(pmod(shiftright(column, 12), lit(2**16)), 2**8)


class ChangelogTable:
    """A keyed table stored as an append-only Parquet changelog.

    Each change carries its `batch_id` and a `withdrawn` tombstone flag, and the latest change per
    key wins. A batch reads only changes from earlier batches, so a retry appends the same changes
    again and is idempotent.

    Args:
        partition_spec: Must map all versions of a key to the same slot.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_spec: PartitionSpec,
    ) -> None:
        self.name, self.keys = name, list(keys)
        self._workspace = workspace
        self._filing = partition_spec
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._location = workspace.growing_table(name, self._schema, keys)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._workspace.read_table(self.name)

    def slots_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct slots that the rows map to."""
        return {slot for (slot,) in rows.select(self._filing.slot).distinct().collect()}

    def filled_slots(self) -> list[int]:
        """Return every slot of the existing partitions. Some may be empty."""
        num_slots = self._filing.slots_per_folder
        return [
            partition * num_slots + offset
            for partition in self._folders()
            for offset in range(num_slots)
        ]

    def before(self, batch_id: int, slots: Collection[int]) -> DataFrame:
        """Return the snapshot of the slots before the batch, reading only their partitions."""
        return changelog_to_snapshot(self._changes(batch_id, slots), self.keys)

    def matching(
        self, rows: DataFrame, batch_id: int, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the pre-batch rows that match `rows` on the table keys, or on the `on` columns."""
        changes_df = self._changes_near(rows, batch_id)
        keys_df = rows.select(*(on or self.keys)).distinct()
        return changelog_to_snapshot(
            null_safe_join(changes_df, keys_df, keys_df.columns, "left_semi"), self.keys
        )

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Drop exact duplicates and rows whose key an earlier batch has already written."""
        changes_df = self._changes_near(rows, batch_id)
        return materialize(
            null_safe_join(rows.distinct(), changes_df, self.keys, "left_anti")
        )

    def added_to(self, sums_df: DataFrame, batch_id: int) -> DataFrame:
        """Return running totals: the batch's per-key sums plus the stored sums for those keys."""
        if not self._folders():
            return materialize(sums_df)
        combined_df = sums_df.unionByName(
            self.matching(sums_df, batch_id).select(*sums_df.columns)
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in sums_df.columns if name not in self.keys
        ]
        return materialize(combined_df.groupBy(*self.keys).agg(*sum_exprs))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert the rows. They are evaluated twice, so they should be materialized."""
        partition_col = floor(col("slot") / self._filing.slots_per_folder)
        withdrawn = col("withdrawn") if "withdrawn" in rows.columns else lit(False)
        changes_df = rows.withColumns(
            {"batch_id": lit(batch_id), "withdrawn": withdrawn}
        )
        changes_df = changes_df.to(build_changelog_schema(self._schema))
        changes_df = changes_df.withColumn("slot", self._filing.slot).withColumn(
            "folder", partition_col
        )
        row_counts = [
            count for _, count in changes_df.groupBy("folder").count().collect()
        ]
        if not row_counts:
            return
        num_tasks = (
            sum(row_counts) // _ROWS_PER_FILE
            + len(row_counts) // _PARTITIONS_PER_TASK
            + 1
        )
        file_bucket = pmod(
            xxhash64(*self.keys), lit(max(row_counts) // _ROWS_PER_FILE + 1)
        )
        output_df = changes_df.repartition(num_tasks, "folder", file_bucket)
        output_df = output_df.sortWithinPartitions("folder", "slot", *self.keys)
        output_df.write.mode("append").partitionBy("folder").parquet(self._location)

    def reconcile(
        self, desired_df: DataFrame, batch_id: int, slots: Collection[int]
    ) -> None:
        """Replace the contents of the slots with `desired_df`, appending only the differences."""
        desired_df = materialize(
            self.within(desired_df, slots).select(*self._schema.names)
        )
        existing_df = self.before(batch_id, slots)
        deletes_df = null_safe_join(existing_df, desired_df, self.keys, "left_anti")
        upserts_df = desired_df.subtract(existing_df).withColumn(
            "withdrawn", lit(False)
        )
        self.append(
            materialize(
                upserts_df.union(deletes_df.withColumn("withdrawn", lit(True)))
            ),
            batch_id,
        )

    def within(self, rows: DataFrame, slots: Collection[int]) -> DataFrame:
        """Filter the rows to those that map to the given slots."""
        return (
            rows.withColumn("slot", self._filing.slot)
            .filter(_slot_filter(slots))
            .drop("slot")
        )

    def _changes_near(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return self._changes(batch_id, self.slots_of(rows) if self._folders() else ())

    def _changes(self, batch_id: int, slots: Collection[int]) -> DataFrame:
        spark = self._workspace.spark
        schema = build_changelog_schema(self._schema)
        partitions = {
            slot // self._filing.slots_per_folder for slot in slots
        } & self._folders()
        if not partitions:
            return create_empty_df(spark, schema)
        paths = [
            f"{self._location}/folder={partition}" for partition in sorted(partitions)
        ]
        changes_df = spark.read.schema(schema.add("slot", "long")).parquet(*paths)
        return changes_df.filter(
            (col("batch_id") < batch_id) & _slot_filter(slots)
        ).drop("slot")

    def _folders(self) -> set[int]:
        names = self._workspace.files.children(self._location)
        return {
            int(name.removeprefix("folder="))
            for name in names
            if name.startswith("folder=")
        }


def foreach_deduplicated_batch(
    job: StreamJob,
    name: str,
    rows: DataFrame,
    key: str,
    time_column: str,
    handler: BatchHandler,
) -> None:
    """Register a handler that processes each id exactly once, however late or often it arrives.

    Rows that share an id must be exact duplicates. They then share a timestamp too, so a batch only
    needs to look up its ids in the matching time slots of `<name>_ids`.
    """
    schema = rows.select(key, time_column).schema
    seen_ids = ChangelogTable(
        job.workspace, f"{name}_ids", schema, [key], PartitionSpec.by_time(time_column)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = seen_ids.unseen(batch_df, batch_id)
        run_in_parallel(
            new_df.sparkSession,
            lambda step: step(new_df, batch_id),
            [handler, seen_ids.append],
            2,
        )

    job.for_each_batch(name, rows, process_batch)


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, keeping only the left side's join key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _slot_filter(slots: Collection[int]) -> Column:
    return expr(f"slot IN ({', '.join(map(str, sorted(slots))) or 'NULL'})")
