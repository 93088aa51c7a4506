"""Request counts and exact p99 latencies per service and window, updated as late rows arrive.

A 99th percentile depends only on the number of latencies and on the highest 1% of them. A busy
series therefore gets a tail threshold (`floor_ms`), and its latencies are split across two
changelog tables: the tail at or above the threshold, and the bulk below it. A batch recomputes only
the series it affects, using their tails. The bulk is read only if enough fast requests arrive to
push the percentile below the threshold.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    percentile_approx,
    when,
    zeroifnull,
)

from heftcast.functions.times import window_start
from heftcast.operators import monitoring
from heftcast.operators.joins import can_broadcast, lookup_join
from heftcast.operators.monitoring import (
    SERIES_KEYS,
    SERVICE_WINDOW_KEYS,
    TAIL_QUANTILE,
)
from heftcast.operators.quantiles import aggregate_with_quantile
from heftcast.session import run_in_parallel, materialize
from heftcast.streaming.runtime import BatchHandler, StreamJob
from heftcast.streaming.sinks import (
    PartitionSpec,
    ChangelogTable,
    foreach_deduplicated_batch,
    null_safe_join,
)

# A series gets its tail threshold from the first batch with at least this many of its latencies.
BUSY_SERIES_THRESHOLD = 200

_FLOOR_QUANTILE, _FLOOR_ACCURACY = 0.95, 200
_SERIES_WINDOW_KEYS = [*SERVICE_WINDOW_KEYS, *SERIES_KEYS]
_WINDOW_KEY_SCHEMA = "service_name string, window_start timestamp"
_SERIES_WINDOW_KEY_SCHEMA = (
    f"{_WINDOW_KEY_SCHEMA}, revision string, response_code_class string"
)
_LATENCY_SCHEMA = f"{_SERIES_WINDOW_KEY_SCHEMA}, request_id bigint, latency_ms double"
_SERIES_SCHEMA = f"{_SERIES_WINDOW_KEY_SCHEMA}, requests bigint, timed bigint, floor_ms double, p99_ms double"
_WINDOW_SCHEMA = (
    f"{_WINDOW_KEY_SCHEMA}, requests bigint, errors_4xx bigint, mean_p99_ms double"
)


class IncrementalWindows:
    """Maintains the `<name>_windows`, `_series`, `_tails` and `_bulk` tables for a request log."""

    def __init__(self, job: StreamJob, name: str, period: int) -> None:
        self._job = job
        self._name = name
        self._period = period
        self.filing = PartitionSpec.by_time("window_start", period)

        def create_table(suffix: str, schema: str, keys: list[str]) -> ChangelogTable:
            return ChangelogTable(
                job.workspace, f"{name}_{suffix}", schema, keys, self.filing
            )

        self.journal = create_table(
            "windows", _WINDOW_SCHEMA, list(SERVICE_WINDOW_KEYS)
        )
        self._series = create_table("series", _SERIES_SCHEMA, _SERIES_WINDOW_KEYS)
        self._tails = create_table(
            "tails", _LATENCY_SCHEMA, [*_SERIES_WINDOW_KEYS, "request_id"]
        )
        self._bulk = create_table(
            "bulk", _LATENCY_SCHEMA, [*_SERIES_WINDOW_KEYS, "request_id"]
        )

    def follow(self, handler: BatchHandler) -> None:
        """Register `handler` for each batch's new requests, in the format `absorb` expects."""
        requests_df = self._job.read("request_log").withColumns(
            {
                "window_start": window_start("ts", self._period),
                "latency_ms": monitoring.finite_latency(),
            }
        )
        # Partition the ids by arrival time so that late requests land in recent partitions.
        foreach_deduplicated_batch(
            self._job, self._name, requests_df, "request_id", "received_at", handler
        )

    def absorb(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge new requests into the stored state and return the updated windows."""
        series_df = self._counted(requests_df, batch_id)
        is_broadcastable = can_broadcast(series_df)

        def join_thresholds(latencies_df: DataFrame) -> DataFrame:
            thresholds_df = series_df.select(*_SERIES_WINDOW_KEYS, "timed", "floor_ms")
            non_null_df = latencies_df.select(
                *_SERIES_WINDOW_KEYS, "request_id", "latency_ms"
            ).dropna(subset="latency_ms")
            return lookup_join(
                non_null_df,
                thresholds_df,
                _SERIES_WINDOW_KEYS,
                "inner",
                small=is_broadcastable,
            )

        is_bulk = (col("latency_ms") < col("floor_ms")).eqNullSafe(True)
        stored_tails_df = self._tails.matching(series_df, batch_id, _SERIES_WINDOW_KEYS)
        incoming_df = requests_df.select(*stored_tails_df.columns)
        p99_df = _add_p99_from_tails(
            series_df,
            join_thresholds(incoming_df.union(stored_tails_df)).filter(~is_bulk),
        )
        missing_p99_df = p99_df.filter((col("timed") > 0) & isnull("p99_ms"))
        if not missing_p99_df.isEmpty():
            incoming_df = materialize(
                incoming_df.union(
                    self._bulk.matching(missing_p99_df, batch_id, _SERIES_WINDOW_KEYS)
                )
            )
            updated_threshold = when(isnotnull("p99_ms"), col("floor_ms"))
            series_df = p99_df.withColumn("floor_ms", updated_threshold).drop("p99_ms")
            p99_df = _add_p99_from_tails(
                series_df,
                join_thresholds(incoming_df.union(stored_tails_df)).filter(~is_bulk),
            )

        stored_series_df = self._series.matching(p99_df, batch_id, SERVICE_WINDOW_KEYS)
        unchanged_df = null_safe_join(
            stored_series_df, p99_df, _SERIES_WINDOW_KEYS, "left_anti"
        )
        updated_df = materialize(
            monitoring.roll_up_series(p99_df.unionByName(unchanged_df))
        )
        writes = [
            (self._tails, join_thresholds(incoming_df).filter(~is_bulk)),
            (self._bulk, join_thresholds(incoming_df).filter(is_bulk)),
            (self._series, p99_df),
            (self.journal, updated_df),
        ]
        spark = requests_df.sparkSession
        run_in_parallel(
            spark,
            lambda write: write[0].append(write[1], batch_id),
            writes,
            len(writes),
        )
        return updated_df.drop("series_count")

    def history(
        self, updated_df: DataFrame, batch_id: int, slots: Collection[int]
    ) -> DataFrame:
        """Return the stored windows of the slots with the batch's updates applied."""
        previous_df = self.journal.before(batch_id, slots)
        return updated_df.unionByName(
            null_safe_join(previous_df, updated_df, SERVICE_WINDOW_KEYS, "left_anti")
        )

    def _counted(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the series in the batch with their updated counts and tail thresholds."""
        latency_count = count("latency_ms")
        threshold = percentile_approx("latency_ms", _FLOOR_QUANTILE, _FLOOR_ACCURACY)
        batch_stats_df = requests_df.groupBy(*_SERIES_WINDOW_KEYS).agg(
            count("*").alias("new_requests"),
            latency_count.alias("new_timed"),
            when(latency_count >= BUSY_SERIES_THRESHOLD, threshold).alias(
                "new_floor_ms"
            ),
        )
        return materialize(
            null_safe_join(
                batch_stats_df,
                self._series.matching(requests_df, batch_id),
                _SERIES_WINDOW_KEYS,
                "left",
            ).select(
                *_SERIES_WINDOW_KEYS,
                (zeroifnull("requests") + col("new_requests")).alias("requests"),
                (zeroifnull("timed") + col("new_timed")).alias("timed"),
                coalesce("floor_ms", "new_floor_ms").alias("floor_ms"),
            )
        )


def shift_slots(slots: Collection[int], offsets: range) -> set[int]:
    """Return every slot shifted by each of the offsets."""
    return {slot + offset for slot in slots for offset in offsets}


def _add_p99_from_tails(series_df: DataFrame, tails_df: DataFrame) -> DataFrame:
    """Add `p99_ms`, which is null where the percentile falls below the series' tail."""
    quantiles_df = aggregate_with_quantile(
        tails_df.drop("floor_ms"),
        [*_SERIES_WINDOW_KEYS, "timed"],
        [],
        value="latency_ms",
        fraction=TAIL_QUANTILE,
        name="p99_ms",
        distinct=True,
        total="timed",
    )
    return materialize(
        null_safe_join(
            series_df, quantiles_df.drop("timed"), _SERIES_WINDOW_KEYS, "left"
        )
    )
