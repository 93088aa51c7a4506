"""Streaming alert for sustained high latency, with exact results under late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heftcast.operators import monitoring
from heftcast.operators.monitoring import SERVICE_WINDOW_KEYS, AlertPolicy
from heftcast.sources.workspace import Output
from heftcast.streaming.runtime import StreamJob, StreamSettings
from heftcast.streaming.sinks import ChangelogTable
from heftcast.streaming.windows import IncrementalWindows, shift_slots

_ALERTS_TABLE = "live.latency_alerts"
_ALERT_SCHEMA = """
    service_name string, window_start timestamp, mean_p99_ms double, previous_mean_p99_ms double"""


def stream_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    policy: AlertPolicy = AlertPolicy(),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain one alert per service and window whose exact p99 latency is persistently too high.

    Each micro-batch re-evaluates the windows it updated and any later windows whose lookback
    includes them, so late data can raise or retract an alert in `live.latency_alerts`.
    """
    job = StreamJob(spark, data_dir, output, stream)
    windows = IncrementalWindows(job, _ALERTS_TABLE, policy.period)
    alerts_table = ChangelogTable(
        job.workspace, _ALERTS_TABLE, _ALERT_SCHEMA, SERVICE_WINDOW_KEYS, windows.filing
    )
    lookback = max(policy.earlier_breaches, 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = windows.absorb(batch_df, batch_id)
        affected_slots = shift_slots(
            alerts_table.slots_of(updated_df), range(lookback + 1)
        )
        history_df = windows.history(
            updated_df, batch_id, shift_slots(affected_slots, range(-lookback, 1))
        )
        firing_df = monitoring.latency_alerts(history_df, policy).filter("firing")
        firing_df = firing_df.withColumn("mean_p99_ms", monitoring.rounded_latency())
        alerts_table.reconcile(firing_df, batch_id, affected_slots)

    windows.follow(process_batch)
    job.run()
    return alerts_table.read()
