"""Open and close notifications for error and latency alerts, corrected as late data arrives."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from heftcast.functions.times import MINUTE, add_seconds
from heftcast.operators import monitoring
from heftcast.operators.monitoring import AlertPolicy
from heftcast.sources.workspace import Output, Workspace
from heftcast.streaming.runtime import StreamJob, StreamSettings
from heftcast.streaming.sinks import AppendOnlyTable, PartitionSpec, ChangelogTable
from heftcast.streaming.windows import IncrementalWindows, shift_slots

_NOTIFICATIONS_TABLE = "live.alert_notices"
_CLOCK_TABLE = "live.alert_clock"
_NOTIFICATION_KEYS = ["service_name", "policy", "notice", "event_time"]
_NOTIFICATION_SCHEMA = """
    service_name string, policy string, notice string, event_time timestamp, value double,
    sent_at timestamp"""


def stream_alert_notifications(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    policy: AlertPolicy = AlertPolicy(),
    grace_seconds: int = 10 * MINUTE,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Emit a notification as soon as an alert opens or closes.

    An error alert opens in the micro-batch that exceeds the error threshold, even mid-window. A
    latency alert opens once its last breaching window has ended. Either alert closes once the
    window after its last firing window has ended without firing and the grace period has elapsed.
    This also closes alerts for services that stop receiving traffic.

    Late data is never dropped. Updating an old window can emit a delayed notification or retract
    an existing one, so the snapshot of `live.alert_notices` matches the batch job's incidents. Its
    changelog records are the messages to deliver. The job's clock is the maximum `received_at`, so
    future-dated requests do not delay notifications; they are also written to
    `quarantine.postdated_requests`.

    Returns the current notifications, each with its incident's `opened_at` and `peak_value`.
    """
    if grace_seconds < 0:
        raise ValueError("grace_seconds must not be negative")
    job = StreamJob(spark, data_dir, output, stream)
    is_postdated = col("ts") > add_seconds("received_at", grace_seconds)
    AppendOnlyTable(
        job,
        "quarantine.postdated_requests",
        job.read("request_log").filter(is_postdated),
    )

    period = policy.period
    windows = IncrementalWindows(job, _NOTIFICATIONS_TABLE, period)
    partition_spec = PartitionSpec.by_time("event_time", period)
    notifications_table = ChangelogTable(
        job.workspace,
        _NOTIFICATIONS_TABLE,
        _NOTIFICATION_SCHEMA,
        _NOTIFICATION_KEYS,
        partition_spec,
    )
    # Number of later windows that one window can affect: through consecutive breaches, a close
    # notification, and a subsequent open notification that has to wait for that close.
    lookback = policy.earlier_breaches + 2 + math.ceil(grace_seconds / period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_received_at = batch_df.agg(F.max(unix_seconds("received_at"))).first()[0]
        if max_received_at is None:
            return
        previous_time, current_time = _advance_clock(
            job.workspace, batch_id, max_received_at
        )
        updated_df = windows.absorb(batch_df, batch_id)
        recent_slots = range(
            previous_time // period - lookback, current_time // period + 1
        )
        pending_slots = {
            slot for slot in windows.journal.filled_slots() if slot in recent_slots
        }
        affected_slots = shift_slots(
            windows.journal.slots_of(updated_df) | pending_slots, range(lookback + 1)
        )
        history_df = windows.history(
            updated_df, batch_id, shift_slots(affected_slots, range(-lookback, 1))
        )

        clock_ts = timestamp_seconds(lit(current_time))
        firing_df = monitoring.get_firing_windows(history_df, policy)
        due_df = monitoring.build_alert_notifications(firing_df, period, grace_seconds)
        due_df = due_df.filter(col("due_at") <= clock_ts)
        sent_df = notifications_table.before(
            batch_id, affected_slots
        ).withColumnRenamed("value", "sent_value")
        current_df = due_df.join(sent_df, _NOTIFICATION_KEYS, "left").withColumns(
            {
                "value": coalesce("sent_value", "value"),
                "sent_at": coalesce("sent_at", clock_ts),
            }
        )
        notifications_table.reconcile(current_df, batch_id, affected_slots)

    windows.follow(process_batch)
    job.run()
    firing_df = monitoring.get_firing_windows(windows.journal.read(), policy)
    incident_events_df = monitoring.merge_into_incidents(firing_df, period).select(
        "service_name",
        "policy",
        explode(array("opened_at", "closed_at")).alias("event_time"),
        "opened_at",
        "peak_value",
    )
    return notifications_table.read().join(
        incident_events_df, ["service_name", "policy", "event_time"], "left"
    )


def _advance_clock(
    workspace: Workspace, batch_id: int, max_received_at: int
) -> tuple[int, int]:
    """Advance the monotonic clock and return its epoch seconds before and after the batch."""
    commit = workspace.find(_CLOCK_TABLE)
    if commit is None or commit.notes["batch_id"] != batch_id:
        previous_time = commit.notes["now"] if commit else max_received_at
        current_time = max(previous_time, max_received_at)
        commit = workspace.store(
            _CLOCK_TABLE,
            None,
            batch_id=batch_id,
            before=previous_time,
            now=current_time,
        )
    return commit.notes["before"], commit.notes["now"]
