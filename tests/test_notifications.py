"""Tests for alert open/close notifications, incrementally and against the batch job's incidents."""

import pytest

from heftcast.plans.monitoring_sql import INCIDENTS
from heftcast.sources.workspace import Workspace
from heftcast.streaming.notifications import stream_alert_notifications
from heftcast.streaming.runtime import StreamSettings
from tests.support import (
    START_TIME,
    timestamp_at,
    make_error_requests,
    query_duckdb,
    collect_as_dicts,
    make_slow_request,
    undo_last_commit,
    make_web_requests,
    write_in_parts,
    write_table,
)

SECONDS_PER_YEAR = 365 * 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a file of requests, restart the job and return the retracted and new notifications."""
    previous = []

    def run(requests):
        write_table(tmp_path, "request_log", requests)
        notifications_df = stream_alert_notifications(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        current = [
            (
                row["policy"],
                row["notice"],
                (row["event_time"] - START_TIME).total_seconds(),
            )
            for row in collect_as_dicts(notifications_df.orderBy("event_time"))
        ]
        changes = [
            ("withdrawn", *notification[1:])
            for notification in previous
            if notification not in current
        ]
        changes += [
            notification for notification in current if notification not in previous
        ]
        previous[:] = current
        return changes

    return run


def make_other_service_requests(offset_seconds):
    return make_web_requests(offset_seconds, service_name="other")


def test_error_alert_opens_immediately_and_closes_after_finalized_healthy_window(
    deliver, tmp_path
):
    errors_at_threshold = make_error_requests(10, 15)
    assert deliver(errors_at_threshold + errors_at_threshold) == []
    assert deliver(errors_at_threshold[:3] + make_error_requests(20, 1)) == [
        ("error", "open", 0)
    ]
    undo_last_commit(tmp_path / "output")
    # The window at 300s looks healthy until late errors merge the firing windows on either side.
    assert deliver(make_error_requests(610, 16)) == []
    assert (
        deliver(make_error_requests(310, 16) + make_other_service_requests(1_799)) == []
    )
    assert deliver(make_other_service_requests(1_800)) == [("error", "close", 900)]


def test_latency_alert_opens_after_second_window_ends(deliver):
    slow_requests = make_web_requests(300, latency_ms=2_000.4) + make_web_requests(
        600, latency_ms=2_000.4
    )
    assert deliver(slow_requests) == []
    assert deliver(make_other_service_requests(900)) == [("latency", "open", 600)]
    assert deliver(make_error_requests(3_000, 16)) == [
        ("latency", "close", 900),
        ("error", "open", 3_000),
    ]


def test_rows_five_hours_late_emit_and_retract_notifications(deliver):
    on_time_rows = (
        make_error_requests(0, 15)
        + make_slow_request(3_000)
        + make_slow_request(3_300)
        + make_other_service_requests(9_000)
    )
    assert deliver(on_time_rows) == [
        ("latency", "open", 3_300),
        ("latency", "close", 3_600),
    ]
    late_rows = [
        row | {"received_at": timestamp_at(21_600)}
        for row in make_error_requests(1, 1) + make_slow_request(3_600)
    ]
    assert deliver(late_rows) == [
        ("withdrawn", "close", 3_600),
        ("error", "open", 0),
        ("error", "close", 300),
        ("latency", "close", 3_900),
    ]


@pytest.mark.parametrize(
    "received", [0, SECONDS_PER_YEAR], ids=["the app's clock", "the log's clock too"]
)
def test_future_dated_row_does_not_suppress_alerts(spark, deliver, tmp_path, received):
    assert (
        deliver(
            [
                row | {"received_at": timestamp_at(received)}
                for row in make_other_service_requests(SECONDS_PER_YEAR)
            ]
        )
        == []
    )
    assert deliver(make_error_requests(10, 500))[0] == ("error", "open", 0)
    quarantined_df = Workspace(spark, f"{tmp_path}/output").read_table(
        "quarantine.postdated_requests"
    )
    assert quarantined_df.count() == (received == 0)


def test_micro_batch_replay_matches_batch_job_incidents(spark, sample_dir, tmp_path):
    log_rows = query_duckdb(sample_dir, "FROM request_log")
    flush_offset_seconds = (
        max(row["ts"] for row in log_rows) - START_TIME
    ).total_seconds() + 3_600
    write_in_parts(
        tmp_path,
        "request_log",
        log_rows + make_other_service_requests(flush_offset_seconds),
        16,
    )
    output_dir = tmp_path / "output"
    stream_settings = StreamSettings(files_per_batch=1)
    notifications = collect_as_dicts(
        stream_alert_notifications(
            spark, str(tmp_path), str(output_dir), stream=stream_settings
        )
    )

    def incident_key(row):
        return row["service_name"], row["policy"], row["opened_at"]

    incidents = {incident_key(row): row for row in query_duckdb(sample_dir, INCIDENTS)}
    assert len(notifications) == 2 * len(incidents)
    assert len({(incident_key(row), row["notice"]) for row in notifications}) == len(
        notifications
    )
    for notification in notifications:
        incident = incidents[incident_key(notification)]
        time_column = "opened_at" if notification["notice"] == "open" else "closed_at"
        assert notification["event_time"] == incident[time_column]
        assert notification["peak_value"] == pytest.approx(
            incident["peak_value"], rel=1e-9
        )
    assert len({notification["sent_at"] for notification in notifications}) > 8
    assert not list(output_dir.glob("**/_checkpoint/state"))


def test_empty_log_emits_no_notifications(spark, empty_dir):
    assert stream_alert_notifications(spark, empty_dir).isEmpty()
