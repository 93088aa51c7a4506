"""Test streaming jobs with late data, duplicates, small micro-batches, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from heftcast.sources.workspace import Workspace
from heftcast.streaming import latency, monitoring, scoring
from heftcast.streaming.runtime import StreamJob, StreamSettings
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_error_requests,
    query_duckdb,
    collect_as_dicts,
    make_slow_request,
    undo_last_commit,
    make_web_requests,
    write_table,
)

STREAMING_TABLES = (
    "natality",
    "form_requests",
    "predict_calls",
    "explanations",
    "request_log",
)
ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)


def run_with_simulated_crash(spark, job, base_dir):
    """Run a job on shuffled rows in three batches, simulating a crash before the first commit."""
    tables = awkward_tables.build_tables(seed=3)
    data_dir = str(base_dir / "data")
    output_dir = str(base_dir / "output")
    is_live_rollout = job is scoring.stream_score_live_rollout
    streamed_tables = (
        (*STREAMING_TABLES, "endpoints", "deployments")
        if is_live_rollout
        else STREAMING_TABLES
    )
    for table, rows in tables.items():
        write_table(data_dir, table, rows[::3] if table in streamed_tables else rows)
    job(spark, data_dir, output_dir, stream=ONE_FILE_PER_BATCH)
    undo_last_commit(output_dir)
    for batch_index in (1, 2):
        for table in streamed_tables:
            write_table(data_dir, table, tables[table][batch_index::3])
    return (
        collect_as_dicts(job(spark, data_dir, output_dir, stream=ONE_FILE_PER_BATCH)),
        data_dir,
    )


def read_changelog(workspace, table):
    """Return every row ever written to the table's changelog."""
    return workspace.spark.read.parquet(f"{workspace.folder(table)}/rows")


def test_five_hour_late_row_and_its_duplicate_are_counted_once(
    spark, tmp_path, workspace
):
    late_rows = [
        row | {"received_at": timestamp_at(18_000)} for row in make_error_requests(1, 1)
    ]
    for batch_rows in (
        make_error_requests(0, 15),
        make_error_requests(17_000, 16),
        late_rows,
        make_error_requests(90_000, 1) + late_rows,
    ):
        write_table(tmp_path, "request_log", batch_rows)
    alerts_df = monitoring.stream_error_alerts(
        spark, str(tmp_path), workspace, stream=ONE_FILE_PER_BATCH
    )
    assert [row.errors_4xx for row in alerts_df.collect()] == [16, 16]
    assert read_changelog(workspace, "live.error_alerts").count() == 2
    reloaded_df = Workspace(spark, workspace.root).read_table("live.error_alerts")
    assert_same_rows(collect_as_dicts(reloaded_df), collect_as_dicts(alerts_df))


def test_explanations_join_to_calls_regardless_of_event_time_gap(spark, tmp_path):
    write_table(tmp_path, "predict_calls", [{"call_id": -1, "ts": timestamp_at(0)}])
    write_table(tmp_path, "explanations", [{"call_id": 2**62, "ts": timestamp_at(0)}])
    write_table(
        tmp_path, "predict_calls", [{"call_id": 2**62, "ts": timestamp_at(10**8)}]
    )
    write_table(tmp_path, "explanations", [{"call_id": -1, "ts": timestamp_at(10**8)}])
    attributions_df = scoring.stream_attribution_values(
        spark, str(tmp_path), stream=ONE_FILE_PER_BATCH
    )
    assert dict(attributions_df.groupBy("call_id").count().collect()) == {
        -1: 6,
        2**62: 6,
    }


def test_streaming_tables_are_registered_in_catalog(spark, awkward_dir, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "with space"), catalog=True)
    result_df = scoring.stream_score_across_releases(spark, awkward_dir, workspace)
    assert_same_rows(
        collect_as_dicts(spark.table("live.released_forms").drop("ts")),
        collect_as_dicts(result_df),
    )
    quarantine_table = "quarantine.live_released_forms"
    assert_same_rows(
        collect_as_dicts(spark.table(quarantine_table)),
        collect_as_dicts(workspace.read_table(quarantine_table)),
    )


def test_late_requests_are_written_to_side_table(spark, awkward_dir, tmp_path):
    monitoring.stream_late_requests(spark, awkward_dir, str(tmp_path))
    late_requests_sql = "SELECT DISTINCT * FROM request_log WHERE received_at > ts + INTERVAL 10 MINUTES"
    stored_df = Workspace(spark, str(tmp_path)).read_table("live.late_requests")
    assert_same_rows(
        collect_as_dicts(stored_df), query_duckdb(awkward_dir, late_requests_sql)
    )


def test_late_row_retracts_latency_alert_across_day_boundary(spark, tmp_path):
    def ingest_and_get_alert_windows(requests):
        write_table(tmp_path, "request_log", requests)
        alerts_df = latency.stream_latency_alerts(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
        return [row["window_start"] for row in collect_as_dicts(alerts_df)]

    requests_spanning_midnight = make_slow_request(300) + make_slow_request(600)
    assert ingest_and_get_alert_windows(requests_spanning_midnight) == [
        timestamp_at(600)
    ]
    assert (
        ingest_and_get_alert_windows(
            make_web_requests(301, latency_ms=100.0, revision="fast")
        )
        == []
    )


def test_job_restores_session_config_and_leaves_no_active_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    assert monitoring.stream_monitoring_dashboard(spark, empty_dir).isEmpty()
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])


def test_long_running_job_processes_new_files_until_stopped(spark, tmp_path, workspace):
    def wait_for_alerts(expected_count):
        reader = Workspace(spark, workspace.root)
        deadline = time.monotonic() + 120
        while not (
            reader.find(table) and reader.read_table(table).count() == expected_count
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    table = "live.error_alerts"
    stream_settings = StreamSettings(trigger_seconds=1)
    write_table(tmp_path, "request_log", make_error_requests(0, 16))
    with ThreadPoolExecutor(1) as pool:
        job = monitoring.stream_error_alerts
        job_future = pool.submit(
            job, spark, str(tmp_path), workspace, stream=stream_settings
        )
        try:
            wait_for_alerts(1)
            write_table(tmp_path, "request_log", make_error_requests(300, 16))
            wait_for_alerts(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert job_future.result().count() == 2


def test_sink_failure_stops_all_queries(spark, awkward_dir):
    def raise_connection_error(_batch_df, _batch_id):
        raise OSError("lost the connection")

    job = StreamJob(spark, awkward_dir, None, StreamSettings(trigger_seconds=1))
    job.add("live.healthy", job.read("endpoints").writeStream.format("noop"))
    job.add(
        "live.failing",
        job.read("endpoints").writeStream.foreachBatch(raise_connection_error),
    )
    with pytest.raises(StreamingQueryException, match="lost the connection"):
        job.run()
    assert spark.streams.active == []
