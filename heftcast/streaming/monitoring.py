"""Streaming dashboards and alerts whose windowed aggregates are updated as late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, try_divide

from heftcast.functions.times import HOUR, MINUTE, window_start
from heftcast.functions.weights import band_counts
from heftcast.operators import monitoring, responses
from heftcast.operators.monitoring import SERVICE_WINDOW_KEYS, AlertPolicy
from heftcast.sources.tables import SCHEMAS
from heftcast.sources.workspace import Output
from heftcast.streaming.runtime import StreamJob, StreamSettings
from heftcast.streaming.sinks import (
    PartitionSpec,
    ChangelogTable,
    foreach_deduplicated_batch,
)
from heftcast.streaming.windows import IncrementalWindows

_BANDS_SCHEMA = """
    deployed_model_id bigint, window_start timestamp, calls bigint, failed_calls bigint,
    low_calls bigint, normal_calls bigint, high_calls bigint, prediction_sum double,
    mean_prediction double"""
_DASHBOARD_COLUMNS = "request_rate double, error_rate double, mean_p99_ms double"
_COUNT_COLUMNS = "requests bigint, errors_4xx bigint"
_ALERT_COLUMNS = f"{_COUNT_COLUMNS}, error_rate double, error_ratio double"
_LATENESS_COLUMNS = """
    on_time_requests bigint, late_requests bigint, on_time_4xx bigint, late_4xx bigint,
    missed_alert boolean"""


def stream_response_bands(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    period: int = HOUR,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Aggregate decoding failures, weight bands and the mean prediction per deployment and window.

    Results are upserted into `live.response_bands`, so late calls update their window's row.
    Windows are hourly by default.
    """
    job = StreamJob(spark, data_dir, output, stream)
    keys = ["deployed_model_id", "window_start"]
    partition_spec = PartitionSpec.by_time("window_start", period)
    bands_table = ChangelogTable(
        job.workspace, "live.response_bands", _BANDS_SCHEMA, keys, partition_spec
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = batch_df.groupBy(
            keys[0], window_start("ts", period).alias("window_start")
        ).agg(
            count("*").alias("calls"),
            count_if(isnull("prediction")).alias("failed_calls"),
            *band_counts(col("prediction"), "calls"),
            F.sum("prediction").alias("prediction_sum"),
        )
        mean = try_divide("prediction_sum", col("calls") - col("failed_calls"))
        bands_table.append(
            bands_table.added_to(agg_df, batch_id).withColumn("mean_prediction", mean),
            batch_id,
        )

    decoded_df = responses.decode_responses(job.read("predict_calls"))
    calls_df = decoded_df.select("call_id", "ts", "deployed_model_id", "prediction")
    foreach_deduplicated_batch(
        job, bands_table.name, calls_df, "call_id", "ts", process_batch
    )
    job.run()
    return bands_table.read().drop("prediction_sum")


def stream_monitoring_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    period: int = MINUTE,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Compute request rate, 4xx rate and p99 latency for the live dashboard.

    Upserts one row per service and window into `live.dashboard`. All three metrics are exact.
    """
    job = StreamJob(spark, data_dir, output, stream)
    dashboard_table = _create_service_changelog(
        job, "live.dashboard", _DASHBOARD_COLUMNS, period
    )
    windows = IncrementalWindows(job, dashboard_table.name, period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dashboard_table.append(
            monitoring.compute_dashboard_metrics(
                windows.absorb(batch_df, batch_id), period
            ),
            batch_id,
        )

    windows.follow(process_batch)
    job.run()
    return dashboard_table.read()


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    policy: AlertPolicy = AlertPolicy(),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Emit one alert per service and window as soon as its 4xx count exceeds the threshold.

    Subsequent micro-batches update the alert's row in `live.error_alerts` with the latest counts.
    """
    job = StreamJob(spark, data_dir, output, stream)
    counts_table = _create_service_changelog(
        job, "live.request_counts", _COUNT_COLUMNS, policy.period
    )
    alerts_table = _create_service_changelog(
        job, "live.error_alerts", _ALERT_COLUMNS, policy.period
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_df = batch_df.groupBy(*SERVICE_WINDOW_KEYS).agg(
            *monitoring.request_count_aggs()
        )
        totals_df = counts_table.added_to(agg_df, batch_id)
        counts_table.append(totals_df, batch_id)
        # Counts only increase, so alerts are upserted but never need to be retracted.
        alerts_table.append(
            monitoring.error_alerts(totals_df, policy).filter("firing"), batch_id
        )

    log_df = _read_windowed_log(job, policy.period).drop("ts", "revision", "latency_ms")
    foreach_deduplicated_batch(
        job, alerts_table.name, log_df, "request_id", "received_at", process_batch
    )
    job.run()
    return alerts_table.read()


def stream_late_requests(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    limit_seconds: int = 10 * MINUTE,
    policy: AlertPolicy = AlertPolicy(),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Record late requests and report, per window, what a lateness cutoff would have dropped.

    Writes late requests to `live.late_requests` and counts to `live.lateness`. `missed_alert` flags
    windows whose error alert fires only when late requests are included.
    """
    job = StreamJob(spark, data_dir, output, stream)
    lateness_table = _create_service_changelog(
        job, "live.lateness", _LATENESS_COLUMNS, policy.period
    )
    schema = SCHEMAS["request_log"]
    partition_spec = PartitionSpec.by_time("received_at")
    late_requests_table = ChangelogTable(
        job.workspace, "live.late_requests", schema, ["request_id"], partition_spec
    )
    is_late = monitoring.is_late(limit_seconds)
    is_error = monitoring.has_response_class("4xx")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_requests_table.append(batch_df.filter(is_late), batch_id)
        agg_df = batch_df.groupBy(*SERVICE_WINDOW_KEYS).agg(
            count_if(~is_late).alias("on_time_requests"),
            count_if(is_late).alias("late_requests"),
            count_if(~is_late & is_error).alias("on_time_4xx"),
            count_if(is_late & is_error).alias("late_4xx"),
        )
        fires_without_late = policy.too_many_errors(col("on_time_4xx"))
        fires_with_late = policy.too_many_errors(col("on_time_4xx") + col("late_4xx"))
        totals_df = lateness_table.added_to(agg_df, batch_id)
        lateness_table.append(
            totals_df.withColumn("missed_alert", fires_with_late & ~fires_without_late),
            batch_id,
        )

    log_df = _read_windowed_log(job, policy.period)
    foreach_deduplicated_batch(
        job, lateness_table.name, log_df, "request_id", "received_at", process_batch
    )
    job.run()
    return lateness_table.read()


def _read_windowed_log(job: StreamJob, period: int) -> DataFrame:
    return job.read("request_log").withColumn(
        "window_start", window_start("ts", period)
    )


def _create_service_changelog(
    job: StreamJob, name: str, columns_ddl: str, period: int
) -> ChangelogTable:
    schema = f"service_name string, window_start timestamp, {columns_ddl}"
    partition_spec = PartitionSpec.by_time("window_start", period)
    return ChangelogTable(
        job.workspace, name, schema, SERVICE_WINDOW_KEYS, partition_spec
    )
