"""Jobs that aggregate the request log into dashboard time series, alerts and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heftcast.functions.times import HOUR, MINUTE
from heftcast.operators import monitoring
from heftcast.operators.monitoring import SERVICE_WINDOW_KEYS, AlertPolicy
from heftcast.sources.tables import scan_table
from heftcast.sources.workspace import Output, Workspace


def monitoring_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    log: str = "request_log",
    period: int = MINUTE,
    service: str | None = None,
) -> DataFrame:
    """Build time series of request rate, 4xx rate and p99 latency, for one service or for all.

    Overwrites `monitoring.dashboard`, with one row per service and window that has requests.
    """
    requests_df = scan_table(spark, data_dir, "request_log", stored_as=log)
    if service is not None:
        requests_df = requests_df.filter(col("service_name") == service)
    windows_df = monitoring.roll_up_series(
        monitoring.aggregate_series_exact(requests_df, period)
    )
    metrics_df = monitoring.compute_dashboard_metrics(windows_df, period)
    return Workspace.open(spark, output).replace_table(
        "monitoring.dashboard", metrics_df
    )


def error_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Evaluate the 4xx error rate alert for each window.

    Returns all windows that have requests. The firing ones overwrite `monitoring.error_alerts`.
    """
    counts_df = monitoring.count_requests_by_window(
        scan_table(spark, data_dir, "request_log"), policy.period
    )
    evaluated_df = monitoring.error_alerts(counts_df, policy)
    return _store_alerts(Workspace.open(spark, output), "error", evaluated_df)


def latency_alerts(
    spark: SparkSession,
    data_dir: str,
    output: Output = None,
    *,
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Evaluate the sustained tail latency alert for each window.

    Returns all windows that have requests. The firing ones overwrite `monitoring.latency_alerts`.
    """
    evaluated_df = monitoring.latency_alerts(
        _load_service_windows(spark, data_dir, policy), policy
    ).select(*SERVICE_WINDOW_KEYS, "series_count", "mean_p99_ms", "breaching", "firing")
    return _store_alerts(Workspace.open(spark, output), "latency", evaluated_df)


def alert_incidents(
    spark: SparkSession, data_dir: str, *, policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Merge each alert's consecutive firing windows into incidents with start, end and peak.

    A window that is not firing, or has no requests, closes the incident.
    """
    firing_df = monitoring.get_firing_windows(
        _load_service_windows(spark, data_dir, policy), policy
    )
    return monitoring.merge_into_incidents(firing_df, policy.period)


def revision_health(
    spark: SparkSession,
    data_dir: str,
    *,
    slow_ms: float = AlertPolicy.latency_threshold_ms,
) -> DataFrame:
    """Summarize traffic, error ratios and tail latency per service and revision."""
    return monitoring.revision_health(
        scan_table(spark, data_dir, "request_log"), slow_ms
    )


def approx_latency_p99(
    spark: SparkSession, data_dir: str, *, period: int = HOUR
) -> DataFrame:
    """Estimate p99 latency per series and window (hourly by default) in one bounded-memory pass.

    The estimate is an observed latency whose rank is within 0.1% of the exact p99 rank.
    """
    return monitoring.aggregate_series_approx(
        scan_table(spark, data_dir, "request_log"), period
    )


def _load_service_windows(
    spark: SparkSession, data_dir: str, policy: AlertPolicy
) -> DataFrame:
    series_df = monitoring.aggregate_series_exact(
        scan_table(spark, data_dir, "request_log"), policy.period
    )
    return monitoring.roll_up_series(series_df)


def _store_alerts(
    workspace: Workspace, alert_type: str, evaluated_df: DataFrame
) -> DataFrame:
    windows_df = workspace.replace_table(
        f"monitoring.{alert_type}_windows", evaluated_df
    )
    workspace.replace_table(
        f"monitoring.{alert_type}_alerts", windows_df.filter("firing")
    )
    return windows_df
