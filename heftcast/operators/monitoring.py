"""Compute traffic, error and latency time series from the request log and evaluate alerts.

Requests are assigned to epoch-aligned tumbling windows by event time `ts`. A *series* holds the
requests for one revision and response class. Service latency is the unweighted mean of the
per-series p99s, so a slow, low-traffic revision is not masked by a fast, high-traffic one.

Requests are first aggregated to one row per series or per window. All later steps, including the
window functions over a service's history, process only a few hundred rows per service and day.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from heftcast.functions.numbers import finite
from heftcast.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    window_index,
    window_start,
)
from heftcast.operators.quantiles import aggregate_with_quantile, approx_quantile

SERVICE_WINDOW_KEYS = ("service_name", "window_start")
SERIES_KEYS = ("revision", "response_code_class")
TAIL_QUANTILE = 0.99

_LATENCY_DECIMALS = 6


@dataclass(frozen=True)
class AlertPolicy:
    """Firing conditions for the error and latency alerts.

    Attributes:
        period: Window length in seconds.
        error_threshold: Rate of 4xx responses per second (not a ratio) above which a window fires.
        latency_threshold_ms: Mean p99 latency above which a window is in breach.
        latency_duration: Seconds a breach must persist after its first window for the alert to fire.
    """

    period: int = 300
    error_threshold: float = 0.05
    latency_threshold_ms: float = 2_000.0
    latency_duration: int = 300

    def __post_init__(self) -> None:
        if self.period <= 0 or self.latency_duration < 0:
            raise ValueError(
                "period must be positive, and latency_duration not negative"
            )

    @property
    def earlier_breaches(self) -> int:
        """Number of immediately preceding windows that must also breach for the alert to fire."""
        return math.ceil(self.latency_duration / self.period)

    def too_many_errors(self, error_count: Column) -> Column:
        """Return whether a window's 4xx count puts its error rate above the threshold."""
        return error_count / self.period > self.error_threshold


def has_response_class(response_class: str) -> Column:
    """Return whether a request has the given response class; false if its class is null."""
    return col("response_code_class").eqNullSafe(response_class)


def is_late(max_delay_seconds: int) -> Column:
    """Return whether a request was received more than `max_delay_seconds` after its event time."""
    return (
        unix_micros("received_at") - unix_micros("ts")
        > max_delay_seconds * MICROS_PER_SECOND
    )


def finite_latency() -> Column:
    """Return `latency_ms` with NaN and infinite values replaced by null."""
    return finite(col("latency_ms")).alias("latency_ms")


def rounded_latency() -> Column:
    """Round `mean_p99_ms` so that floating-point error cannot push it over a threshold."""
    return F.round("mean_p99_ms", _LATENCY_DECIMALS)


def request_count_aggs() -> list[Column]:
    """Return the aggregate expressions for the `requests` and `errors_4xx` counts."""
    return [
        count("*").alias("requests"),
        count_if(has_response_class("4xx")).alias("errors_4xx"),
    ]


def count_requests_by_window(log_df: DataFrame, period: int) -> DataFrame:
    """Count deduplicated `requests` and `errors_4xx` per service and window."""
    requests_df = _assign_windows(log_df, period).select(
        "request_id", *SERVICE_WINDOW_KEYS, "response_code_class"
    )
    return (
        requests_df.distinct().groupBy(*SERVICE_WINDOW_KEYS).agg(*request_count_aggs())
    )


def aggregate_series_exact(log_df: DataFrame, period: int) -> DataFrame:
    """Count deduplicated `requests` and compute their exact `p99_ms` per series and window."""
    return aggregate_with_quantile(
        _assign_windows(log_df, period),
        [*SERVICE_WINDOW_KEYS, *SERIES_KEYS],
        [count("*").alias("requests")],
        value="latency_ms",
        fraction=TAIL_QUANTILE,
        name="p99_ms",
        distinct=True,
    )


def aggregate_series_approx(log_df: DataFrame, period: int) -> DataFrame:
    """Count `requests` with a finite latency and approximate `p99_ms` per series and window."""
    return (
        _assign_windows(log_df, period)
        .filter(isnotnull("latency_ms"))
        .distinct()
        .groupBy("service_name", *SERIES_KEYS, "window_start")
        .agg(
            count("*").alias("requests"),
            approx_quantile("latency_ms", TAIL_QUANTILE).alias("p99_ms"),
        )
    )


def roll_up_series(series_df: DataFrame) -> DataFrame:
    """Compute `requests`, `errors_4xx`, `series_count` and `mean_p99_ms` per service and window."""
    return series_df.groupBy(*SERVICE_WINDOW_KEYS).agg(
        F.sum("requests").alias("requests"),
        F.sum(when(has_response_class("4xx"), col("requests")).otherwise(0)).alias(
            "errors_4xx"
        ),
        count("p99_ms").alias("series_count"),
        avg("p99_ms").alias("mean_p99_ms"),
    )


def compute_dashboard_metrics(windows_df: DataFrame, period: int) -> DataFrame:
    """Compute the dashboard metrics: requests per second, 4xx responses per second and latency."""
    return windows_df.select(
        *SERVICE_WINDOW_KEYS,
        (col("requests") / period).alias("request_rate"),
        (col("errors_4xx") / period).alias("error_rate"),
        "mean_p99_ms",
    )


def error_alerts(windows_df: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Add `error_rate`, `error_ratio` and a `firing` flag to each window."""
    error_count = col("errors_4xx")
    return windows_df.withColumns(
        {
            "error_rate": error_count / policy.period,
            "error_ratio": error_count / col("requests"),
            "firing": policy.too_many_errors(error_count),
        }
    )


def latency_alerts(windows_df: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Add `breaching`, `firing` and the latency of the immediately preceding window.

    A window with no requests has no row, so it resets the count of consecutive breaches.
    """
    service_window = Window.partitionBy("service_name").orderBy("_number")
    lookback_window = service_window.rangeBetween(-policy.earlier_breaches, 0)
    is_breaching = (rounded_latency() > policy.latency_threshold_ms).eqNullSafe(True)
    return (
        windows_df.withColumns(
            {
                "_number": window_index("window_start", policy.period),
                "breaching": is_breaching,
            }
        )
        .withColumns(
            {
                "firing": count_if("breaching").over(lookback_window)
                > policy.earlier_breaches,
                "previous_mean_p99_ms": F.max(rounded_latency()).over(
                    service_window.rangeBetween(-1, -1)
                ),
            }
        )
        .drop("_number")
    )


def get_firing_windows(windows_df: DataFrame, policy: AlertPolicy) -> DataFrame:
    """Return one row per firing window and `policy` (error or latency), with its `value`."""
    error_count = col("errors_4xx")
    values_by_policy = {
        "error": when(policy.too_many_errors(error_count), error_count / policy.period),
        "latency": when(col("firing"), rounded_latency()),
    }
    return (
        latency_alerts(windows_df, policy)
        .withColumns(values_by_policy)
        .unpivot(list(SERVICE_WINDOW_KEYS), list(values_by_policy), "policy", "value")
        .filter(isnotnull("value"))
    )


def merge_into_incidents(firing_df: DataFrame, period: int) -> DataFrame:
    """Merge consecutive firing windows per service and policy into incidents (gaps and islands)."""
    ordered_window = Window.partitionBy("service_name", "policy").orderBy(
        "window_start"
    )
    row_number = F.row_number().over(ordered_window)
    return (
        firing_df.withColumn("_run", window_index("window_start", period) - row_number)
        .groupBy("service_name", "policy", "_run")
        .agg(
            F.min("window_start").alias("opened_at"),
            add_seconds(F.max("window_start"), period).alias("closed_at"),
            count("*").alias("window_count"),
            F.max("value").alias("peak_value"),
        )
        .drop("_run")
    )


def build_alert_notifications(
    firing_df: DataFrame, period: int, grace_seconds: int
) -> DataFrame:
    """Build an `open` and a `close` notification per incident, with `event_time` and `due_at`.

    Error counts only increase, so an error alert is due immediately. A percentile can still fall,
    so a latency alert is due at the end of its window. A close is due one grace period after the
    next window ends, and no notification is due before an earlier one. `value` comes from the
    incident's first window for an open and from its last window for a close.
    """
    start = col("window_start")
    end = add_seconds("window_start", period)
    alert_window = Window.partitionBy("service_name", "policy")
    ordered_window = alert_window.orderBy(start)

    def build_notification(
        kind: str, is_continuation: Column, event_time: Column, due_at: Column
    ) -> Column:
        fields = [
            lit(kind).alias("notice"),
            event_time.alias("event_time"),
            due_at.alias("due_at"),
        ]
        return when(~is_continuation, struct(*fields))

    is_previous_firing = lag(end).over(ordered_window).eqNullSafe(start)
    is_next_firing = lead(start).over(ordered_window).eqNullSafe(end)
    open_due_at = when(col("policy") == "error", start).otherwise(end)
    notifications = array(
        build_notification("open", is_previous_firing, start, open_due_at),
        build_notification(
            "close", is_next_firing, end, add_seconds(end, period + grace_seconds)
        ),
    )
    return (
        firing_df.withColumn("notices", notifications)
        .select("service_name", "policy", inline(array_compact("notices")), "value")
        .withColumn("due_at", F.max("due_at").over(alert_window.orderBy("event_time")))
    )


def revision_health(log_df: DataFrame, slow_threshold_ms: float) -> DataFrame:
    """Compute traffic, error ratios and exact p99 (all response classes) per service revision."""
    keys = ["service_name", "revision"]
    request_count = count("*")
    aggregates = [
        request_count.alias("requests"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        (count_if(has_response_class("4xx")) / request_count).alias("ratio_4xx"),
        (count_if(has_response_class("5xx")) / request_count).alias("ratio_5xx"),
        count_if(col("latency_ms") > slow_threshold_ms).alias("slow_requests"),
    ]
    requests_df = log_df.select(
        "request_id", *keys, "ts", "response_code_class", finite_latency()
    )
    health_df = aggregate_with_quantile(
        requests_df,
        keys,
        aggregates,
        value="latency_ms",
        fraction=TAIL_QUANTILE,
        name="p99_ms",
        distinct=True,
    )
    return health_df.select(
        *keys,
        *("requests", "first_seen", "last_seen", "ratio_4xx", "ratio_5xx"),
        *("p99_ms", "slow_requests"),
    )


def _assign_windows(log_df: DataFrame, period: int) -> DataFrame:
    start = window_start("ts", period).alias("window_start")
    return log_df.select(
        "request_id", "service_name", start, *SERIES_KEYS, finite_latency()
    )
