"""DuckDB SQL equivalents of the monitoring jobs, plus shared SQL fragments."""


def window_start(seconds: int) -> str:
    """Return an expression for the start of the epoch-aligned window containing `ts`."""
    return f"to_timestamp(floor(epoch(ts) / {seconds}) * {seconds})"


def requests_in_windows(seconds: int) -> str:
    """Return a subquery of deduplicated requests with `window_start`.

    Non-finite latencies are set to null.
    """
    return f"""(
    SELECT DISTINCT * REPLACE (if(isfinite(latency_ms), latency_ms, NULL) AS latency_ms),
        {window_start(seconds)} AS window_start
    FROM request_log
)"""


def service_windows(seconds: int) -> str:
    """Return a subquery of request counts and the mean per-series p99, by service and window."""
    return f"""(
    SELECT service_name, window_start, sum(n)::BIGINT AS requests,
        sum(if(response_code_class = '4xx', n, 0))::BIGINT AS errors_4xx,
        count(p99) AS series_count, avg(p99) AS mean_p99_ms
    FROM (
        SELECT service_name, window_start, revision, response_code_class, count(*) AS n,
            quantile_cont(latency_ms, 0.99) AS p99
        FROM {requests_in_windows(seconds)}
        GROUP BY ALL
    )
    GROUP BY ALL
)"""


DASHBOARD_SERIES = f"""
SELECT service_name, window_start, requests / 60 AS request_rate, errors_4xx / 60 AS error_rate,
    mean_p99_ms
FROM {service_windows(60)}
"""

ERROR_WINDOWS = f"""
SELECT service_name, window_start, requests, errors_4xx, errors_4xx / 300 AS error_rate,
    errors_4xx / requests AS error_ratio, errors_4xx > 15 AS firing
FROM {service_windows(300)}
"""

LATENCY_WINDOWS = f"""
WITH checked AS (
    SELECT service_name, window_start, series_count, mean_p99_ms,
        coalesce(round(mean_p99_ms, 6) > 2000, false) AS breaching
    FROM {service_windows(300)}
)
SELECT w.*, w.breaching AND coalesce(earlier.breaching, false) AS firing
FROM checked w LEFT JOIN checked earlier ON earlier.service_name = w.service_name
    AND epoch(earlier.window_start) = epoch(w.window_start) - 300
"""

INCIDENTS = f"""
WITH fired AS (
    SELECT service_name, 'error' AS policy, epoch(window_start) AS began, error_rate AS measure
    FROM ({ERROR_WINDOWS}) WHERE firing
    UNION ALL
    SELECT service_name, 'latency', epoch(window_start), round(mean_p99_ms, 6)
    FROM ({LATENCY_WINDOWS}) WHERE firing
)
SELECT service_name, policy, to_timestamp(min(began)) AS opened_at,
    to_timestamp(max(began) + 300) AS closed_at, count(*) AS window_count,
    max(measure) AS peak_value
FROM (
    SELECT *,
        began - 300 * row_number() OVER (PARTITION BY service_name, policy ORDER BY began) AS run
    FROM fired
)
GROUP BY service_name, policy, run
"""

REVISION_HEALTH = f"""
SELECT service_name, revision, count(*) AS requests, min(ts) AS first_seen, max(ts) AS last_seen,
    count(*) FILTER (response_code_class = '4xx') / count(*) AS ratio_4xx,
    count(*) FILTER (response_code_class = '5xx') / count(*) AS ratio_5xx,
    quantile_cont(latency_ms, 0.99) AS p99_ms, count(*) FILTER (latency_ms > 2000) AS slow_requests
FROM {requests_in_windows(300)}
GROUP BY ALL
"""
