"""DuckDB reference SQL for the streaming latency alert's output once all input is processed."""

from heftcast.plans.monitoring_sql import LATENCY_WINDOWS

LATENCY_ALERTS = f"""
SELECT service_name, window_start, round(w.mean_p99_ms, 6) AS mean_p99_ms,
    round(lag(w.mean_p99_ms) OVER (PARTITION BY service_name ORDER BY window_start), 6)
        AS previous_mean_p99_ms
FROM ({LATENCY_WINDOWS}) w
QUALIFY firing
"""
