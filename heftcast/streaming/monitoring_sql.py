"""DuckDB reference SQL for the streaming monitoring jobs' output once all input is processed."""

from heftcast.plans.monitoring_sql import (
    ERROR_WINDOWS,
    requests_in_windows,
    window_start,
)
from heftcast.plans.requests_sql import DECODED_CALLS

RESPONSE_BANDS = f"""
SELECT deployed_model_id, {window_start(3600)} AS window_start, count(*) AS calls,
    count(*) - count(prediction) AS failed_calls,
    count(*) FILTER (prediction < 5.5) AS low_calls,
    count(*) FILTER (prediction BETWEEN 5.5 AND 8.5) AS normal_calls,
    count(*) FILTER (prediction > 8.5) AS high_calls, avg(prediction) AS mean_prediction
FROM (SELECT DISTINCT * FROM {DECODED_CALLS})
GROUP BY ALL
"""

ERROR_ALERTS = f"SELECT * EXCLUDE (firing) FROM ({ERROR_WINDOWS}) WHERE firing"

LATENESS_BY_WINDOW = f"""
SELECT *, on_time_4xx <= 15 AND on_time_4xx + late_4xx >= 16 AS missed_alert
FROM (
    SELECT service_name, window_start,
        count(*) FILTER (NOT late) AS on_time_requests, count(*) FILTER (late) AS late_requests,
        count(*) FILTER (NOT late AND response_code_class = '4xx') AS on_time_4xx,
        count(*) FILTER (late AND response_code_class = '4xx') AS late_4xx
    FROM (SELECT *, epoch_us(received_at) - epoch_us(ts) > 600000000 AS late
        FROM {requests_in_windows(300)})
    GROUP BY ALL
)
"""
