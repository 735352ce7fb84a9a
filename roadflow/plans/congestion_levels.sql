-- Each current window with its congestion level.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT sensor_id, window_start, avg_speed, CASE WHEN avg_speed IS NULL OR isnan(avg_speed) THEN NULL WHEN avg_speed < 10 THEN 'CRITICAL' WHEN avg_speed < 20 THEN 'MODERATE' ELSE 'NORMAL' END AS congestion_level FROM cur
