-- Current windows per sensor, hour of day and congestion level.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT sensor_id, CAST(hour(timezone('UTC', window_start)) AS INTEGER) AS hour, CASE WHEN avg_speed IS NULL OR isnan(avg_speed) THEN NULL WHEN avg_speed < 10 THEN 'CRITICAL' WHEN avg_speed < 20 THEN 'MODERATE' ELSE 'NORMAL' END AS congestion_level, count(*) AS windows
FROM cur WHERE sensor_id IS NOT NULL GROUP BY ALL
