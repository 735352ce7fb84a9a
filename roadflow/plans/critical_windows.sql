-- Current windows slower than 10 km/h.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT sensor_id, window_start, CASE WHEN isnan(avg_speed) THEN 'NaN' WHEN abs(avg_speed * 4) % 2 = 1 THEN printf('%.1f', round(avg_speed, 1)) ELSE printf('%.1f', avg_speed) END AS speed_text FROM cur WHERE avg_speed < 10
