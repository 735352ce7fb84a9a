-- Latest current window per sensor with speed text and status.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
), latest AS (
    SELECT * FROM cur WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY window_start DESC) = 1
)
SELECT sensor_id, window_start, total_vehicles, CASE WHEN isnan(avg_speed) THEN 'NaN' WHEN abs(avg_speed * 4) % 2 = 1 THEN printf('%.1f', round(avg_speed, 1)) ELSE printf('%.1f', avg_speed) END AS speed_text,
       CASE WHEN avg_speed IS NULL OR isnan(avg_speed) THEN NULL WHEN avg_speed < 10 THEN 'Critical' WHEN avg_speed < 30 THEN 'Congested' ELSE 'Normal' END AS status
FROM latest
