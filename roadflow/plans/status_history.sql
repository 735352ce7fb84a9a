-- Every current window, oldest first and numbered.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY window_start, sensor_id NULLS LAST) AS row_no, window_start, window_end, sensor_id,
       total_vehicles, CASE WHEN isnan(avg_speed) THEN 'NaN' WHEN abs(avg_speed * 4) % 2 = 1 THEN printf('%.1f', round(avg_speed, 1)) ELSE printf('%.1f', avg_speed) END AS speed_text, CASE WHEN avg_speed IS NULL OR isnan(avg_speed) THEN NULL WHEN avg_speed < 10 THEN 'Critical' WHEN avg_speed < 30 THEN 'Congested' ELSE 'Normal' END AS status,
       strftime(timezone('UTC', window_start), '%H:%M:%S') || ' - ' || strftime(timezone('UTC', window_end), '%H:%M:%S') AS period
FROM cur
