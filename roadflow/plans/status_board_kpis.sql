-- Headline figures over current windows.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
), latest AS (
    SELECT * FROM cur WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY window_start DESC) = 1
)
SELECT (SELECT count(*) FROM cur) AS window_rows,
       (SELECT count(DISTINCT sensor_id) FROM cur) AS active_sensors,
       (SELECT count_if(avg_speed < 10) FROM cur) AS critical_rows,
       (SELECT count_if(avg_speed < 10) FROM cur) > 0 AS has_alert,
       (SELECT count_if(avg_speed < 10) FROM latest) AS critical_now
