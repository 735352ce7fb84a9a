-- Busiest hour of each sensor on each UTC day.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
), daily AS (
    SELECT sensor_id, CAST(timezone('UTC', window_start) AS DATE) AS report_day, CAST(hour(timezone('UTC', window_start)) AS INTEGER) AS hour,
           CAST(coalesce(sum(total_vehicles), 0) AS BIGINT) AS total_vehicles
    FROM cur WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, report_day, hour, total_vehicles FROM daily
QUALIFY row_number() OVER (PARTITION BY sensor_id, report_day ORDER BY total_vehicles DESC, hour) = 1
