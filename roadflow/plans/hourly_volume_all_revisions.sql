-- Vehicles per sensor and hour of day, all days pooled.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
), hourly AS (
    SELECT sensor_id, CAST(hour(timezone('UTC', window_start)) AS INTEGER) AS hour, CAST(coalesce(sum(total_vehicles), 0) AS BIGINT) AS total_vehicles
    FROM window_log WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, hour, total_vehicles FROM hourly
