-- Per sensor: vehicles, mean window speed, critical windows, stamped with the run's UTC date.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT sensor_id, CAST(coalesce(sum(total_vehicles), 0) AS BIGINT) AS total_vehicles, avg(avg_speed) AS avg_speed,
       CAST(count_if(avg_speed < 10) AS BIGINT) AS critical_count,
       CAST(timezone('UTC', current_timestamp) AS DATE) AS report_date
FROM window_log WHERE sensor_id IS NOT NULL GROUP BY sensor_id
