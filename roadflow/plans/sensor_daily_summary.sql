-- Per sensor and UTC day: windows, vehicles, mean window speed, critical windows.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT sensor_id, CAST(timezone('UTC', window_start) AS DATE) AS report_day, count(*) AS windows,
       CAST(coalesce(sum(total_vehicles), 0) AS BIGINT) AS total_vehicles, avg(avg_speed) AS avg_speed,
       CAST(count_if(avg_speed < 10) AS BIGINT) AS critical_count
FROM cur WHERE sensor_id IS NOT NULL GROUP BY ALL
