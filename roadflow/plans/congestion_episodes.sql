-- Unbroken runs of critical current windows per sensor: a run starts where no critical window lies five minutes before.
WITH cur AS (
    SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id
    FROM window_log
    QUALIFY row_number() OVER (PARTITION BY sensor_id, window_start ORDER BY batch_id DESC) = 1
), critical AS (
    SELECT *, coalesce(window_start - lag(window_start) OVER w <> INTERVAL 5 MINUTES, true) AS starts
    FROM cur WHERE sensor_id IS NOT NULL AND avg_speed < 10
    WINDOW w AS (PARTITION BY sensor_id ORDER BY window_start)
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY window_start) AS run FROM critical
)
SELECT sensor_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTES AS episode_end,
       count(*) AS windows, CAST(sum(coalesce(total_vehicles, 0)) AS BIGINT) AS total_vehicles, min(avg_speed) AS lowest_speed
FROM runs GROUP BY sensor_id, run
