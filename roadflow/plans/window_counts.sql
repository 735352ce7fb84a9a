-- 5-minute windows of landed readings per sensor.
WITH wire AS (
    SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, vehicle_count, avg_speed FROM wire_readings
)
SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, to_timestamp((epoch_us(ts) // 300000000) * 300) + INTERVAL 5 MINUTE AS window_end, sensor_id,
       CAST(count(vehicle_count) AS BIGINT) AS total_vehicles, avg(avg_speed) AS avg_speed
FROM wire WHERE ts IS NOT NULL GROUP BY ALL
