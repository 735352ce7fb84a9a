-- Landed readings slower than 10 km/h.
WITH wire AS (
    SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, vehicle_count, avg_speed FROM wire_readings
)
SELECT sensor_id, ts AS timestamp, vehicle_count, avg_speed FROM wire WHERE avg_speed < 10
