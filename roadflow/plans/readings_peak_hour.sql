-- Busiest hour per sensor from landed readings.
WITH wire AS (
    SELECT sensor_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, vehicle_count, avg_speed FROM wire_readings
), hourly AS (
    SELECT sensor_id, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, CAST(coalesce(sum(vehicle_count), 0) AS BIGINT) AS total_vehicles
    FROM wire WHERE ts IS NOT NULL AND sensor_id IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, hour, total_vehicles FROM hourly
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY total_vehicles DESC, hour) = 1
