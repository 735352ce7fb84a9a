-- Roles of the landed readings' columns.
WITH f AS (
    SELECT CASE WHEN count(sensor_id) > 0 AND bool_and(regexp_full_match(sensor_id, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'numeric' WHEN count(sensor_id) > 0 AND bool_and((CASE WHEN regexp_full_match(sensor_id, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(sensor_id, '(Z|[+-]\d{2}:\d{2})$') THEN sensor_id ELSE sensor_id || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL) THEN 'time' ELSE 'other' END AS r1, CASE WHEN count(timestamp) > 0 AND bool_and(regexp_full_match(timestamp, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'numeric' WHEN count(timestamp) > 0 AND bool_and((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL) THEN 'time' ELSE 'other' END AS r2, CASE WHEN count(source_file) > 0 AND bool_and(regexp_full_match(source_file, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'numeric' WHEN count(source_file) > 0 AND bool_and((CASE WHEN regexp_full_match(source_file, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(source_file, '(Z|[+-]\d{2}:\d{2})$') THEN source_file ELSE source_file || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL) THEN 'time' ELSE 'other' END AS r5 FROM wire_readings
), roles AS (
    SELECT 'sensor_id' AS column_name, 1 AS position, r1 AS role FROM f
    UNION ALL SELECT 'timestamp', 2, r2 FROM f
    UNION ALL SELECT 'vehicle_count', 3, 'numeric' FROM f
    UNION ALL SELECT 'avg_speed', 4, 'numeric' FROM f
    UNION ALL SELECT 'source_file', 5, r5 FROM f
)
SELECT column_name, CAST(position AS INTEGER) AS position, role,
       role <> 'other' AND position = min(position) OVER (PARTITION BY role) AS is_default
FROM roles
