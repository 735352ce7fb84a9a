-- Messages per sensor and day that repeat an equal payload of the last 3 seconds, and vehicles with and without them.
WITH raw AS (
    SELECT msg_id, kafka_ts, kafka_partition, kafka_offset,
           coalesce(kafka_ts - lag(kafka_ts) OVER (PARTITION BY value ORDER BY kafka_ts) <= INTERVAL 3 SECONDS AND value IS NOT NULL, false) AS repeated,
           replace(decode(value), chr(9), '\t') AS v  -- DuckDB's JSON reader rejects raw tabs inside strings
    FROM road_messages
), obj AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(try_cast(v AS JSON)) = 'OBJECT' THEN try_cast(v AS JSON) END AS o
    FROM raw
), dec AS (
    SELECT repeated, o,
           CASE WHEN json_type(o, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(o, '$.sensor_id') END AS sensor_id,
           CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS ts_text,
           CASE WHEN json_type(o, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(o, '$.vehicle_count') AS INTEGER) END AS vehicle_count,
           CASE WHEN json_type(o, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(o, '$.avg_speed') AS DOUBLE) END AS avg_speed
    FROM obj
), msg AS (
    SELECT repeated, sensor_id, ts_text,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ) END AS ts, vehicle_count, avg_speed
    FROM dec
)
SELECT sensor_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages, count_if(repeated) AS repeats,
       CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS total_vehicles,
       CAST(sum(CASE WHEN repeated THEN 0 ELSE coalesce(vehicle_count, 0) END) AS BIGINT) AS vehicles_without_repeats
FROM msg GROUP BY ALL
