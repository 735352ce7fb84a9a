-- Windows that the log and the topic do not agree on.
WITH raw AS (
    SELECT msg_id, kafka_ts, kafka_partition, kafka_offset,
           replace(decode(value), chr(9), '\t') AS v  -- DuckDB's JSON reader rejects raw tabs inside strings
    FROM road_messages
), obj AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(try_cast(v AS JSON)) = 'OBJECT' THEN try_cast(v AS JSON) END AS o
    FROM raw
), dec AS (
    SELECT msg_id, kafka_ts, kafka_partition, kafka_offset, o,
           CASE WHEN json_type(o, '$.sensor_id') = 'VARCHAR' THEN json_extract_string(o, '$.sensor_id') END AS sensor_id,
           CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS ts_text,
           CASE WHEN json_type(o, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(o, '$.vehicle_count') AS INTEGER) END AS vehicle_count,
           CASE WHEN json_type(o, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(o, '$.avg_speed') AS DOUBLE) END AS avg_speed
    FROM obj
), msg AS (
    SELECT msg_id, kafka_ts, kafka_partition, kafka_offset, o, sensor_id, ts_text,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ) END AS ts, vehicle_count, avg_speed
    FROM dec
), topic AS (
    SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, to_timestamp((epoch_us(ts) // 300000000) * 300) + INTERVAL 5 MINUTE AS window_end, sensor_id,
           CAST(sum(vehicle_count) AS BIGINT) AS total_vehicles, avg(avg_speed) AS avg_speed
    FROM msg WHERE ts IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT DISTINCT sensor_id, window_start, total_vehicles, batch_id FROM window_log
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY sensor_id, window_start)
), both_sides AS (
    SELECT coalesce(s.sensor_id, t.sensor_id) AS sensor_id, coalesce(s.window_start, t.window_start) AS window_start,
           CASE WHEN s.batch_id IS NULL THEN 'missing_in_store' WHEN t.window_start IS NULL THEN 'missing_in_topic'
                WHEN s.total_vehicles IS DISTINCT FROM t.total_vehicles THEN 'different' END AS problem,
           s.total_vehicles AS stored_vehicles, t.total_vehicles AS topic_vehicles, t.window_end, t.avg_speed
    FROM stored s FULL JOIN topic t ON s.window_start = t.window_start AND s.sensor_id IS NOT DISTINCT FROM t.sensor_id
)
SELECT sensor_id, window_start, problem, stored_vehicles, topic_vehicles FROM both_sides WHERE problem IS NOT NULL
