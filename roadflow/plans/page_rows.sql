-- Page 3 of 20 rows, page number clamped.
WITH t AS (SELECT *, row_number() OVER (ORDER BY window_start, sensor_id NULLS LAST, batch_id) AS pos FROM window_log),
n AS (SELECT count(*) AS total FROM window_log),
p AS (SELECT CAST(least(greatest(3, 1), ceil(total / 20.0)) AS INTEGER) AS page FROM n WHERE total > 0)
SELECT CAST(pos - (page - 1) * 20 AS INTEGER) AS row_no, page, window_start, window_end, sensor_id, total_vehicles,
       avg_speed, batch_id
FROM t, p WHERE pos > (page - 1) * 20 AND pos <= page * 20
