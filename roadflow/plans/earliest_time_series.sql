-- The earliest 100 vehicle totals over time.
SELECT row_number() OVER (ORDER BY window_start, sensor_id NULLS LAST, batch_id, total_vehicles NULLS LAST) AS point,
       window_start, sensor_id, total_vehicles AS value
FROM window_log
QUALIFY point <= 100
