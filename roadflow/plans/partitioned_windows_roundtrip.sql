-- The stored log, unchanged.
SELECT window_start, window_end, sensor_id, total_vehicles, avg_speed, batch_id FROM window_log
