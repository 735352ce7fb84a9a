-- Distinct sensors with their first window start.
SELECT sensor_id, min(window_start) AS first_seen FROM window_log WHERE sensor_id IS NOT NULL GROUP BY sensor_id
