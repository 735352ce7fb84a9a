-- Sensor names in order of first appearance, joined.
WITH first AS (SELECT sensor_id, min(window_start) AS first_seen FROM window_log WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT coalesce(string_agg(sensor_id, ', ' ORDER BY first_seen, sensor_id), '') AS names FROM first
