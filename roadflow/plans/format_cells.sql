-- Every stored row as display text.
SELECT coalesce(strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S'), '-') AS window_start,
       coalesce(strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S'), '-') AS window_end,
       coalesce(sensor_id, '-') AS sensor_id,
       coalesce(CAST(total_vehicles AS VARCHAR) || '.00', '-') AS total_vehicles,
       coalesce(CASE WHEN isnan(avg_speed) THEN 'NaN' WHEN abs(avg_speed * 8) % 2 = 1 THEN printf('%.2f', round(avg_speed, 2)) ELSE printf('%.2f', avg_speed) END, '-') AS avg_speed,
       coalesce(CAST(batch_id AS VARCHAR) || '.00', '-') AS batch_id
FROM window_log
