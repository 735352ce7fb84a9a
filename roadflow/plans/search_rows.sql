-- Stored rows where any column's text contains 'central', ignoring case.
SELECT * FROM window_log
WHERE contains(lower(CASE WHEN microsecond(timezone('UTC', window_start)) % 1000000 = 0 THEN strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S') ELSE rtrim(strftime(timezone('UTC', window_start), '%Y-%m-%d %H:%M:%S.%f'), '0') END), 'central')
   OR contains(lower(CASE WHEN microsecond(timezone('UTC', window_end)) % 1000000 = 0 THEN strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S') ELSE rtrim(strftime(timezone('UTC', window_end), '%Y-%m-%d %H:%M:%S.%f'), '0') END), 'central')
   OR contains(lower(sensor_id), 'central')
   OR contains(lower(CAST(total_vehicles AS VARCHAR)), 'central')
   OR contains(lower(CASE WHEN isnan(avg_speed) THEN 'NaN' ELSE CAST(avg_speed AS VARCHAR) END), 'central')
   OR contains(lower(CAST(batch_id AS VARCHAR)), 'central')
