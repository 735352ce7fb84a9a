-- Records, data points, mean and peak of total_vehicles over the stored log.
SELECT count(*) AS records, count(*) * 6 AS data_points, avg(total_vehicles) AS mean,
       CAST(max(total_vehicles) AS DOUBLE) AS peak
FROM window_log
