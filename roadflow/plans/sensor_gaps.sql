-- Runs of more than two missing 5-minute windows between a sensor's first window and the latest of the log.
WITH slots AS (
    SELECT DISTINCT sensor_id, time_bucket(INTERVAL 5 MINUTES, window_start) AS slot FROM window_log WHERE window_start IS NOT NULL
), latest AS (
    SELECT max(slot) + INTERVAL 5 MINUTES AS log_end FROM slots
), spans AS (
    SELECT sensor_id, slot + INTERVAL 5 MINUTES AS gap_start, lead(slot) OVER (PARTITION BY sensor_id ORDER BY slot) AS following
    FROM slots WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, gap_start, coalesce(following, log_end) AS gap_end,
       CAST((epoch(coalesce(following, log_end)) - epoch(gap_start)) / 300 AS BIGINT) AS missing_windows, following IS NULL AS silent_now
FROM spans, latest WHERE coalesce(following, log_end) - gap_start > INTERVAL 10 MINUTES
