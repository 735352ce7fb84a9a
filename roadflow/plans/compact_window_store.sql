-- Per UTC day: log rows, copies, superseded revisions and rows left by compaction.
WITH revisions AS (
    SELECT sensor_id, window_start, batch_id, count(*) AS copies FROM window_log GROUP BY ALL
), ranked AS (
    SELECT *, batch_id = max(batch_id) OVER (PARTITION BY sensor_id, window_start) AS newest FROM revisions
)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS rows_before,
       CAST(sum(copies - 1) AS BIGINT) AS repeats, count_if(NOT newest) AS superseded, count_if(newest) AS rows_after
FROM ranked GROUP BY 1
