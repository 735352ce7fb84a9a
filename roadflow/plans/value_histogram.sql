-- Ten equal-width bins of avg_speed, empty bins kept.
WITH v AS (SELECT avg_speed AS x FROM window_log WHERE avg_speed IS NOT NULL AND NOT isnan(avg_speed)),
s AS (SELECT min(x) AS mn, (max(x) - min(x)) / 10.0 AS w FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((x - s.mn) / s.w) AS INTEGER), 9) END AS bin FROM v, s),
c AS (SELECT bin, count(*) AS frequency FROM b GROUP BY bin),
e AS (SELECT CAST(i AS INTEGER) AS bin, s.mn + CAST(i AS INTEGER) * s.w AS lo, s.w FROM range(10) t(i), s)
SELECT e.bin, e.lo, e.lo + e.w AS hi,
       CASE WHEN isnan(e.lo) THEN 'NaN' WHEN abs(e.lo * 4) % 2 = 1 THEN printf('%.1f', round(e.lo, 1)) ELSE printf('%.1f', e.lo) END || '-' || CASE WHEN isnan((e.lo + e.w)) THEN 'NaN' WHEN abs((e.lo + e.w) * 4) % 2 = 1 THEN printf('%.1f', round((e.lo + e.w), 1)) ELSE printf('%.1f', (e.lo + e.w)) END AS label,
       CAST(coalesce(c.frequency, 0) AS BIGINT) AS frequency
FROM e LEFT JOIN c ON c.bin = e.bin
