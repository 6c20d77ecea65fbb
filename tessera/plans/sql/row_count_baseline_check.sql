-- Today's event-log count against the median of the counts dated 2024-06-24 .. 2024-07-01.
WITH d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-24', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
v AS (SELECT d.d, (SELECT count(*) FROM account_events WHERE event_time < CAST(d.d + 1 AS TIMESTAMP)) AS value FROM d),
s AS (SELECT max(value) FILTER (WHERE d = DATE '2024-07-01') AS current, median(value) AS median FROM v)
SELECT current, median,
       CASE WHEN median = 0 THEN NULL ELSE abs(current - median) / median * 100 END AS pct_change,
       CASE WHEN median IS NULL OR median = 0 THEN true ELSE abs(current - median) / median * 100 <= 50 END AS passed
FROM s
