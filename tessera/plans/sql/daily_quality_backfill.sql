-- June replay of the daily event-log row count against the trailing eight-day median.
WITH d AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
v AS (SELECT d.d AS metric_date, (SELECT count(*) FROM account_events WHERE event_time < CAST(d.d + 1 AS TIMESTAMP)) AS value FROM d),
m AS (SELECT metric_date, value,
             count(*) OVER w AS history_values, median(value) OVER w AS median
      FROM v WINDOW w AS (ORDER BY metric_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW))
SELECT metric_date, value, CAST(history_values AS INTEGER) AS history_values, median,
       CASE WHEN median = 0 THEN NULL ELSE abs(value - median) / median * 100 END AS pct_change,
       CASE WHEN median IS NULL OR median = 0 THEN true ELSE abs(value - median) / median * 100 <= 50 END AS passed
FROM m
