-- Every night's row count, its median over eight nights, age of the newest row and missing days.
WITH logs AS (
  SELECT 'account_events' AS t, event_time::TIMESTAMP AS ts FROM account_events
  UNION ALL SELECT 'card_transactions', timestamp FROM card_transactions
  UNION ALL SELECT 'query_log', start_time::TIMESTAMP FROM query_log
  UNION ALL SELECT 'warehouse_metering', start_time::TIMESTAMP FROM warehouse_metering),
days AS (SELECT t, ts::DATE AS day, count(*) AS n, max(ts) AS newest FROM logs WHERE ts IS NOT NULL GROUP BY ALL),
runs AS (SELECT t, d::DATE AS d FROM unnest(['account_events', 'card_transactions', 'query_log', 'warehouse_metering']) x(t),
         range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) r(d)),
seen AS (
  SELECT r.t, r.d, coalesce(sum(n), 0) AS row_count, epoch(r.d + INTERVAL 1 DAY - max(newest)) / 3600 AS age_hours,
         7 - count(*) FILTER (day > r.d - 7) AS missing_days
  FROM runs r LEFT JOIN days ON days.t = r.t AND days.day <= r.d GROUP BY r.t, r.d),
based AS (SELECT a.t, a.d, median(b.row_count) AS baseline FROM seen a JOIN seen b ON a.t = b.t AND b.d BETWEEN a.d - 7 AND a.d GROUP BY a.t, a.d)
SELECT t AS table_name, d AS run_date, row_count, baseline, age_hours, missing_days,
       row_count >= 1 AND abs(row_count - baseline) <= 0.5 * baseline AND coalesce(age_hours <= 24, false) AND missing_days = 0 AS passed
FROM seen JOIN based USING (t, d)
