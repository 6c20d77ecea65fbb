-- Dates of 2024-06-25 .. 2024-07-01 with no row, per dated table.
WITH w AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-25', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT 'claim_headers' AS table_name, service_start_date AS d FROM claim_headers
  UNION ALL SELECT 'campaign_metrics', date FROM campaign_metrics
  UNION ALL SELECT 'account_events', CAST(event_time AS DATE) FROM account_events
  UNION ALL SELECT 'query_log', CAST(start_time AS DATE) FROM query_log),
t AS (SELECT * FROM (VALUES ('claim_headers'), ('campaign_metrics'), ('account_events'), ('query_log')) v(table_name)),
m AS (SELECT t.table_name, w.d FROM t CROSS JOIN w
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.table_name = t.table_name AND s.d = w.d))
SELECT t.table_name, count(m.d) AS missing_days,
       coalesce(list_sort(list(m.d) FILTER (WHERE m.d IS NOT NULL)), CAST([] AS DATE[])) AS missing_dates,
       count(m.d) = 0 AS passed
FROM t LEFT JOIN m ON t.table_name = m.table_name GROUP BY t.table_name
