-- Hours from each log table's newest timestamp to the run time.
WITH r AS (
  SELECT 'account_events' AS table_name, 'event_time' AS column_name, max(event_time)::TIMESTAMP AS newest FROM account_events
  UNION ALL SELECT 'query_log', 'start_time', max(start_time)::TIMESTAMP FROM query_log
  UNION ALL SELECT 'card_transactions', 'timestamp', max("timestamp")::TIMESTAMP FROM card_transactions
  UNION ALL SELECT 'warehouse_metering', 'start_time', max(start_time)::TIMESTAMP FROM warehouse_metering)
SELECT table_name, column_name, newest,
       (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours,
       coalesce((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest)) / 3.6e9 <= 24, false) AS passed
FROM r
