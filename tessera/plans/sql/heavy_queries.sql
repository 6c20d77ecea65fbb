-- Successful queries of the last 24 hours that scanned at least 500 MiB, largest first, top 30.
SELECT CAST(row_number() OVER (ORDER BY bytes_scanned DESC, query_id) AS INTEGER) AS rank,
       query_id, user_name, warehouse_name, database_name, schema_name, execution_time, bytes_scanned, rows_produced,
       start_time, query_text
FROM query_log
WHERE start_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND execution_status = 'SUCCESS' AND bytes_scanned >= 524288000
ORDER BY rank LIMIT 30
