-- Daily audit rows: the heaviest recent queries with signature, tuning hints, preview and readable scan size.
WITH heavy AS (
SELECT CAST(row_number() OVER (ORDER BY bytes_scanned DESC, query_id) AS INTEGER) AS rank,
       query_id, user_name, warehouse_name, database_name, schema_name, execution_time, bytes_scanned, rows_produced,
       start_time, query_text
FROM query_log
WHERE start_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND execution_status = 'SUCCESS' AND bytes_scanned >= 524288000
), sig AS (
SELECT query_id,
       substr(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(query_text, ''), '''[^'']*''', '?', 'g'),
                                                       '\b\d+\b', '?', 'g'), '\s+', ' ', 'g'))), 1, 300) AS signature
FROM query_log
), hb AS (
  SELECT query_id, lower(coalesce(query_text, '')) AS t, coalesce(query_text, '') AS raw,
         CASE WHEN coalesce(rows_produced, 0) = 0 THEN 'inf'::DOUBLE
              ELSE coalesce(bytes_scanned, 0)::DOUBLE / rows_produced END AS scan_per_row
  FROM query_log),
hh AS (
  SELECT *, list_filter([
           CASE WHEN contains(t, 'select *') THEN 'Project only needed columns (avoid SELECT *).' END,
           CASE WHEN contains(t, ' join ') THEN 'Verify join keys/selectivity; consider pre-aggregations.' END,
           CASE WHEN scan_per_row > 50000 THEN 'High scan-to-row: push filters down; consider clustering on filter columns.' END,
           CASE WHEN contains(t, 'order by') THEN 'Avoid unnecessary ORDER BY or sort late.' END,
           CASE WHEN contains(t, 'group by') THEN 'Consider incremental/summary models in dbt.' END], lambda x: x IS NOT NULL) AS found
  FROM hb),
hints AS (
SELECT query_id, scan_per_row,
       CASE WHEN len(found) = 0 THEN ['Consider clustering, incremental dbt models, and avoiding full scans.'] ELSE found END AS hints,
       substr(trim(regexp_replace(raw, '\s+', ' ', 'g')), 1, 300) AS preview
FROM hh
), se AS (
  SELECT query_id, bytes_scanned,
         (bytes_scanned >= 1024)::INT + (bytes_scanned >= 1048576)::INT + (bytes_scanned >= 1073741824)::INT
         + (bytes_scanned >= 1099511627776)::INT + (bytes_scanned >= 1125899906842624)::INT
         + (bytes_scanned >= 1152921504606846976)::INT AS k
  FROM query_log WHERE bytes_scanned IS NOT NULL),
sizes AS (
SELECT query_id, bytes_scanned,
       printf('%.1f', bytes_scanned / pow(1024, k)) || ['B', 'KB', 'MB', 'GB', 'TB', 'PB', 'EB'][k + 1] AS scan_size
FROM se
)
SELECT heavy.rank, heavy.query_id, heavy.user_name, heavy.warehouse_name, heavy.execution_time, heavy.bytes_scanned,
       heavy.rows_produced, heavy.start_time, sig.signature, hints.hints, hints.preview, sizes.scan_size
FROM heavy JOIN sig USING (query_id) JOIN hints USING (query_id) JOIN sizes USING (query_id)
WHERE heavy.rank <= 30
