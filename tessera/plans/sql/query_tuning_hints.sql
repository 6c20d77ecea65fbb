-- Scan-to-row ratio, ordered hints and one-line preview per query.
WITH b AS (
  SELECT query_id, lower(coalesce(query_text, '')) AS t, coalesce(query_text, '') AS raw,
         CASE WHEN coalesce(rows_produced, 0) = 0 THEN 'inf'::DOUBLE
              ELSE coalesce(bytes_scanned, 0)::DOUBLE / rows_produced END AS scan_per_row
  FROM query_log),
h AS (
  SELECT *, list_filter([
           CASE WHEN contains(t, 'select *') THEN 'Project only needed columns (avoid SELECT *).' END,
           CASE WHEN contains(t, ' join ') THEN 'Verify join keys/selectivity; consider pre-aggregations.' END,
           CASE WHEN scan_per_row > 50000 THEN 'High scan-to-row: push filters down; consider clustering on filter columns.' END,
           CASE WHEN contains(t, 'order by') THEN 'Avoid unnecessary ORDER BY or sort late.' END,
           CASE WHEN contains(t, 'group by') THEN 'Consider incremental/summary models in dbt.' END], lambda x: x IS NOT NULL) AS found
  FROM b)
SELECT query_id, scan_per_row,
       CASE WHEN len(found) = 0 THEN ['Consider clustering, incremental dbt models, and avoiding full scans.'] ELSE found END AS hints,
       substr(trim(regexp_replace(raw, '\s+', ' ', 'g')), 1, 300) AS preview
FROM h
