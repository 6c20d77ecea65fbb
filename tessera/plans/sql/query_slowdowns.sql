-- Median running time per query shape, last week against the four weeks before.
WITH runs AS (
  SELECT substr(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(query_text, ''), '''[^'']*''', '?', 'g'),
                                                       '\b\d+\b', '?', 'g'), '\s+', ' ', 'g'))), 1, 300) AS signature,
         execution_time, start_time >= TIMESTAMP '2024-06-24' AS recent
  FROM query_log
  WHERE execution_status = 'SUCCESS' AND start_time >= TIMESTAMP '2024-05-27' AND start_time < TIMESTAMP '2024-07-01'),
shapes AS (
  SELECT signature, count(*) FILTER (WHERE recent) AS recent_runs, count(*) FILTER (WHERE NOT recent) AS earlier_runs,
         median(execution_time) FILTER (WHERE recent) AS recent_median_ms,
         median(execution_time) FILTER (WHERE NOT recent) AS earlier_median_ms
  FROM runs GROUP BY signature)
SELECT *, CASE WHEN earlier_median_ms <> 0 THEN recent_median_ms / earlier_median_ms END AS ratio,
       recent_runs * (recent_median_ms - earlier_median_ms) AS added_ms
FROM shapes WHERE recent_runs > 0 AND earlier_runs > 0
