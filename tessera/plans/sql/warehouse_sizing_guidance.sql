-- Average load, seven-day credits and accumulated advice per warehouse.
WITH h AS (
  SELECT warehouse_name, date_trunc('hour', start_time) AS hour, avg(avg_running) AS r, avg(avg_queued_load) AS q,
         avg(avg_queued_provisioning) AS p
  FROM warehouse_load WHERE start_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00' GROUP BY ALL),
w AS (SELECT warehouse_name, avg(coalesce(r, 0)) AS run, avg(coalesce(q, 0)) AS queued, avg(coalesce(p, 0)) AS prov
      FROM h GROUP BY warehouse_name),
m AS (SELECT warehouse_name, sum(coalesce(credits_used, 0)) AS credits FROM warehouse_metering
      WHERE start_time >= TIMESTAMPTZ '2024-06-24 00:00:00+00' GROUP BY warehouse_name),
j AS (
  SELECT w.*, coalesce(m.credits, 0)::DOUBLE AS credits_7d,
         list_filter([
           CASE WHEN queued > 0.5 THEN 'Frequent queueing detected; consider 1) larger warehouse size or 2) job staggering.' END,
           CASE WHEN prov > 0.1 THEN 'Provisioning queue suggests frequent spin-ups; tune auto-resume/suspend and schedule consolidation.' END,
           CASE WHEN run < 0.5 AND coalesce(m.credits, 0) > 0 THEN 'Low average usage; evaluate smaller size or stricter auto-suspend.' END],
           lambda x: x IS NOT NULL) AS found
  FROM w LEFT JOIN m USING (warehouse_name))
SELECT warehouse_name, round(run, 2) AS avg_running, round(queued, 2) AS avg_queued, round(prov, 2) AS avg_queued_prov,
       round(credits_7d, 2) AS credits_7d,
       CASE WHEN len(found) = 0 THEN ['Usage looks balanced.'] ELSE found END AS advice
FROM j
