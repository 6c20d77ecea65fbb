-- Each query with the latest load reading of its warehouse that began no later than the query.
WITH readings AS (
  SELECT warehouse_name, start_time, max(end_time) AS end_time,
         max(avg_running) FILTER (WHERE NOT isnan(avg_running)) AS avg_running,
         max(avg_queued_load) FILTER (WHERE NOT isnan(avg_queued_load)) AS avg_queued_load,
         max(avg_queued_provisioning) FILTER (WHERE NOT isnan(avg_queued_provisioning)) AS avg_queued_provisioning
  FROM warehouse_load GROUP BY ALL)
SELECT q.query_id, q.warehouse_name, q.start_time, r.start_time AS reading_start, q.start_time < r.end_time AS in_interval,
       r.avg_running, r.avg_queued_load, r.avg_queued_provisioning
FROM query_log q ASOF LEFT JOIN readings r ON q.warehouse_name = r.warehouse_name AND q.start_time >= r.start_time
