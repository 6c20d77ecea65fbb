-- Mean load per warehouse and hour over the last day.
SELECT warehouse_name, date_trunc('hour', start_time) AS hour, avg(avg_running) AS avg_running,
       avg(avg_queued_load) AS avg_queued_load, avg(avg_queued_provisioning) AS avg_queued_provisioning
FROM warehouse_load WHERE start_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
GROUP BY ALL
