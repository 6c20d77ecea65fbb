-- Compute plus cloud-services credits per day and warehouse over thirty days, newest first.
SELECT CAST(start_time AS DATE) AS usage_date, warehouse_name,
       CAST(sum(credits_used_compute + credits_used_cloud_services) AS DECIMAL(28,6)) AS credits
FROM warehouse_metering WHERE start_time >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY ALL ORDER BY usage_date DESC, warehouse_name
