-- Seven-day credits per warehouse, NULL parts as 0.
SELECT warehouse_name, CAST(sum(coalesce(credits_used, 0)) AS DECIMAL(28,6)) AS credits,
       CAST(sum(coalesce(credits_used_compute, 0)) AS DECIMAL(28,6)) AS compute,
       CAST(sum(coalesce(credits_used_cloud_services, 0)) AS DECIMAL(28,6)) AS services
FROM warehouse_metering WHERE start_time >= TIMESTAMPTZ '2024-06-24 00:00:00+00'
GROUP BY warehouse_name
