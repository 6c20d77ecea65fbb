-- Grain combinations that repeat.
SELECT 'claim_lines' AS table_name, ['claim_number', 'line_number'] AS grain, count(*) FILTER (WHERE n > 1) AS observed,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT claim_number, line_number, count(*) AS n FROM claim_lines GROUP BY ALL)
UNION ALL SELECT 'warehouse_metering', ['warehouse_name', 'start_time'], count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT warehouse_name, start_time, count(*) AS n FROM warehouse_metering GROUP BY ALL)
UNION ALL SELECT 'campaign_metrics', ['date', 'campaign_name'], count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE n > 1) = 0
FROM (SELECT date, campaign_name, count(*) AS n FROM campaign_metrics GROUP BY ALL)
