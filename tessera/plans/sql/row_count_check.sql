-- Rows per raw table; at least one row passes.
SELECT 'claim_headers' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_lines' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM claim_lines
UNION ALL
SELECT 'members' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM members
UNION ALL
SELECT 'providers' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM providers
UNION ALL
SELECT 'payment_adjustments' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM payment_adjustments
UNION ALL
SELECT 'ad_feed_rows' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'campaign_metrics' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM campaign_metrics
UNION ALL
SELECT 'card_transactions' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM card_transactions
UNION ALL
SELECT 'account_events' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM account_events
UNION ALL
SELECT 'query_log' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM query_log
UNION ALL
SELECT 'warehouse_load' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_metering' AS table_name, count(*) AS observed, count(*) >= 1 AS passed FROM warehouse_metering
