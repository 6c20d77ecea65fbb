-- Values occurring on more than one row in each table's identifying column.
SELECT 'claim_headers' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "claim_number", count(*) AS n FROM claim_headers GROUP BY "claim_number")
UNION ALL
SELECT 'claim_lines' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "claim_number", count(*) AS n FROM claim_lines GROUP BY "claim_number")
UNION ALL
SELECT 'members' AS table_name, 'member_sid' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "member_sid", count(*) AS n FROM members GROUP BY "member_sid")
UNION ALL
SELECT 'providers' AS table_name, 'provider_sid' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "provider_sid", count(*) AS n FROM providers GROUP BY "provider_sid")
UNION ALL
SELECT 'payment_adjustments' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "claim_number", count(*) AS n FROM payment_adjustments GROUP BY "claim_number")
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "source_file", count(*) AS n FROM ad_feed_rows GROUP BY "source_file")
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "date", count(*) AS n FROM campaign_metrics GROUP BY "date")
UNION ALL
SELECT 'card_transactions' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "transaction_id", count(*) AS n FROM card_transactions GROUP BY "transaction_id")
UNION ALL
SELECT 'card_transactions' AS table_name, 'arrival_seq' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "arrival_seq", count(*) AS n FROM card_transactions GROUP BY "arrival_seq")
UNION ALL
SELECT 'account_events' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "event_time", count(*) AS n FROM account_events GROUP BY "event_time")
UNION ALL
SELECT 'query_log' AS table_name, 'query_id' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "query_id", count(*) AS n FROM query_log GROUP BY "query_id")
UNION ALL
SELECT 'warehouse_load' AS table_name, 'warehouse_name' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "warehouse_name", count(*) AS n FROM warehouse_load GROUP BY "warehouse_name")
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'warehouse_name' AS column_name, count(*) FILTER (WHERE n > 1) AS observed, count(*) FILTER (WHERE n > 1) = 0 AS passed FROM (SELECT "warehouse_name", count(*) AS n FROM warehouse_metering GROUP BY "warehouse_name")
