-- The declared suite over claims, events and query tables: each check's result as its single-check query
-- defines it, and one overall row counting failed checks.
WITH sd AS (
WITH expected(table_name, column_name, family) AS (VALUES
  ('claim_headers', 'claim_number', 'text'), ('claim_headers', 'claim_type', 'text'),
  ('claim_headers', 'member_id', 'text'), ('claim_headers', 'provider_id', 'text'),
  ('claim_headers', 'service_start_date', 'date'), ('claim_headers', 'service_end_date', 'date'),
  ('claim_headers', 'claim_status', 'text'), ('claim_headers', 'is_deleted', 'boolean'),
  ('claim_lines', 'claim_number', 'text'), ('claim_lines', 'line_number', 'integral'),
  ('claim_lines', 'icd_code', 'text'), ('claim_lines', 'cpt_code', 'text'),
  ('claim_lines', 'billed_amount', 'decimal'), ('claim_lines', 'allowed_amount', 'decimal'),
  ('claim_lines', 'paid_amount', 'decimal'), ('claim_lines', 'is_deleted', 'boolean'),
  ('claim_lines', 'member_id', 'text'), ('claim_lines', 'provider_id', 'text'),
  ('claim_lines', 'service_start_date', 'date'), ('claim_lines', 'service_end_date', 'date'),
  ('card_transactions', 'transaction_id', 'text'), ('card_transactions', 'user_id', 'text'),
  ('card_transactions', 'amount', 'floating'), ('card_transactions', 'merchant', 'text'),
  ('card_transactions', 'category', 'text'), ('card_transactions', 'timestamp', 'timestamp'),
  ('card_transactions', 'latitude', 'floating'), ('card_transactions', 'longitude', 'floating'),
  ('card_transactions', 'device_id', 'text'), ('card_transactions', 'ip_address', 'text'),
  ('card_transactions', 'is_fraud', 'boolean'),
  ('account_events', 'event_time', 'timestamp'), ('account_events', 'account_id', 'text'),
  ('account_events', 'user_id', 'text'), ('account_events', 'event_type', 'text'),
  ('account_events', 'payload', 'text'),
  ('query_log', 'query_id', 'text'), ('query_log', 'user_name', 'text'), ('query_log', 'warehouse_name', 'text'),
  ('query_log', 'database_name', 'text'), ('query_log', 'schema_name', 'text'),
  ('query_log', 'execution_time', 'integral'), ('query_log', 'bytes_scanned', 'integral'),
  ('query_log', 'rows_produced', 'integral'), ('query_log', 'start_time', 'timestamp'),
  ('query_log', 'query_text', 'text'), ('query_log', 'execution_status', 'text'),
  ('warehouse_load', 'warehouse_name', 'text'), ('warehouse_load', 'start_time', 'timestamp'),
  ('warehouse_load', 'avg_running', 'floating'), ('warehouse_load', 'avg_queued_load', 'floating'),
  ('warehouse_load', 'avg_queued_provisioning', 'floating'),
  ('warehouse_metering', 'warehouse_name', 'text'), ('warehouse_metering', 'start_time', 'timestamp'),
  ('warehouse_metering', 'credits_used', 'decimal'), ('warehouse_metering', 'credits_used_compute', 'decimal'),
  ('warehouse_metering', 'credits_used_cloud_services', 'decimal')
), actual AS (
  SELECT table_name, lower(column_name) AS column_name,
         CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'UTINYINT', 'USMALLINT',
                                 'UINTEGER', 'UBIGINT') THEN 'integral'
              WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
              WHEN data_type IN ('FLOAT', 'DOUBLE', 'REAL') THEN 'floating'
              WHEN data_type = 'VARCHAR' THEN 'text'
              WHEN data_type = 'BOOLEAN' THEN 'boolean'
              WHEN data_type = 'DATE' THEN 'date'
              WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
              ELSE lower(data_type) END AS family
  FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM expected)
), both_sides AS (
  SELECT COALESCE(e.table_name, a.table_name) AS table_name, COALESCE(e.column_name, a.column_name) AS column_name,
         e.family AS want, a.family AS have
  FROM expected e FULL JOIN actual a ON e.table_name = a.table_name AND e.column_name = a.column_name
), drift AS (
  SELECT table_name,
         COALESCE(list_sort(list(column_name) FILTER (WHERE have IS NULL)), []) AS missing,
         COALESCE(list_sort(list(column_name) FILTER (WHERE want IS NULL)), []) AS extra,
         COALESCE(list_sort(list(column_name) FILTER (WHERE have <> want)), []) AS retyped
  FROM both_sides GROUP BY table_name
)
SELECT table_name, missing, extra, retyped, len(missing) + len(extra) + len(retyped) = 0 AS passed FROM drift
),
rc AS (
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
),
nn AS (
SELECT 'claim_headers' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE "claim_number" IS NULL) AS null_count, count(*) FILTER (WHERE "claim_number" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'claim_type' AS column_name, count(*) FILTER (WHERE "claim_type" IS NULL) AS null_count, count(*) FILTER (WHERE "claim_type" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'member_id' AS column_name, count(*) FILTER (WHERE "member_id" IS NULL) AS null_count, count(*) FILTER (WHERE "member_id" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'provider_id' AS column_name, count(*) FILTER (WHERE "provider_id" IS NULL) AS null_count, count(*) FILTER (WHERE "provider_id" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'service_start_date' AS column_name, count(*) FILTER (WHERE "service_start_date" IS NULL) AS null_count, count(*) FILTER (WHERE "service_start_date" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'service_end_date' AS column_name, count(*) FILTER (WHERE "service_end_date" IS NULL) AS null_count, count(*) FILTER (WHERE "service_end_date" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'claim_status' AS column_name, count(*) FILTER (WHERE "claim_status" IS NULL) AS null_count, count(*) FILTER (WHERE "claim_status" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_headers' AS table_name, 'is_deleted' AS column_name, count(*) FILTER (WHERE "is_deleted" IS NULL) AS null_count, count(*) FILTER (WHERE "is_deleted" IS NULL) = 0 AS passed FROM claim_headers
UNION ALL
SELECT 'claim_lines' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE "claim_number" IS NULL) AS null_count, count(*) FILTER (WHERE "claim_number" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'line_number' AS column_name, count(*) FILTER (WHERE "line_number" IS NULL) AS null_count, count(*) FILTER (WHERE "line_number" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'icd_code' AS column_name, count(*) FILTER (WHERE "icd_code" IS NULL) AS null_count, count(*) FILTER (WHERE "icd_code" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'cpt_code' AS column_name, count(*) FILTER (WHERE "cpt_code" IS NULL) AS null_count, count(*) FILTER (WHERE "cpt_code" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'billed_amount' AS column_name, count(*) FILTER (WHERE "billed_amount" IS NULL) AS null_count, count(*) FILTER (WHERE "billed_amount" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'allowed_amount' AS column_name, count(*) FILTER (WHERE "allowed_amount" IS NULL) AS null_count, count(*) FILTER (WHERE "allowed_amount" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'paid_amount' AS column_name, count(*) FILTER (WHERE "paid_amount" IS NULL) AS null_count, count(*) FILTER (WHERE "paid_amount" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'is_deleted' AS column_name, count(*) FILTER (WHERE "is_deleted" IS NULL) AS null_count, count(*) FILTER (WHERE "is_deleted" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'member_id' AS column_name, count(*) FILTER (WHERE "member_id" IS NULL) AS null_count, count(*) FILTER (WHERE "member_id" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'provider_id' AS column_name, count(*) FILTER (WHERE "provider_id" IS NULL) AS null_count, count(*) FILTER (WHERE "provider_id" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'service_start_date' AS column_name, count(*) FILTER (WHERE "service_start_date" IS NULL) AS null_count, count(*) FILTER (WHERE "service_start_date" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'claim_lines' AS table_name, 'service_end_date' AS column_name, count(*) FILTER (WHERE "service_end_date" IS NULL) AS null_count, count(*) FILTER (WHERE "service_end_date" IS NULL) = 0 AS passed FROM claim_lines
UNION ALL
SELECT 'members' AS table_name, 'member_sid' AS column_name, count(*) FILTER (WHERE "member_sid" IS NULL) AS null_count, count(*) FILTER (WHERE "member_sid" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'members' AS table_name, 'member_natural_key' AS column_name, count(*) FILTER (WHERE "member_natural_key" IS NULL) AS null_count, count(*) FILTER (WHERE "member_natural_key" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'members' AS table_name, 'dob' AS column_name, count(*) FILTER (WHERE "dob" IS NULL) AS null_count, count(*) FILTER (WHERE "dob" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'members' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, count(*) FILTER (WHERE "gender" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'members' AS table_name, 'is_current' AS column_name, count(*) FILTER (WHERE "is_current" IS NULL) AS null_count, count(*) FILTER (WHERE "is_current" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'members' AS table_name, 'plan_sid' AS column_name, count(*) FILTER (WHERE "plan_sid" IS NULL) AS null_count, count(*) FILTER (WHERE "plan_sid" IS NULL) = 0 AS passed FROM members
UNION ALL
SELECT 'providers' AS table_name, 'provider_sid' AS column_name, count(*) FILTER (WHERE "provider_sid" IS NULL) AS null_count, count(*) FILTER (WHERE "provider_sid" IS NULL) = 0 AS passed FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'provider_natural_key' AS column_name, count(*) FILTER (WHERE "provider_natural_key" IS NULL) AS null_count, count(*) FILTER (WHERE "provider_natural_key" IS NULL) = 0 AS passed FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'provider_specialty' AS column_name, count(*) FILTER (WHERE "provider_specialty" IS NULL) AS null_count, count(*) FILTER (WHERE "provider_specialty" IS NULL) = 0 AS passed FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'network_tier' AS column_name, count(*) FILTER (WHERE "network_tier" IS NULL) AS null_count, count(*) FILTER (WHERE "network_tier" IS NULL) = 0 AS passed FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'is_current' AS column_name, count(*) FILTER (WHERE "is_current" IS NULL) AS null_count, count(*) FILTER (WHERE "is_current" IS NULL) = 0 AS passed FROM providers
UNION ALL
SELECT 'payment_adjustments' AS table_name, 'claim_number' AS column_name, count(*) FILTER (WHERE "claim_number" IS NULL) AS null_count, count(*) FILTER (WHERE "claim_number" IS NULL) = 0 AS passed FROM payment_adjustments
UNION ALL
SELECT 'payment_adjustments' AS table_name, 'adjustment_amount' AS column_name, count(*) FILTER (WHERE "adjustment_amount" IS NULL) AS null_count, count(*) FILTER (WHERE "adjustment_amount" IS NULL) = 0 AS passed FROM payment_adjustments
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE "source_file" IS NULL) AS null_count, count(*) FILTER (WHERE "source_file" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'campaign_id' AS column_name, count(*) FILTER (WHERE "campaign_id" IS NULL) AS null_count, count(*) FILTER (WHERE "campaign_id" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'product' AS column_name, count(*) FILTER (WHERE "product" IS NULL) AS null_count, count(*) FILTER (WHERE "product" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'impressions' AS column_name, count(*) FILTER (WHERE "impressions" IS NULL) AS null_count, count(*) FILTER (WHERE "impressions" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'clicks' AS column_name, count(*) FILTER (WHERE "clicks" IS NULL) AS null_count, count(*) FILTER (WHERE "clicks" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'spend' AS column_name, count(*) FILTER (WHERE "spend" IS NULL) AS null_count, count(*) FILTER (WHERE "spend" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'ad_feed_rows' AS table_name, 'conversions' AS column_name, count(*) FILTER (WHERE "conversions" IS NULL) AS null_count, count(*) FILTER (WHERE "conversions" IS NULL) = 0 AS passed FROM ad_feed_rows
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS null_count, count(*) FILTER (WHERE "date" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'platform' AS column_name, count(*) FILTER (WHERE "platform" IS NULL) AS null_count, count(*) FILTER (WHERE "platform" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'campaign_name' AS column_name, count(*) FILTER (WHERE "campaign_name" IS NULL) AS null_count, count(*) FILTER (WHERE "campaign_name" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'impressions' AS column_name, count(*) FILTER (WHERE "impressions" IS NULL) AS null_count, count(*) FILTER (WHERE "impressions" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'clicks' AS column_name, count(*) FILTER (WHERE "clicks" IS NULL) AS null_count, count(*) FILTER (WHERE "clicks" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'spend' AS column_name, count(*) FILTER (WHERE "spend" IS NULL) AS null_count, count(*) FILTER (WHERE "spend" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'conversions' AS column_name, count(*) FILTER (WHERE "conversions" IS NULL) AS null_count, count(*) FILTER (WHERE "conversions" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'campaign_metrics' AS table_name, 'revenue' AS column_name, count(*) FILTER (WHERE "revenue" IS NULL) AS null_count, count(*) FILTER (WHERE "revenue" IS NULL) = 0 AS passed FROM campaign_metrics
UNION ALL
SELECT 'card_transactions' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE "transaction_id" IS NULL) AS null_count, count(*) FILTER (WHERE "transaction_id" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) FILTER (WHERE "user_id" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE "amount" IS NULL) AS null_count, count(*) FILTER (WHERE "amount" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'merchant' AS column_name, count(*) FILTER (WHERE "merchant" IS NULL) AS null_count, count(*) FILTER (WHERE "merchant" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL) AS null_count, count(*) FILTER (WHERE "category" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_count, count(*) FILTER (WHERE "timestamp" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL) AS null_count, count(*) FILTER (WHERE "latitude" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL) AS null_count, count(*) FILTER (WHERE "longitude" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'device_id' AS column_name, count(*) FILTER (WHERE "device_id" IS NULL) AS null_count, count(*) FILTER (WHERE "device_id" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'ip_address' AS column_name, count(*) FILTER (WHERE "ip_address" IS NULL) AS null_count, count(*) FILTER (WHERE "ip_address" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'is_fraud' AS column_name, count(*) FILTER (WHERE "is_fraud" IS NULL) AS null_count, count(*) FILTER (WHERE "is_fraud" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS table_name, 'arrival_seq' AS column_name, count(*) FILTER (WHERE "arrival_seq" IS NULL) AS null_count, count(*) FILTER (WHERE "arrival_seq" IS NULL) = 0 AS passed FROM card_transactions
UNION ALL
SELECT 'account_events' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE "event_time" IS NULL) AS null_count, count(*) FILTER (WHERE "event_time" IS NULL) = 0 AS passed FROM account_events
UNION ALL
SELECT 'account_events' AS table_name, 'account_id' AS column_name, count(*) FILTER (WHERE "account_id" IS NULL) AS null_count, count(*) FILTER (WHERE "account_id" IS NULL) = 0 AS passed FROM account_events
UNION ALL
SELECT 'account_events' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE "user_id" IS NULL) AS null_count, count(*) FILTER (WHERE "user_id" IS NULL) = 0 AS passed FROM account_events
UNION ALL
SELECT 'account_events' AS table_name, 'event_type' AS column_name, count(*) FILTER (WHERE "event_type" IS NULL) AS null_count, count(*) FILTER (WHERE "event_type" IS NULL) = 0 AS passed FROM account_events
UNION ALL
SELECT 'account_events' AS table_name, 'payload' AS column_name, count(*) FILTER (WHERE "payload" IS NULL) AS null_count, count(*) FILTER (WHERE "payload" IS NULL) = 0 AS passed FROM account_events
UNION ALL
SELECT 'query_log' AS table_name, 'query_id' AS column_name, count(*) FILTER (WHERE "query_id" IS NULL) AS null_count, count(*) FILTER (WHERE "query_id" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'user_name' AS column_name, count(*) FILTER (WHERE "user_name" IS NULL) AS null_count, count(*) FILTER (WHERE "user_name" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'warehouse_name' AS column_name, count(*) FILTER (WHERE "warehouse_name" IS NULL) AS null_count, count(*) FILTER (WHERE "warehouse_name" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'database_name' AS column_name, count(*) FILTER (WHERE "database_name" IS NULL) AS null_count, count(*) FILTER (WHERE "database_name" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'schema_name' AS column_name, count(*) FILTER (WHERE "schema_name" IS NULL) AS null_count, count(*) FILTER (WHERE "schema_name" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'execution_time' AS column_name, count(*) FILTER (WHERE "execution_time" IS NULL) AS null_count, count(*) FILTER (WHERE "execution_time" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'bytes_scanned' AS column_name, count(*) FILTER (WHERE "bytes_scanned" IS NULL) AS null_count, count(*) FILTER (WHERE "bytes_scanned" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'rows_produced' AS column_name, count(*) FILTER (WHERE "rows_produced" IS NULL) AS null_count, count(*) FILTER (WHERE "rows_produced" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE "start_time" IS NULL) AS null_count, count(*) FILTER (WHERE "start_time" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'query_text' AS column_name, count(*) FILTER (WHERE "query_text" IS NULL) AS null_count, count(*) FILTER (WHERE "query_text" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'query_log' AS table_name, 'execution_status' AS column_name, count(*) FILTER (WHERE "execution_status" IS NULL) AS null_count, count(*) FILTER (WHERE "execution_status" IS NULL) = 0 AS passed FROM query_log
UNION ALL
SELECT 'warehouse_load' AS table_name, 'warehouse_name' AS column_name, count(*) FILTER (WHERE "warehouse_name" IS NULL) AS null_count, count(*) FILTER (WHERE "warehouse_name" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_load' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE "start_time" IS NULL) AS null_count, count(*) FILTER (WHERE "start_time" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_load' AS table_name, 'end_time' AS column_name, count(*) FILTER (WHERE "end_time" IS NULL) AS null_count, count(*) FILTER (WHERE "end_time" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_load' AS table_name, 'avg_running' AS column_name, count(*) FILTER (WHERE "avg_running" IS NULL) AS null_count, count(*) FILTER (WHERE "avg_running" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_load' AS table_name, 'avg_queued_load' AS column_name, count(*) FILTER (WHERE "avg_queued_load" IS NULL) AS null_count, count(*) FILTER (WHERE "avg_queued_load" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_load' AS table_name, 'avg_queued_provisioning' AS column_name, count(*) FILTER (WHERE "avg_queued_provisioning" IS NULL) AS null_count, count(*) FILTER (WHERE "avg_queued_provisioning" IS NULL) = 0 AS passed FROM warehouse_load
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'warehouse_name' AS column_name, count(*) FILTER (WHERE "warehouse_name" IS NULL) AS null_count, count(*) FILTER (WHERE "warehouse_name" IS NULL) = 0 AS passed FROM warehouse_metering
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'start_time' AS column_name, count(*) FILTER (WHERE "start_time" IS NULL) AS null_count, count(*) FILTER (WHERE "start_time" IS NULL) = 0 AS passed FROM warehouse_metering
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'end_time' AS column_name, count(*) FILTER (WHERE "end_time" IS NULL) AS null_count, count(*) FILTER (WHERE "end_time" IS NULL) = 0 AS passed FROM warehouse_metering
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'credits_used' AS column_name, count(*) FILTER (WHERE "credits_used" IS NULL) AS null_count, count(*) FILTER (WHERE "credits_used" IS NULL) = 0 AS passed FROM warehouse_metering
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'credits_used_compute' AS column_name, count(*) FILTER (WHERE "credits_used_compute" IS NULL) AS null_count, count(*) FILTER (WHERE "credits_used_compute" IS NULL) = 0 AS passed FROM warehouse_metering
UNION ALL
SELECT 'warehouse_metering' AS table_name, 'credits_used_cloud_services' AS column_name, count(*) FILTER (WHERE "credits_used_cloud_services" IS NULL) AS null_count, count(*) FILTER (WHERE "credits_used_cloud_services" IS NULL) = 0 AS passed FROM warehouse_metering
),
uq AS (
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
),
av AS (
SELECT table_name, column_name, observed, observed = 0 AS passed FROM (
SELECT 'claim_headers' AS table_name, 'claim_status' AS column_name,
       count(*) FILTER (WHERE claim_status IS NULL OR claim_status NOT IN ('PAID', 'DENIED', 'PENDING', 'ADJUSTED')) AS observed
FROM claim_headers
UNION ALL SELECT 'claim_headers', 'claim_type',
       count(*) FILTER (WHERE claim_type IS NULL OR claim_type NOT IN ('PROFESSIONAL', 'INSTITUTIONAL', 'DENTAL', 'PHARMACY')) FROM claim_headers
UNION ALL SELECT 'providers', 'network_tier',
       count(*) FILTER (WHERE network_tier IS NULL OR network_tier NOT IN ('TIER_1', 'TIER_2', 'TIER_3')) FROM providers
UNION ALL SELECT 'card_transactions', 'category',
       count(*) FILTER (WHERE category IS NULL OR category NOT IN ('grocery', 'restaurant', 'gas_station', 'online_retail',
                                                                 'entertainment', 'travel', 'healthcare', 'utilities')) FROM card_transactions
UNION ALL SELECT 'account_events', 'event_type',
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('usage', 'billing_charge', 'support_ticket', 'cancel_request',
                                                                     'plan_change', 'login_admin')) FROM account_events
UNION ALL SELECT 'query_log', 'execution_status',
       count(*) FILTER (WHERE execution_status IS NULL OR execution_status NOT IN ('SUCCESS', 'FAIL', 'INCIDENT')) FROM query_log
)
),
fk AS (
WITH r AS (
  SELECT 'claim_headers' AS table_name, 'member_id' AS column_name, 'members' AS ref_table, 'member_natural_key' AS ref_column,
         (SELECT count(*) FROM claim_headers c WHERE member_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_natural_key = c.member_id)) AS observed
  UNION ALL SELECT 'claim_headers', 'provider_id', 'providers', 'provider_natural_key',
         (SELECT count(*) FROM claim_headers c WHERE provider_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_natural_key = c.provider_id))
  UNION ALL SELECT 'claim_lines', 'claim_number', 'claim_headers', 'claim_number',
         (SELECT count(*) FROM claim_lines c WHERE claim_number IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM claim_headers p WHERE p.claim_number = c.claim_number))
  UNION ALL SELECT 'payment_adjustments', 'claim_number', 'claim_headers', 'claim_number',
         (SELECT count(*) FROM payment_adjustments c WHERE claim_number IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM claim_headers p WHERE p.claim_number = c.claim_number)))
SELECT *, observed = 0 AS passed FROM r
),
fr AS (
WITH r AS (
  SELECT 'account_events' AS table_name, 'event_time' AS column_name, max(event_time)::TIMESTAMP AS newest FROM account_events
  UNION ALL SELECT 'query_log', 'start_time', max(start_time)::TIMESTAMP FROM query_log
  UNION ALL SELECT 'card_transactions', 'timestamp', max("timestamp")::TIMESTAMP FROM card_transactions
  UNION ALL SELECT 'warehouse_metering', 'start_time', max(start_time)::TIMESTAMP FROM warehouse_metering)
SELECT table_name, column_name, newest,
       (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours,
       coalesce((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(newest)) / 3.6e9 <= 24, false) AS passed
FROM r
),
pc AS (
WITH w AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-06-25', DATE '2024-07-02', INTERVAL 1 DAY) t(d)),
s AS (
  SELECT 'claim_headers' AS table_name, service_start_date AS d FROM claim_headers
  UNION ALL SELECT 'campaign_metrics', date FROM campaign_metrics
  UNION ALL SELECT 'account_events', CAST(event_time AS DATE) FROM account_events
  UNION ALL SELECT 'query_log', CAST(start_time AS DATE) FROM query_log),
t AS (SELECT * FROM (VALUES ('claim_headers'), ('campaign_metrics'), ('account_events'), ('query_log')) v(table_name)),
m AS (SELECT t.table_name, w.d FROM t CROSS JOIN w
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.table_name = t.table_name AND s.d = w.d))
SELECT t.table_name, count(m.d) AS missing_days,
       coalesce(list_sort(list(m.d) FILTER (WHERE m.d IS NOT NULL)), CAST([] AS DATE[])) AS missing_dates,
       count(m.d) = 0 AS passed
FROM t LEFT JOIN m ON t.table_name = m.table_name GROUP BY t.table_name
),
bt AS (
SELECT 'claim_lines' AS table_name, 'billed_amount' AS column_name, count(*) FILTER (WHERE billed_amount < 0) AS observed,
       count(*) FILTER (WHERE billed_amount < 0) = 0 AS passed FROM claim_lines
UNION ALL SELECT 'claim_lines', 'allowed_amount', count(*) FILTER (WHERE allowed_amount < 0), count(*) FILTER (WHERE allowed_amount < 0) = 0 FROM claim_lines
UNION ALL SELECT 'claim_lines', 'paid_amount', count(*) FILTER (WHERE paid_amount < 0), count(*) FILTER (WHERE paid_amount < 0) = 0 FROM claim_lines
UNION ALL SELECT 'ad_feed_rows', 'spend', count(*) FILTER (WHERE NOT isnan(spend) AND spend < 0),
       count(*) FILTER (WHERE NOT isnan(spend) AND spend < 0) = 0 FROM ad_feed_rows
),
detail AS (
  SELECT table_name, 'schema_drift' AS check_name, CAST(len(missing) + len(extra) + len(retyped) AS DOUBLE) AS observed, passed
  FROM sd WHERE table_name = 'claim_headers'
  UNION ALL
  SELECT table_name, 'row_count_min', observed, passed FROM rc WHERE table_name = 'claim_headers'
  UNION ALL
  SELECT table_name, 'not_null:' || column_name, null_count, passed FROM nn
  WHERE (table_name, column_name) IN (('claim_headers', 'claim_number'), ('claim_headers', 'member_id'),
                                      ('claim_lines', 'claim_number'))
  UNION ALL
  SELECT table_name, 'unique:' || column_name, observed, passed FROM uq
  WHERE (table_name, column_name) IN (('claim_headers', 'claim_number'), ('query_log', 'query_id'))
  UNION ALL
  SELECT table_name, 'accepted_values:' || column_name, observed, passed FROM av
  WHERE (table_name, column_name) IN (('claim_headers', 'claim_status'), ('account_events', 'event_type'))
  UNION ALL
  SELECT table_name, 'foreign_key:' || column_name, observed, passed FROM fk
  WHERE (table_name, column_name) IN (('claim_headers', 'member_id'), ('claim_lines', 'claim_number'))
  UNION ALL
  SELECT table_name, 'freshness:' || column_name, age_hours, passed FROM fr
  WHERE (table_name, column_name) IN (('account_events', 'event_time'), ('query_log', 'start_time'))
  UNION ALL
  SELECT table_name, 'partition_coverage:service_start_date', missing_days, passed FROM pc
  WHERE table_name = 'claim_headers'
  UNION ALL
  SELECT table_name, 'between:' || column_name, observed, passed FROM bt
  WHERE (table_name, column_name) IN (('claim_lines', 'billed_amount'))
)
SELECT table_name, check_name, CAST(observed AS DOUBLE) AS observed, passed FROM detail
UNION ALL
SELECT '*', 'suite', CAST(count(*) FILTER (WHERE NOT passed) AS DOUBLE), count(*) FILTER (WHERE NOT passed) = 0 FROM detail
