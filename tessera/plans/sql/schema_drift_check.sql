-- Missing, extra and retyped columns per raw table against its expected schema; names case-insensitive, types by family.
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
