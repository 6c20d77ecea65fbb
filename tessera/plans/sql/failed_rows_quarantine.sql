-- Values outside a column's accepted ones, and keys without a parent, with their number of rows.
SELECT table_name, column_name, check_name, bad_value, count(*) AS failed_rows FROM (
  SELECT 'claim_headers' AS table_name, 'claim_status' AS column_name, 'accepted_values' AS check_name, claim_status AS bad_value
  FROM claim_headers WHERE claim_status IS NULL OR claim_status NOT IN ('PAID', 'DENIED', 'PENDING', 'ADJUSTED')
  UNION ALL SELECT 'claim_headers' AS table_name, 'claim_type' AS column_name, 'accepted_values' AS check_name, claim_type AS bad_value
  FROM claim_headers WHERE claim_type IS NULL OR claim_type NOT IN ('PROFESSIONAL', 'INSTITUTIONAL', 'DENTAL', 'PHARMACY')
  UNION ALL SELECT 'providers' AS table_name, 'network_tier' AS column_name, 'accepted_values' AS check_name, network_tier AS bad_value
  FROM providers WHERE network_tier IS NULL OR network_tier NOT IN ('TIER_1', 'TIER_2', 'TIER_3')
  UNION ALL SELECT 'card_transactions' AS table_name, 'category' AS column_name, 'accepted_values' AS check_name, category AS bad_value
  FROM card_transactions WHERE category IS NULL OR category NOT IN ('grocery', 'restaurant', 'gas_station', 'online_retail', 'entertainment', 'travel', 'healthcare', 'utilities')
  UNION ALL SELECT 'account_events' AS table_name, 'event_type' AS column_name, 'accepted_values' AS check_name, event_type AS bad_value
  FROM account_events WHERE event_type IS NULL OR event_type NOT IN ('usage', 'billing_charge', 'support_ticket', 'cancel_request', 'plan_change', 'login_admin')
  UNION ALL SELECT 'query_log' AS table_name, 'execution_status' AS column_name, 'accepted_values' AS check_name, execution_status AS bad_value
  FROM query_log WHERE execution_status IS NULL OR execution_status NOT IN ('SUCCESS', 'FAIL', 'INCIDENT')
  UNION ALL SELECT 'claim_headers', 'member_id', 'foreign_key', member_id
  FROM claim_headers c WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members p WHERE p.member_natural_key = c.member_id)
  UNION ALL SELECT 'claim_headers', 'provider_id', 'foreign_key', provider_id
  FROM claim_headers c WHERE provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_natural_key = c.provider_id)
  UNION ALL SELECT 'claim_lines', 'claim_number', 'foreign_key', claim_number
  FROM claim_lines c WHERE claim_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claim_headers p WHERE p.claim_number = c.claim_number)
  UNION ALL SELECT 'payment_adjustments', 'claim_number', 'foreign_key', claim_number
  FROM payment_adjustments c WHERE claim_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claim_headers p WHERE p.claim_number = c.claim_number))
GROUP BY ALL
