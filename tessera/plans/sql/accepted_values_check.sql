-- Rows outside each coded column's accepted list, NULL included.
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
