-- Child rows whose non-NULL key matches no parent row.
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
