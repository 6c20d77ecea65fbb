-- Live headers joined to live lines; codes trimmed of spaces and upper-cased; amounts in cents.
WITH h AS (
  SELECT claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status
  FROM claim_headers WHERE NOT coalesce(is_deleted, false)),
l AS (
  SELECT claim_number, line_number, upper(trim(icd_code, ' ')) AS icd_code, upper(trim(cpt_code, ' ')) AS cpt_code,
         CAST(round(billed_amount, 2) AS DECIMAL(18,2)) AS billed_amount,
         CAST(round(allowed_amount, 2) AS DECIMAL(18,2)) AS allowed_amount,
         CAST(round(paid_amount, 2) AS DECIMAL(18,2)) AS paid_amount
  FROM claim_lines WHERE NOT coalesce(is_deleted, false))
SELECT h.claim_number, h.claim_type, h.member_id, h.provider_id, h.service_start_date, h.service_end_date,
       h.claim_status, l.line_number, l.icd_code, l.cpt_code, l.billed_amount, l.allowed_amount, l.paid_amount,
       TIMESTAMP '2024-07-01 00:00:00' AS inserted_at, 'claims_etl' AS inserted_by
FROM h JOIN l ON h.claim_number = l.claim_number
