-- One row per distinct live header with its line count and amount totals.
WITH h AS (
  SELECT claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status
  FROM claim_headers WHERE NOT coalesce(is_deleted, false)),
l AS (
  SELECT claim_number, line_number,
         CAST(round(billed_amount, 2) AS DECIMAL(18,2)) AS b, CAST(round(allowed_amount, 2) AS DECIMAL(18,2)) AS a,
         CAST(round(paid_amount, 2) AS DECIMAL(18,2)) AS p
  FROM claim_lines WHERE NOT coalesce(is_deleted, false))
SELECT h.claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status,
       count(line_number) AS line_count, CAST(sum(b) AS DECIMAL(18,2)) AS total_billed,
       CAST(sum(a) AS DECIMAL(18,2)) AS total_allowed, CAST(sum(p) AS DECIMAL(18,2)) AS total_paid,
       TIMESTAMP '2024-07-01 00:00:00' AS inserted_at, 'claims_etl' AS inserted_by
FROM h JOIN l ON h.claim_number = l.claim_number
GROUP BY ALL
