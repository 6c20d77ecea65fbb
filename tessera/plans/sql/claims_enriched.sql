-- Assembled claims with current member and provider keys, age group and adjustments.
WITH h AS (
  SELECT claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status
  FROM claim_headers WHERE NOT coalesce(is_deleted, false)),
l AS (
  SELECT claim_number, line_number,
         CAST(round(billed_amount, 2) AS DECIMAL(18,2)) AS b, CAST(round(allowed_amount, 2) AS DECIMAL(18,2)) AS a,
         CAST(round(paid_amount, 2) AS DECIMAL(18,2)) AS p
  FROM claim_lines WHERE NOT coalesce(is_deleted, false)),
asm AS (
  SELECT h.claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status,
         count(line_number) AS line_count, CAST(sum(b) AS DECIMAL(18,2)) AS total_billed,
         CAST(sum(a) AS DECIMAL(18,2)) AS total_allowed, CAST(sum(p) AS DECIMAL(18,2)) AS total_paid
  FROM h JOIN l ON h.claim_number = l.claim_number GROUP BY ALL),
m AS (SELECT * FROM members WHERE coalesce(is_current, true)),
pr AS (SELECT * FROM providers WHERE coalesce(is_current, true))
SELECT asm.claim_number, asm.claim_type, m.member_sid, pr.provider_sid, m.plan_sid,
       CASE WHEN year(asm.service_start_date) - year(m.dob) < 18 THEN 'CHILD'
            WHEN year(asm.service_start_date) - year(m.dob) < 65 THEN 'ADULT' ELSE 'SENIOR' END AS member_age_group,
       pr.provider_specialty, pr.network_tier, asm.service_start_date, asm.service_end_date, asm.claim_status,
       asm.line_count, asm.total_billed, asm.total_allowed, asm.total_paid,
       CAST(coalesce(adj.adjustment_amount, 0) AS DECIMAL(18,2)) AS adjustment_amount,
       CAST(asm.total_paid + coalesce(adj.adjustment_amount, 0) AS DECIMAL(18,2)) AS net_paid
FROM asm
JOIN m ON asm.member_id = m.member_natural_key
JOIN pr ON asm.provider_id = pr.provider_natural_key
LEFT JOIN payment_adjustments adj ON asm.claim_number = adj.claim_number
