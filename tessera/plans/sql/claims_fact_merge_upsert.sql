-- Upsert of the restated slice (all headers, months from April) into the fact of headers starting before May.
WITH variants AS (SELECT 'target' AS v, DATE '2024-05-01' AS before UNION ALL SELECT 'source', DATE '9999-12-31'),
h AS (
  SELECT v, claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status
  FROM claim_headers JOIN variants ON service_start_date < before
  WHERE NOT coalesce(is_deleted, false)),
l AS (
  SELECT claim_number, line_number,
         CAST(round(billed_amount, 2) AS DECIMAL(18,2)) AS b, CAST(round(allowed_amount, 2) AS DECIMAL(18,2)) AS a,
         CAST(round(paid_amount, 2) AS DECIMAL(18,2)) AS p
  FROM claim_lines WHERE NOT coalesce(is_deleted, false)),
asm AS (
  SELECT v, h.claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status,
         count(line_number) AS line_count, sum(b) AS total_billed, sum(a) AS total_allowed, sum(p) AS total_paid
  FROM h JOIN l ON h.claim_number = l.claim_number GROUP BY ALL),
enr AS (
  SELECT asm.*, m.member_sid, m.plan_sid, pr.provider_sid, pr.provider_specialty, pr.network_tier,
         coalesce(adj.adjustment_amount, 0) AS adjustment_amount,
         asm.total_paid + coalesce(adj.adjustment_amount, 0) AS net_paid
  FROM asm
  JOIN (SELECT * FROM members WHERE coalesce(is_current, true)) m ON asm.member_id = m.member_natural_key
  JOIN (SELECT * FROM providers WHERE coalesce(is_current, true)) pr ON asm.provider_id = pr.provider_natural_key
  LEFT JOIN payment_adjustments adj ON asm.claim_number = adj.claim_number),
fact AS (
SELECT v, member_sid, provider_sid, plan_sid, CAST(date_trunc('month', service_end_date) AS DATE) AS month_ending_date,
       claim_type, provider_specialty, network_tier,
       CAST(count(DISTINCT claim_number) AS DECIMAL(18,2)) AS claim_count,
       CAST(sum(line_count) AS DECIMAL(18,2)) AS service_count,
       CAST(sum(total_billed) AS DECIMAL(18,2)) AS billed_amount,
       CAST(sum(total_allowed) AS DECIMAL(18,2)) AS allowed_amount,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid_amount,
       CAST(sum(adjustment_amount) AS DECIMAL(18,2)) AS adjustment_amount,
       CAST(sum(net_paid) AS DECIMAL(18,2)) AS net_paid
FROM enr
WHERE service_end_date IS NOT NULL
GROUP BY ALL
)
, src AS (
  SELECT * FROM fact WHERE v = 'source' AND month_ending_date >= DATE '2024-04-01'
), tgt AS (
  SELECT * FROM fact WHERE v = 'target'
)
SELECT member_sid, provider_sid, plan_sid, month_ending_date, claim_type, provider_specialty, network_tier, claim_count, service_count,
       billed_amount, allowed_amount, paid_amount, adjustment_amount, net_paid FROM src
UNION ALL
SELECT member_sid, provider_sid, plan_sid, month_ending_date, claim_type, provider_specialty, network_tier, claim_count, service_count,
       billed_amount, allowed_amount, paid_amount, adjustment_amount, net_paid FROM tgt
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.member_sid = tgt.member_sid AND src.provider_sid = tgt.provider_sid
                  AND src.plan_sid = tgt.plan_sid AND src.month_ending_date = tgt.month_ending_date
                  AND src.claim_type = tgt.claim_type)
