-- The four published expectations over the fact rows before rows without a month are rejected.
WITH variants AS (SELECT 1 AS v),
h AS (
  SELECT v, claim_number, claim_type, member_id, provider_id, service_start_date, service_end_date, claim_status
  FROM claim_headers JOIN variants ON true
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
GROUP BY ALL
)

SELECT 'row_count_min' AS "check", COUNT(*) AS observed, COUNT(*) >= 1 AS passed FROM fact
UNION ALL
SELECT 'not_null_keys', COUNT(*) FILTER (WHERE member_sid IS NULL OR provider_sid IS NULL OR plan_sid IS NULL
                                          OR month_ending_date IS NULL OR claim_type IS NULL),
       COUNT(*) FILTER (WHERE member_sid IS NULL OR provider_sid IS NULL OR plan_sid IS NULL
                              OR month_ending_date IS NULL OR claim_type IS NULL) = 0 FROM fact
UNION ALL
SELECT 'billed_nonnegative', COUNT(*) FILTER (WHERE billed_amount < 0), COUNT(*) FILTER (WHERE billed_amount < 0) = 0
FROM fact
UNION ALL
SELECT 'grain_unique', COUNT(*), COUNT(*) = 0
FROM (SELECT 1 FROM fact GROUP BY member_sid, provider_sid, plan_sid, month_ending_date, claim_type HAVING COUNT(*) > 1)
