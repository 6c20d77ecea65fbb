-- Line-grain rows over all five tables with claim totals over every joined row.
WITH r AS (
  SELECT h.claim_number, h.claim_type, m.member_sid, pr.provider_sid, m.plan_sid, m.dob,
         pr.provider_specialty, pr.network_tier, l.service_start_date, l.service_end_date,
         CAST(round(l.billed_amount, 2) AS DECIMAL(18,2)) AS b, CAST(round(l.allowed_amount, 2) AS DECIMAL(18,2)) AS a,
         CAST(round(l.paid_amount, 2) AS DECIMAL(18,2)) AS p,
         CAST(coalesce(adj.adjustment_amount, 0) AS DECIMAL(18,2)) AS adjustment_amount
  FROM claim_headers h
  JOIN claim_lines l ON h.claim_number = l.claim_number
  JOIN members m ON h.member_id = m.member_natural_key
  JOIN providers pr ON h.provider_id = pr.provider_natural_key
  LEFT JOIN payment_adjustments adj ON h.claim_number = adj.claim_number)
SELECT claim_number, claim_type, member_sid, provider_sid, plan_sid,
       CASE WHEN year(service_start_date) - year(dob) < 18 THEN 'CHILD'
            WHEN year(service_start_date) - year(dob) < 65 THEN 'ADULT' ELSE 'SENIOR' END AS member_age_group,
       provider_specialty, network_tier, service_start_date, service_end_date,
       count(*) OVER w AS line_count,
       CAST(sum(b) OVER w AS DECIMAL(18,2)) AS total_billed,
       CAST(sum(a) OVER w AS DECIMAL(18,2)) AS total_allowed,
       CAST(sum(p) OVER w AS DECIMAL(18,2)) AS total_paid,
       adjustment_amount,
       CAST(coalesce(sum(p) OVER w, 0) + adjustment_amount AS DECIMAL(18,2)) AS net_paid
FROM r
WINDOW w AS (PARTITION BY claim_number)
