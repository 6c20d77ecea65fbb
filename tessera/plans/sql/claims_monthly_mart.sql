-- Monthly mart over the line-grain rows, repeating claim totals per joined row.
WITH r AS (
  SELECT h.claim_number, h.claim_type, m.member_sid, pr.provider_sid, m.plan_sid,
         pr.provider_specialty, pr.network_tier, l.service_end_date,
         CAST(round(l.billed_amount, 2) AS DECIMAL(18,2)) AS b, CAST(round(l.allowed_amount, 2) AS DECIMAL(18,2)) AS a,
         CAST(round(l.paid_amount, 2) AS DECIMAL(18,2)) AS p,
         CAST(coalesce(adj.adjustment_amount, 0) AS DECIMAL(18,2)) AS adjustment_amount
  FROM claim_headers h
  JOIN claim_lines l ON h.claim_number = l.claim_number
  JOIN members m ON h.member_id = m.member_natural_key
  JOIN providers pr ON h.provider_id = pr.provider_natural_key
  LEFT JOIN payment_adjustments adj ON h.claim_number = adj.claim_number),
le AS (
  SELECT *, count(*) OVER w AS line_count, sum(b) OVER w AS total_billed, sum(a) OVER w AS total_allowed,
         sum(p) OVER w AS total_paid, coalesce(sum(p) OVER w, 0) + adjustment_amount AS net_paid
  FROM r WINDOW w AS (PARTITION BY claim_number))
SELECT member_sid, plan_sid, provider_sid, provider_specialty, network_tier,
       CAST(date_trunc('month', service_end_date) AS DATE) AS month_ending_date, claim_type,
       count(DISTINCT claim_number) AS claim_count, sum(line_count) AS service_count,
       CAST(sum(total_billed) AS DECIMAL(18,2)) AS billed_amount, CAST(sum(total_allowed) AS DECIMAL(18,2)) AS allowed_amount,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS paid_amount, CAST(sum(adjustment_amount) AS DECIMAL(18,2)) AS adjustment_amount,
       CAST(sum(net_paid) AS DECIMAL(18,2)) AS net_paid
FROM le GROUP BY ALL
