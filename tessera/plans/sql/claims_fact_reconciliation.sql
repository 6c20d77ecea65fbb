-- Per claim, the last test its best header row passes, and billed money in the live lines and in the published fact.
WITH live_lines AS (
  SELECT claim_number, count(*) AS n, sum(round(billed_amount, 2)) AS billed
  FROM claim_lines WHERE NOT coalesce(is_deleted, false) GROUP BY 1),
heads AS (
  SELECT h.claim_number,
         CASE WHEN coalesce(is_deleted, false) THEN 1
              WHEN h.claim_number NOT IN (SELECT claim_number FROM live_lines WHERE claim_number IS NOT NULL) THEN 2
              WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.member_natural_key = h.member_id AND coalesce(m.is_current, true)) THEN 3
              WHEN NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_natural_key = h.provider_id AND coalesce(p.is_current, true)) THEN 4
              WHEN service_end_date IS NULL THEN 5 ELSE 6 END AS stage
  FROM claim_headers h),
-- Equal header rows form one claim of the fact whose lines count once for each of them.
fact AS (
  SELECT h.claim_number, sum(l.billed) AS billed
  FROM claim_headers h JOIN live_lines l USING (claim_number)
  JOIN members m ON m.member_natural_key = h.member_id AND coalesce(m.is_current, true)
  JOIN providers p ON p.provider_natural_key = h.provider_id AND coalesce(p.is_current, true)
  LEFT JOIN payment_adjustments a ON a.claim_number = h.claim_number
  WHERE NOT coalesce(h.is_deleted, false) AND h.service_end_date IS NOT NULL AND h.claim_type IS NOT NULL
    AND m.member_sid IS NOT NULL AND m.plan_sid IS NOT NULL AND p.provider_sid IS NOT NULL
  GROUP BY 1),
claims AS (SELECT claim_number FROM claim_headers UNION SELECT claim_number FROM claim_lines)
SELECT c.claim_number,
       coalesce(['header_deleted', 'no_live_line', 'no_member', 'no_provider', 'no_month', 'published'][s.stage], 'no_header') AS outcome,
       l.billed AS billed_source, coalesce(f.billed, 0) AS billed_in_fact
FROM claims c LEFT JOIN (SELECT claim_number, max(stage) AS stage FROM heads GROUP BY 1) s USING (claim_number)
LEFT JOIN live_lines l USING (claim_number) LEFT JOIN fact f USING (claim_number)
WHERE c.claim_number IS NOT NULL
