-- Claims with several adjustment rows.
SELECT a.claim_number, count(*) AS adjustment_rows, CAST(sum(adjustment_amount) AS DECIMAL(18,2)) AS adjustment_total,
       count(*) FILTER (WHERE adjustment_amount IS NULL) AS null_amounts,
       a.claim_number IN (SELECT claim_number FROM claim_headers) AS has_header
FROM payment_adjustments a GROUP BY a.claim_number HAVING count(*) > 1
