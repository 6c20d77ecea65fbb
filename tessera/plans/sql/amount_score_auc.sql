-- Probability that a random fraud row has a larger amount than a random legitimate one, ties half.
WITH r AS (SELECT amount, is_fraud FROM card_transactions WHERE amount IS NOT NULL AND is_fraud IS NOT NULL),
k AS (SELECT amount, is_fraud, rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2.0 AS rk FROM r),
s AS (SELECT count(*) FILTER (WHERE is_fraud) AS P, count(*) FILTER (WHERE NOT is_fraud) AS N,
             sum(rk) FILTER (WHERE is_fraud) AS rs FROM k)
SELECT CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS roc_auc, P AS positives, N AS negatives FROM s
