-- Distinct categories in code-point order, coded 0..n-1.
SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT category FROM card_transactions WHERE category IS NOT NULL)
