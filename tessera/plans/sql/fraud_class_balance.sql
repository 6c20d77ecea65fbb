-- Rows and share per fraud label.
SELECT is_fraud, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY is_fraud
