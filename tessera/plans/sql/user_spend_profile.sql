-- Spending per user; a transaction's weight halves every 30 days.
WITH tx AS (
  SELECT DISTINCT * EXCLUDE (arrival_seq) FROM card_transactions
  WHERE "timestamp" < TIMESTAMP '2024-07-01' AND isfinite(amount)),
w AS (
  SELECT user_id, amount, pow(0.5, (epoch_us(TIMESTAMP '2024-07-01') - epoch_us("timestamp")) / (30 * 86400e6)) AS weight FROM tx)
SELECT user_id, count(*) AS transactions, sum(weight * amount) AS weighted_spend, sum(weight * amount) / sum(weight) AS typical_amount
FROM w GROUP BY user_id
