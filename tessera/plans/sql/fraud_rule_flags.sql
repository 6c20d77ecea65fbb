-- High-amount and unusual-hour flags per transaction.
SELECT arrival_seq, coalesce(amount >= 1000, false) AS high_amount, hour("timestamp") BETWEEN 0 AND 5 AS unusual_hour
FROM card_transactions
