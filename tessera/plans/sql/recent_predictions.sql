-- Of the last hundred arrivals, the ten latest by transaction time.
WITH l AS (SELECT * FROM card_transactions ORDER BY arrival_seq DESC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, arrival_seq DESC) AS INTEGER) AS rank, arrival_seq, transaction_id,
       user_id, amount, coalesce(amount >= 1000, false) AS is_fraud_predicted, "timestamp"
FROM l ORDER BY rank LIMIT 10
