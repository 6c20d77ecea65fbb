-- Same-user rows in the trailing hour, inclusive.
SELECT arrival_seq, user_id,
       count(*) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) AS tx_last_hour,
       count(*) OVER (PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW) >= 5 AS flagged
FROM card_transactions
