-- The ten newest arrivals per user.
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq DESC) AS INTEGER) AS position,
         arrival_seq, amount, "timestamp", category
  FROM card_transactions) WHERE position <= 10
