-- The nine model features of every transaction.
WITH c AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT category FROM card_transactions WHERE category IS NOT NULL))
SELECT t.arrival_seq, t.amount, CASE WHEN t.amount > -1 THEN ln(1 + t.amount) END AS amount_log, c.code AS category_code,
       CAST(hour(t."timestamp") AS INTEGER) AS hour, CAST(isodow(t."timestamp") - 1 AS INTEGER) AS day_of_week,
       hour(t."timestamp") >= 22 OR hour(t."timestamp") <= 5 AS is_night, isodow(t."timestamp") IN (6, 7) AS is_weekend,
       t.latitude, t.longitude
FROM card_transactions t LEFT JOIN c ON t.category = c.category
