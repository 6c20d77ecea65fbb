-- Average precision of amount as a fraud score over distinct thresholds.
WITH r AS (SELECT amount AS s, is_fraud AS y FROM card_transactions WHERE amount IS NOT NULL AND is_fraud IS NOT NULL),
d AS (SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM r GROUP BY s),
c AS (SELECT s, pos, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM d),
t AS (SELECT sum(pos) AS P FROM d)
SELECT CASE WHEN t.P > 0 THEN sum(c.tp / (c.tp + c.fp) * c.pos) / t.P END AS average_precision FROM c, t GROUP BY t.P
