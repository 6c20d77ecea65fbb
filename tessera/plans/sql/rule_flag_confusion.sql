-- Confusion counts of the high-amount rule.
WITH p AS (SELECT is_fraud AS actual, coalesce(amount >= 1000, false) AS predicted FROM card_transactions WHERE is_fraud IS NOT NULL),
g AS (SELECT * FROM (VALUES (false, false), (false, true), (true, false), (true, true)) v(actual, predicted))
SELECT g.actual, g.predicted, count(p.actual) AS rows
FROM g LEFT JOIN p ON g.actual = p.actual AND g.predicted = p.predicted GROUP BY ALL
