-- Fifty equal-width amount bins per fraud class.
WITH r AS (SELECT is_fraud, amount FROM card_transactions WHERE is_fraud IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT is_fraud, min(amount) AS lo, max(amount) AS hi FROM r GROUP BY is_fraud),
x AS (SELECT r.is_fraud, CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((r.amount - b.lo) / ((b.hi - b.lo) / 50)) + 1, 50) END AS bin
      FROM r JOIN b USING (is_fraud)),
c AS (SELECT is_fraud, bin, count(*) AS n FROM x GROUP BY ALL),
g AS (SELECT b.*, s.bin FROM b, range(1, 51) s(bin))
SELECT g.is_fraud, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS bin_start,
       g.lo + g.bin * ((g.hi - g.lo) / 50) AS bin_end, coalesce(c.n, 0) AS rows
FROM g LEFT JOIN c ON g.is_fraud = c.is_fraud AND g.bin = c.bin
