-- Per-class precision, recall and F1 of the high-amount rule, with accuracy and averages.
WITH p AS (SELECT is_fraud AS a, coalesce(amount >= 1000, false) AS p FROM card_transactions WHERE is_fraud IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE NOT a AND NOT p) AS tn, count(*) FILTER (WHERE NOT a AND p) AS fp,
             count(*) FILTER (WHERE a AND NOT p) AS fn, count(*) FILTER (WHERE a AND p) AS tp FROM p),
m AS (SELECT *, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
             CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
                 CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END, CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
