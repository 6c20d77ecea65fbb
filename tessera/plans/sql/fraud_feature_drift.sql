-- Shares of each bin in a month against January; numeric bins lie between January's deciles.
WITH t AS (SELECT date_trunc('month', timestamp)::DATE AS month, * FROM card_transactions WHERE timestamp IS NOT NULL),
numbers AS (
  SELECT month, 'amount' AS feature, amount AS v FROM t UNION ALL
  SELECT month, 'latitude', latitude FROM t UNION ALL SELECT month, 'longitude', longitude FROM t),
ranked AS (
  SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto, count(*) OVER (PARTITION BY feature) AS total
  FROM numbers WHERE month = DATE '2024-01-01' AND v IS NOT NULL),
edges AS (SELECT DISTINCT feature, min(v) AS edge FROM ranked, range(1, 10) AS k(k) WHERE upto * 10 >= k * total GROUP BY feature, k),
binned AS (
  SELECT n.month, n.feature, CASE WHEN v IS NOT NULL THEN len(list_filter(e.edges, lambda x: x < v))::VARCHAR END AS bin
  FROM numbers n LEFT JOIN (SELECT feature, list(edge) AS edges FROM edges GROUP BY 1) e USING (feature)
  UNION ALL SELECT month, 'category', category FROM t
  UNION ALL SELECT month, 'hour', hour(timestamp)::VARCHAR FROM t
  UNION ALL SELECT month, 'day_of_week', (isodow(timestamp) - 1)::VARCHAR FROM t),
counts AS (SELECT feature, month, coalesce('=' || bin, 'none') AS bin, count(*) AS n FROM binned GROUP BY ALL),
months AS (SELECT feature, month, sum(n) AS rows FROM counts GROUP BY ALL),
shares AS (
  SELECT m.feature, m.month, m.rows, greatest(coalesce(c.n, 0) / m.rows, 0.0001) AS a, greatest(coalesce(r.n, 0) / j.rows, 0.0001) AS e
  FROM months m JOIN (SELECT DISTINCT feature, bin FROM counts) b USING (feature)
  JOIN months j ON j.feature = m.feature AND j.month = DATE '2024-01-01'
  LEFT JOIN counts c ON c.feature = m.feature AND c.month = m.month AND c.bin = b.bin
  LEFT JOIN counts r ON r.feature = m.feature AND r.month = j.month AND r.bin = b.bin)
SELECT feature, month, rows, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL
