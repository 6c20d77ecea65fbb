-- At every tenth prediction in arrival order: rows so far, cumulative flagged percent, mean of the last 100 latencies.
WITH p AS (
  SELECT arrival_seq, COALESCE(amount >= 1000, false) AS flagged,
         (epoch_us(try_strptime(NULLIF(regexp_extract(transaction_id, '^TXN_(\d{14})_', 1), ''), '%Y%m%d%H%M%S'))
          - epoch_us("timestamp")) / 1000.0 AS latency_ms
  FROM card_transactions
), r AS (
  SELECT arrival_seq,
         ROW_NUMBER() OVER (ORDER BY arrival_seq) AS rows_so_far,
         SUM(flagged::INT) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS flagged_so_far,
         AVG(latency_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS avg_latency_ms
  FROM p
)
SELECT rows_so_far, arrival_seq, flagged_so_far * 100.0 / rows_so_far AS fraud_pct, avg_latency_ms
FROM r
WHERE rows_so_far % 10 = 0
